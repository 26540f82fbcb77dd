"""A Spark data source that fetches extracts from a web service on the executors.

Each request (a date of pitches, a season of lines, a team's season schedule)
becomes one input partition, so requests run in parallel across executors
rather than one after another on the driver, and a failed request is retried
like any other task.  The request function is pluggable: ``fetcher`` names a
``module:function`` importable on the executors, called as
``fetch(request: dict, options: dict)`` and returning a pandas DataFrame or an
Arrow table whose columns include those of the schema given to the reader;
values are cast to that schema.  With the ``request_column`` option, each
row also carries its request as ``key=value`` pairs joined by ``&``.  Rows
go straight from the executors into the Spark plan.

Usage::

    spark.dataSource.register(ExtractSource)
    df = (spark.read.format("extract_requests").schema(schema)
          .option("fetcher", "mypackage.clients:fetch_schedule")
          .option("requests", json.dumps([{"season": 2024, "team": "NYY"}, ...]))
          .load())
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


def request_label(request: dict) -> str:
    """A request as ``key=value`` pairs in key order, joined by ``&``."""
    return "&".join(f"{k}={request[k]}" for k in sorted(request))


class RequestPartition(InputPartition):
    """One request to the service."""

    def __init__(self, request: dict):
        super().__init__(json.dumps(request, sort_keys=True))
        self.request = request


def _load(spec: str):
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


class ExtractReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = dict(options)
        self.schema = schema
        self.requests = json.loads(self.options.get("requests", "[]"))

    def partitions(self) -> list[RequestPartition]:
        return [RequestPartition(r) for r in self.requests]

    def read(self, partition: RequestPartition) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fetch = _load(self.options["fetcher"])
        frame = fetch(partition.request, self.options)
        if frame is None or len(frame) == 0:
            return
        target = to_arrow_schema(self.schema)
        tag = self.options.get("request_column")
        names = [f.name for f in self.schema.fields if f.name != tag]
        if isinstance(frame, pa.Table):
            table = frame.select(names)
        else:
            table = pa.Table.from_pandas(frame[names].astype(object).where(frame[names].notna(), None),
                                         preserve_index=False)
        if tag:
            table = table.append_column(tag, pa.array([request_label(partition.request)] * table.num_rows,
                                                      pa.string()))
            table = table.select([f.name for f in self.schema.fields])
        yield from table.cast(target).to_batches()


class ExtractSource(DataSource):
    """``spark.read.format("extract_requests")``: one partition per request."""

    @classmethod
    def name(cls) -> str:
        return "extract_requests"

    def schema(self) -> str:
        raise ValueError("give the reader a schema with .schema(...)")

    def reader(self, schema: StructType) -> ExtractReader:
        return ExtractReader(self.options, schema)


def fetch_requests(spark, schema: StructType, fetcher: str, requests: list[dict], **options) -> "DataFrame":
    """Read the responses to ``requests`` with ``fetcher`` as one DataFrame."""
    spark.dataSource.register(ExtractSource)
    reader = (spark.read.format(ExtractSource.name()).schema(schema)
              .option("fetcher", fetcher).option("requests", json.dumps(requests)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
