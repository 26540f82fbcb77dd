"""Bronze tables: season-partitioned Parquet tables under a lake root.

A lake is a folder; a namespace (one per league, such as ``mlb``) is a folder
under it, and a table is a folder of Parquet files partitioned by ``season``.
Jobs address tables by ``(namespace, table)``.

Two write modes:

* ``replace`` (the default) wholly replaces the table, so loading 2023 after
  2024 leaves only 2023;
* ``seasons`` replaces only the season partitions present in the frame, which
  makes per-season backfills rerunnable.

An empty frame changes nothing and the old table survives; the caller is told
the dataset was skipped.  A write makes a new version that readers switch to in
one step (see :mod:`sportlake.sinks.versions`), so a failed one loses no rows.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sportlake.sinks.versions import VersionedTable

# Ingests of one refresh run concurrently; namespace creation is serialised.
_NAMESPACE_LOCK = threading.Lock()


@dataclass(frozen=True)
class WriteResult:
    """What one bronze write did: ``written`` with its row count, or ``skipped``."""

    path: str
    status: str
    rows: int


class Lake:
    """A folder of bronze tables grouped into namespaces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def create_namespace(self, namespace: str) -> str:
        """Create the namespace folder if absent (an empty marker table)."""
        marker = f"{self.root}/{namespace}/_namespace"
        with _NAMESPACE_LOCK:
            if not self.readable(marker):
                self.spark.range(0).write.mode("ignore").parquet(marker)
        return f"{self.root}/{namespace}"

    def readable(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    def exists(self, namespace: str, table: str) -> bool:
        return VersionedTable(self.spark, self.path(namespace, table)).version() > 0

    def read(self, namespace: str, table: str) -> DataFrame:
        """Scan a bronze table; a missing table raises ``AnalysisException``."""
        rows = VersionedTable(self.spark, self.path(namespace, table)).read()
        if rows is None:
            raise AnalysisException(f"no table {namespace}.{table} in {self.root}")
        return rows

    def write(self, df: DataFrame, namespace: str, table: str, mode: str = "replace",
              partition_by: str = "season") -> WriteResult:
        """Write a frame as a season-partitioned table.

        ``mode`` is ``replace`` (whole table) or ``seasons`` (only the seasons
        in the frame).  Returns ``skipped`` without touching the table when
        the frame is empty.
        """
        if mode not in ("replace", "seasons"):
            raise ValueError(f"unknown write mode {mode!r}")
        path = self.path(namespace, table)
        self.create_namespace(namespace)
        seen = Observation(f"rows_{namespace}_{table}")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        written = VersionedTable(self.spark, path).replace_by(counted, partition_by, keep_others=mode == "seasons")
        return WriteResult(path, "written", int(seen.get["rows"])) if written else WriteResult(path, "skipped", 0)
