"""Parquet tables that change in one step: write new files, then list what the table now consists of.

A table is a folder with ``data`` and ``commits``.  ``data`` holds ordinary
partitioned Parquet, where every write has folders of its own; ``commits`` holds
a small table for each change, which names the folders that make up the table
from then on.  Readers take the newest list, so they see the table before or
after a change, never in between, and a change that fails leaves the table as
it was.  Each table takes one writer at a time; a second one that finds its
commit taken fails.

Rows may be grouped into parts.  A change then writes only the parts it touches
and keeps the folders of all others.  Folders that no list names any more stay
until a housekeeping job removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Partition columns that only this module uses: the part of a row, and the write that stored it.
PART, WRITE = "_part", "_write"
# Files larger than this many rows are split; bounds file size at scale.
MAX_RECORDS_PER_FILE = 5_000_000

FOLDERS = "part string, folder string"


class VersionedTable:
    """A table at ``path`` on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self, below: str, schema: str, pattern: str = "") -> list[str]:
        """Folders with Parquet files under ``below``, relative to it; this lists files and runs no job."""
        root = f"{self.path}/{below}"
        try:
            files = self.spark.read.schema(schema).parquet(f"{root}/{pattern}" if pattern else root).inputFiles()
        except AnalysisException:
            return []
        return sorted({unquote(file).rsplit(f"/{below}/", 1)[1].rpartition("/")[0] for file in files})

    def version(self) -> int:
        """Number of the newest commit; 0 before the first."""
        return max((int(folder.partition("=")[2]) for folder in self._folders("commits", FOLDERS)), default=0)

    def parts(self) -> dict[str, list[str]]:
        """Folders of each part in the newest commit."""
        version, parts = self.version(), {}
        if version:
            for row in self.spark.read.schema(FOLDERS).parquet(f"{self.path}/commits/number={version}").collect():
                parts.setdefault(row.part, []).append(row.folder)
        return parts

    def read(self, parts: Sequence[str] | None = None) -> DataFrame | None:
        """The table in one scan, or only the named parts; None if there is nothing to read."""
        folders = [f"{self.path}/data/{folder}" for part, held in self.parts().items() if parts is None or part in parts
                   for folder in held]
        if not folders:
            return None
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*folders).drop(PART, WRITE)

    def replace(self, rows: DataFrame, parts: Sequence[str] | None = None, part_column: str | None = None,
                partition_by: str | None = None) -> None:
        """Put ``rows`` in place of the named parts, or of the whole table.

        With ``part_column`` the rows are dealt to the parts it names (the
        column itself is not kept); a named part without rows is gone.
        ``partition_by`` names a column that the folders go by above the parts.
        """
        version, held = self.version(), self.parts()
        columns = [column for column in (partition_by, part_column and PART) if column]
        if part_column:
            rows = rows.withColumnRenamed(part_column, PART)
        new = self._write(rows, columns)
        kept = [(part, folder) for part, folders in held.items() if parts is not None and part not in parts
                for folder in folders]
        self._commit(version + 1, kept + [(self._value(folder, PART), folder) for folder in new])

    def replace_by(self, rows: DataFrame, column: str, keep_others: bool = False) -> bool:
        """Put ``rows`` in place of the table, in a folder for each value of ``column``.

        With ``keep_others`` only the values found in ``rows`` are replaced.
        Without any row the table stays as it was, and the result is false.
        """
        version, held = self.version(), self.parts()
        new = [(self._value(folder, column), folder) for folder in self._write(rows, [column])]
        if new:
            replaced = {part for part, _ in new}
            kept = [(part, folder) for part, folders in held.items() if keep_others and part not in replaced
                    for folder in folders]
            self._commit(version + 1, kept + new)
        return bool(new)

    @staticmethod
    def _value(folder: str, column: str) -> str:
        """The value of a partition column in a folder's name; empty if it has no such column."""
        return dict(level.split("=", 1) for level in folder.split("/")).get(column, "")

    def _write(self, rows: DataFrame, columns: list[str]) -> list[str]:
        """Store rows below folders by ``columns`` and a new write's name; returns the folders made."""
        name, data = uuid.uuid4().hex, f"{self.path}/data"
        if not columns:
            # Written as one folder, a table without rows keeps its columns.
            rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{data}/{WRITE}={name}")
            return [f"{WRITE}={name}"]
        # Few files for each value, while adaptive execution splits a large one across tasks.
        (rows.hint("rebalance", *columns).selectExpr("*", f"'{name}' AS {WRITE}").write.mode("append")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*columns, WRITE).parquet(data))
        pattern = "/".join([*(f"{column}=*" for column in columns), f"{WRITE}={name}"])
        return self._folders("data", "none string", pattern)

    def _commit(self, version: int, folders: list[tuple[str, str]]) -> None:
        # One file, so that readers see the whole list or nothing.
        self.spark.createDataFrame(folders, FOLDERS).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path}/commits/number={version}")
