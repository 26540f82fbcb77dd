"""Serving copies of bronze tables in a relational schema.

Publishing copies every row and column of a bronze table into a schema of a
serving store, replacing the target table, so a rerun never adds rows.  Rows
go from the executors straight to the store; nothing passes through the
driver.

Two stores are supported:

* :class:`JdbcServing` writes to a database through Spark's JDBC source; the
  schema is created through Spark's JDBC table catalog.
* :class:`LakeServing` keeps the serving schema as a folder of Parquet tables,
  for deployments (and tests) without a database.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sportlake.sinks.versions import VersionedTable


class ServingStore:
    """Where published tables live."""

    spark: SparkSession

    def create_schema(self, schema: str) -> None:
        raise NotImplementedError

    def replace(self, df: DataFrame, schema: str, table: str) -> int:
        """Replace ``schema.table`` with the rows of ``df``; returns rows written."""
        raise NotImplementedError

    def read(self, schema: str, table: str) -> DataFrame:
        raise NotImplementedError

    def exists(self, schema: str, table: str) -> bool:
        try:
            self.read(schema, table).schema
            return True
        except AnalysisException:
            return False


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    seen = Observation(name)
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


class LakeServing(ServingStore):
    """A serving schema kept as Parquet tables under a folder; a replaced table switches in one step."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema}/{table}"

    def create_schema(self, schema: str) -> None:
        marker = f"{self.root}/{schema}/_schema"
        try:
            self.spark.read.parquet(marker).schema
        except AnalysisException:
            self.spark.range(0).write.mode("ignore").parquet(marker)

    def replace(self, df: DataFrame, schema: str, table: str) -> int:
        counted, seen = _counted(df, f"publish_{schema}_{table}")
        VersionedTable(self.spark, self.path(schema, table)).replace(counted)
        return int(seen.get["rows"])

    def read(self, schema: str, table: str) -> DataFrame:
        rows = VersionedTable(self.spark, self.path(schema, table)).read()
        if rows is None:
            raise AnalysisException(f"no table {schema}.{table} in {self.root}")
        return rows


class JdbcServing(ServingStore):
    """A serving schema in a relational database reached over JDBC.

    ``max_connections`` caps how many tasks write at once, so a large table
    cannot open more connections than the database allows.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 catalog: str = "serving", max_connections: int = 8):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.catalog = catalog
        self.max_connections = max_connections

    def create_schema(self, schema: str) -> None:
        prefix = f"spark.sql.catalog.{self.catalog}"
        self.spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
        self.spark.conf.set(f"{prefix}.url", self.url)
        for key, value in self.properties.items():
            self.spark.conf.set(f"{prefix}.{key}", value)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.catalog}`.`{schema}`")

    def replace(self, df: DataFrame, schema: str, table: str) -> int:
        counted, seen = _counted(df, f"publish_{schema}_{table}")
        (counted.coalesce(self.max_connections).write.mode("overwrite")
         .option("numPartitions", self.max_connections)
         .jdbc(self.url, f"{schema}.{table}", properties=self.properties))
        return int(seen.get["rows"])

    def read(self, schema: str, table: str) -> DataFrame:
        props = dict(self.properties)
        props.setdefault("preferTimestampNTZ", "true")
        props.setdefault("pushDownPredicate", "false")
        return self.spark.read.jdbc(self.url, f"{schema}.{table}", properties=props)
