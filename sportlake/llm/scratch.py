"""Tables that a job writes on the way, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sportlake.session import run_dir


class Scratch:
    """One run's own folder below ``spark.checkpoint.dir``.

    A stored table cuts the lineage: when an executor is lost, later steps
    read the table again and repeat nothing that came before it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = run_dir(spark, job)
        self.count = 0

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return it as read back from the written files."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        frame.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
