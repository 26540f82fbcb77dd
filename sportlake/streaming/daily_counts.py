"""Pitch counts per game day and home team from a stream, each day closing 15 days after it.

A pitch (game, at-bat, pitch number) counts for the game day and home team of its
first landing, if that is before the start of the fifteenth day after the game.
The stream keeps a table of first landings, one row per pitch, in parts by game
day.  It does not depend on how rows fall into batches: a row can only move a
first landing back, and nothing is dropped on arrival.

Two tables beside it grow with the stream.  Once a landing shows that a day has
closed, its counts are added to the closed days; pitches that first land after
their day has closed are added to the late pitches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sportlake.functions.parse import parse_ymd
from sportlake.operators.staging import PITCH_KEY
from sportlake.sinks.versions import VersionedTable
from sportlake.streaming.upsert import upsert_latest

CLOSE_AFTER_DAYS = 15


def closed_table(table_path: str) -> str:
    """Where the counts of closed days are, one folder for each batch that closed some."""
    return f"{table_path}_closed"


def late_table(table_path: str) -> str:
    """Where the late pitches are, one folder for each batch that brought some."""
    return f"{table_path}_late"


def merge_landings_batch(batch: DataFrame, table_path: str, epoch: int) -> None:
    """Bring the first landings up to date, and give out the days that closed and the pitches that came too late.

    Rows without a readable game date are left out.  A batch that is repeated
    after a failure replaces what it gave out before.
    """
    landed = batch.select(*PITCH_KEY, parse_ymd("game_date").alias("game_day"), "home_team", "landed_at").persist()
    try:
        _merge_landings(landed, table_path, epoch)
    finally:
        landed.unpersist()


def _merge_landings(landed: DataFrame, table_path: str, epoch: int) -> None:
    upsert_latest(landed.where("game_day is not null"), table_path, PITCH_KEY,
                  [F.col("landed_at").asc_nulls_last(), F.col("game_day"), F.col("home_team")],
                  part_by="game_day", prune_column="game_pk")
    spark, table = landed.sparkSession, VersionedTable(landed.sparkSession, table_path)
    closing = F.date_add("game_day", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
    late = landed.where(F.col("landed_at").cast("timestamp_ntz") >= closing).select(F.col("game_day").cast("string"))
    # One row per game day that the batch reaches too late.
    late_days = [row.game_day for row in late.distinct().collect()]
    _give_out(_timed(spark, table.read(late_days)).where("not on_time").drop("on_time", "closes_at"),
              late_table(table_path), epoch, PITCH_KEY)
    now = landed.agg(F.max("landed_at")).first()[0]
    if now is not None:
        # Days close in order, so those after the last one given out are new.
        given = _given(spark, closed_table(table_path), epoch)
        last = str(given.agg(F.max("game_date")).first()[0]) if given is not None else ""
        closed = (now - timedelta(days=CLOSE_AFTER_DAYS)).date().isoformat()
        _give_out(_counts(_timed(spark, table.read([day for day in table.parts() if last < day <= closed]))),
                  closed_table(table_path), epoch, ["game_date", "home_team"])


def _given(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """What earlier batches have added to the table at ``path``; None if that is nothing."""
    try:
        given = spark.read.parquet(path).where(F.col("batch") < epoch)
    except AnalysisException:
        return None
    return None if given.isEmpty() else given


def _give_out(rows: DataFrame, path: str, epoch: int, keys: Sequence[str]) -> None:
    """Add to the table at ``path`` the rows that no earlier batch has added."""
    given = _given(rows.sparkSession, path, epoch)
    if given is not None:
        rows = rows.join(given.select(*keys), list(keys), "left_anti")
    rows.write.mode("overwrite").parquet(f"{path}/batch={epoch}")


def _timed(spark: SparkSession, landings: DataFrame | None) -> DataFrame:
    """First landings with the time at which their day closes, and whether they came before it."""
    if landings is None:
        landings = spark.createDataFrame([], "game_pk long, at_bat_number int, pitch_number int, game_day date, "
                                             "home_team string, landed_at timestamp_ntz")
    closes = F.date_add("game_day", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
    return landings.withColumn("closes_at", closes).withColumn(
        "on_time", F.coalesce(F.col("landed_at").cast("timestamp_ntz") < closes, F.lit(False)))


def _counts(landings: DataFrame) -> DataFrame:
    return (landings.where("on_time").groupBy(F.col("game_day").alias("game_date"), "home_team")
            .agg(F.count("*").alias("pitches")))


def daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(game_date, home_team, pitches)`` of every day with a pitch that was on time, days still open included."""
    return _counts(_timed(spark, VersionedTable(spark, table_path).read()))


def start_first_landings(pitch_stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has arrived and stops."""
    writer = (pitch_stream.writeStream
              .foreachBatch(lambda batch, epoch: merge_landings_batch(batch, table_path, epoch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
