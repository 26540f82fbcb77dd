"""Continuous landing of arriving pitch rows into the bronze pitch table.

Each micro-batch is conformed (NaN becomes null), stamped with lineage (the
batch clock, the pitch-feed source label and the season of the game date)
and merged into the bronze table by pitch key, a key's row being replaced only
by a later landing.  The table is partitioned by season and, within it, kept in parts by game day, so a batch (a week
of landings and a few late ones) rewrites only the days it reaches; rows without
a readable date are spread over parts of their own.  Progress lives in the query's
checkpoint folder; the merge is idempotent, so a batch replayed after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sportlake.functions.conform import conform_types
from sportlake.functions.lineage import stamp_lineage
from sportlake.functions.parse import parse_ymd
from sportlake.operators.staging import PITCH_KEY
from sportlake.plans.ingest import SOURCE_STATCAST
from sportlake.sinks.versions import VersionedTable
from sportlake.streaming.upsert import upsert_latest


def merge_pitch_batch(batch: DataFrame, table_path: str) -> None:
    """Stamp one batch of landed pitch rows and merge it into the bronze table."""
    stamped = (stamp_lineage(conform_types(batch), SOURCE_STATCAST, None, season_from="game_date")
               .withColumn("game_day", parse_ymd("game_date")))
    upsert_latest(stamped, table_path, PITCH_KEY, [F.col("landed_at").desc()],
                  part_by="game_day", prune_column="game_pk", partition_by="season")


def read_pitch_bronze(spark, table_path: str) -> DataFrame:
    """The bronze table without the day that its parts go by."""
    return VersionedTable(spark, table_path).read().drop("game_day")


def start_pitch_bronze(pitch_stream: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has arrived and stops."""
    writer = (pitch_stream.writeStream
              .foreachBatch(lambda batch, _epoch: merge_pitch_batch(batch, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
