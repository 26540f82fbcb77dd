"""Player game lines of football, basketball and hockey kept current from a stream.

A line lands while its game is on, again when the game is over, and sometimes
once more when the league corrects it.  Each landing replaces the whole line of
its game and player, even where it turns a value into null; an older landing
that arrives late changes nothing.  So the table depends neither on how the
rows are split into batches nor on a batch that is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sportlake.functions.conform import nan_to_null
from sportlake.streaming.upsert import upsert_latest

LINE_KEY = ("game_id", "player_id")


def cleaned_lines(rows: DataFrame) -> DataFrame:
    """Landed lines with NaN as null and no spaces around names."""
    return nan_to_null(rows, ["minutes", "fantasy_points"]).withColumn("player_name", F.trim("player_name"))


def merge_player_games_batch(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of landed lines into the table.

    Lines of one key that landed at the same time are told apart by a hash of
    their values, so that any order of arrival leaves the same one.
    """
    lines = cleaned_lines(batch)
    upsert_latest(lines, table_path, LINE_KEY, [F.col("landed_at").desc(), F.xxhash64(*lines.columns)])


def start_player_game_logs(line_stream: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    writer = (line_stream.writeStream
              .foreachBatch(lambda batch, _epoch: merge_player_games_batch(batch, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
