"""A serving table of football, basketball and hockey games kept current from a stream.

Schedule rows and final scores arrive as landings of ``league_games``.  Each
micro-batch is upserted by ``game_id``: a later landing replaces an earlier
row and exact repeats change nothing.  The table holds the staged form of a
game (date parsed, result derived from the scores), so after the whole stream
it equals the staged view of all landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sportlake.functions.parse import outcome, parse_ymd
from sportlake.streaming.upsert import upsert_latest

SCORE_COLUMNS = ("game_id", "sport", "season", "game_type", "week", "game_date", "gametime",
                 "home_team", "away_team", "home_score", "away_score", "overtime", "location",
                 "result", "landed_at")


def staged_games(rows: DataFrame) -> DataFrame:
    """Landed game rows in their staged form."""
    return rows.select(
        "game_id", "sport", "season", "game_type", "week", parse_ymd("gameday").alias("game_date"),
        "gametime", "home_team", "away_team", "home_score", "away_score", "overtime", "location",
        outcome("home_score", "away_score").alias("result"), "landed_at")


def merge_scores_batch(batch: DataFrame, table_path: str) -> None:
    upsert_latest(staged_games(batch), table_path, ["game_id"], [F.col("landed_at").desc()])


def start_league_scores(game_stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (game_stream.writeStream
              .foreachBatch(lambda batch, _epoch: merge_scores_batch(batch, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
