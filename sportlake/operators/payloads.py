"""Joining and merging the official-service payloads.

``merge_player_stats`` puts batters' expected statistics beside their summed
counting stats.  ``merge_counting_stats`` keeps a keyed serving table current
from fetched pages: the newest row per key stays, and only the parts of the table
that hold a fetched key are written anew.  Rows are never deleted and merging the
same pages twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.sinks.versions import VersionedTable
from sportlake.sources import statsapi
from sportlake.streaming.upsert import upsert_latest

COUNTING_KEY = ("player_id", "season", "team")
COUNTING_COLUMNS = ("player_id", "season", "team", "games", "at_bats", "hits", "home_runs", "avg",
                    "fetched_at")


def merge_player_stats(expected: DataFrame, counting: DataFrame) -> DataFrame:
    """Expected stats (left) with counting stats summed over team splits."""
    sums = counting.groupBy("player_id", "season").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("at_bats", "hits", "home_runs", "rbi", "walks", "strikeouts")],
        F.lit(True).alias("matched"))
    left = expected.select("player_id", "season", "player_name", "ba", "est_ba", "slg", "est_slg",
                           "est_woba")
    return (left.join(sums, ["player_id", "season"], "left")
            .withColumn("matched", F.coalesce("matched", F.lit(False))))


#: Columns kept of an expected-stats line, and what is summed over a player's counting rows.
EXPECTED_COLUMNS = ("extract_id", "line_no", "player_id", "player_name", "season", "ba", "est_ba", "slg", "est_slg",
                    "woba", "est_woba")
BATTING_SUMS = ("games", "strikeouts", "at_bats", "hits", "home_runs")
PITCHING_SUMS = ("games", "strikeouts", "wins", "losses", "earned_runs", "outs")


def official_stats(expected: DataFrame, counting: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Every expected-stats line with its player's counting stats of that season, summed over teams.

    ``matched`` tells whether the player has counting rows at all; a player
    listed twice keeps both lines.
    """
    totals = counting.groupBy("player_id", "season").agg(
        *[F.sum(column).cast("bigint").alias(column) for column in sums], F.lit(True).alias("matched"))
    return (expected.select(*EXPECTED_COLUMNS).join(totals, ["player_id", "season"], "left")
            .select(*EXPECTED_COLUMNS, *sums, F.coalesce("matched", F.lit(False)).alias("matched")))


def merge_counting_stats(spark: SparkSession, stats_pages: DataFrame, table_path: str) -> DataFrame:
    """Merge hitting pages into the keyed table at ``table_path``; returns it read back.

    Every valid page contributes its splits; per key (player, season, team,
    a null team being its own key) the row of the newest page wins, by
    ``fetched_at``, then page id, then the later split within the page.  The
    table keeps ``page_id`` and ``split_pos`` so later merges break ties the
    same way.
    """
    incoming = statsapi.hitting_rows(statsapi.page_splits(statsapi.valid_pages(stats_pages, "hitting")))
    incoming = incoming.select(*COUNTING_COLUMNS, "page_id", "split_pos")
    upsert_latest(incoming, table_path, COUNTING_KEY,
                  [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("split_pos").desc()])
    return VersionedTable(spark, table_path).read()
