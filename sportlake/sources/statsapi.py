"""Season counting stats from the official stats web service, landed as JSON pages.

Each landed row is one response page (up to a few player splits) for a
(season, stat group, team, offset) request; pages can be fetched again later
with changed numbers, and some bodies are truncated.  Bodies are parsed with
``from_json`` against a fixed schema in which every scalar is text, so numbers
sent either as JSON numbers or as strings read the same; invalid bodies are
recognised with ``try_parse_json`` and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.functions.parse import innings_text_to_outs, number_text
from sportlake.operators.staging import latest_per_key

PAGE_KEY = ("season", "stat_group", "team_id", "offset")

HITTING_STATS = (("games", "gamesPlayed"), ("at_bats", "atBats"), ("hits", "hits"),
                 ("doubles", "doubles"), ("triples", "triples"), ("home_runs", "homeRuns"),
                 ("rbi", "rbi"), ("walks", "baseOnBalls"), ("strikeouts", "strikeOuts"))
HITTING_RATES = (("avg", "avg"), ("obp", "obp"), ("slg", "slg"))
PITCHING_STATS = (("games", "gamesPlayed"), ("wins", "wins"), ("losses", "losses"),
                  ("strikeouts", "strikeOuts"), ("earned_runs", "earnedRuns"))

_STAT_FIELDS = sorted({j for _, j in HITTING_STATS + HITTING_RATES + PITCHING_STATS}
                      | {"inningsPitched", "era"})
BODY_SCHEMA = (
    "stats array<struct<splits: array<struct<season: string, "
    "player: struct<id: string, fullName: string>, "
    "team: struct<id: string, abbreviation: string>, "
    "stat: struct<" + ", ".join(f"{f}: string" for f in _STAT_FIELDS) + ">>>>>"
)


def valid_pages(stats_pages: DataFrame, stat_group: str) -> DataFrame:
    """Pages of one stat group whose body is valid JSON."""
    return stats_pages.where((F.col("stat_group") == stat_group)
                             & F.try_parse_json("body").isNotNull())


def current_pages(stats_pages: DataFrame, stat_group: str) -> DataFrame:
    """For each requested page, its latest valid fetch (ties: larger page id)."""
    return latest_per_key(valid_pages(stats_pages, stat_group), PAGE_KEY,
                          [F.col("fetched_at").desc(), F.col("page_id").desc()])


def page_splits(pages: DataFrame) -> DataFrame:
    """One row per player split of each page, with the page's id, fetch time and split position."""
    parsed = pages.select("page_id", "fetched_at",
                          F.from_json("body", BODY_SCHEMA).alias("_body"))
    return parsed.select("page_id", "fetched_at",
                         F.posexplode(F.get("_body.stats", F.lit(0))["splits"]).alias("split_pos", "s"))


def _split_identity():
    return [F.col("s.player.id").try_cast("bigint").alias("player_id"),
            F.col("s.season").try_cast("int").alias("season"),
            F.col("s.player.fullName").alias("player_name"),
            F.col("s.team.abbreviation").alias("team")]


def hitting_rows(splits: DataFrame) -> DataFrame:
    """Typed hitting splits (see :func:`read_counting_hitting`), keeping ``page_id``."""
    return splits.select(
        *_split_identity(),
        *[number_text(F.col(f"s.stat.{j}"), "bigint").alias(n) for n, j in HITTING_STATS],
        *[number_text(F.col(f"s.stat.{j}"), "double").alias(n) for n, j in HITTING_RATES],
        "fetched_at", "page_id", "split_pos")


def pitching_rows(splits: DataFrame) -> DataFrame:
    """Typed pitching splits, keeping ``page_id``."""
    return splits.select(
        *_split_identity(),
        *[number_text(F.col(f"s.stat.{j}"), "bigint").alias(n) for n, j in PITCHING_STATS],
        innings_text_to_outs(F.col("s.stat.inningsPitched")).alias("outs"),
        number_text(F.col("s.stat.era"), "double").alias("era"),
        "fetched_at", "page_id", "split_pos")


def read_counting_hitting(stats_pages: DataFrame) -> DataFrame:
    """Hitting splits of the current fetch of every page: one row per split."""
    return hitting_rows(page_splits(current_pages(stats_pages, "hitting"))).drop("page_id", "split_pos")


def read_counting_pitching(stats_pages: DataFrame) -> DataFrame:
    """Pitching splits of the current fetch of every page: one row per split."""
    return pitching_rows(page_splits(current_pages(stats_pages, "pitching"))).drop("page_id", "split_pos")
