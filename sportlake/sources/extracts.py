"""Readers for landed raw extracts.

The upstream web services are not called from Spark jobs.  Their responses are
landed as Parquet tables (one per dataset) and these readers select what one
ingest run asks for: a date range of pitches, one season of lines, or the
schedules of a list of teams.  The selection is a filter on the scan, so
Parquet column pruning and predicate pushdown apply.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions.parse import parse_ymd

# Landed dataset names.
PITCHES = "pitches"
BATTING_LINES = "batting_lines"
PITCHING_LINES = "pitching_lines"
TEAM_GAMES = "team_games"
FRANCHISES = "franchises"
LEADERBOARD_CSV = "leaderboard_csv"
STATS_PAGES = "stats_pages"
LEAGUE_GAMES = "league_games"
PLAYER_GAMES = "player_games"
ROSTERS = "rosters"
PLAYS = "plays"


def landed_path(root: str, name: str) -> str:
    """Where a landed dataset lives under a landing root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed dataset (a full scan; callers select and filter)."""
    return spark.read.parquet(landed_path(root, name))


def as_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def source_pitch_range(pitches: DataFrame, start_dt: date | str, end_dt: date | str) -> DataFrame:
    """Pitch rows whose trimmed ``game_date`` lies in [start_dt, end_dt].

    Both ends are included; unreadable dates never qualify.
    """
    start, end = as_date(start_dt), as_date(end_dt)
    d = parse_ymd("game_date")
    # A plain string range that Parquet can check against row-group statistics.
    # It is a superset of the exact filter: a value whose trimmed text is a
    # date in the range either starts with that date, so it sorts between the
    # two bounds, or starts with a space, which sorts below "0".
    raw = F.col("game_date")
    coarse = raw.between(start.isoformat(), end.isoformat() + "\uffff") | (raw < "0")
    return pitches.where(coarse & d.between(F.lit(start), F.lit(end)))


def source_season(lines: DataFrame, season: int) -> DataFrame:
    """Season lines (batting or pitching) of one season."""
    return lines.where(F.col("season") == F.lit(int(season)))


def mlb_team_codes(franchises: DataFrame, limit: int = 1000) -> list[str]:
    """The baseball franchise codes, sorted.

    The franchise list is a small reference table; at most ``limit`` codes are
    fetched to the driver, and more than that is an error rather than a
    silent truncation.
    """
    codes = (franchises.where(F.col("sport") == "mlb").select("abbreviation")
             .distinct().limit(limit + 1).collect())
    if len(codes) > limit:
        raise ValueError(f"more than {limit} baseball franchises")
    return sorted(r[0] for r in codes)


def source_team_schedules(team_games: DataFrame, season: int, teams: Iterable[str]) -> DataFrame:
    """Schedule-and-record rows of one season for the listed teams.

    Each listed team's extract is its rows (``team`` equal to the code,
    compared exactly); the result is their stack, tagged with the requested
    code.  A team without rows adds nothing and unlisted teams are left out.
    """
    wanted = list(dict.fromkeys(teams))
    return source_season(team_games, season).where(F.col("team").isin(wanted))
