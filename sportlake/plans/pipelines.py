"""Ingest, backfill, publish and refresh runs over a landing folder.

Each function takes ``(spark, landing_dir)``, lands bronze tables and serving
copies in a new folder under the session's shared folder, and returns what
the run produced, read back from storage.  Runs use a fixed clock so their
output is reproducible; the library functions they call take any clock.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions.parse import parse_ymd
from sportlake.plans import ingest, publish
from sportlake.plans.landing import Landing
from sportlake.session import run_dir
from sportlake.sinks.bronze import Lake
from sportlake.sinks.serving import LakeServing
from sportlake.sources.extracts import mlb_team_codes

# Clock of the reproducible runs.
RUN_CLOCK = "2024-01-01T00:00:00"


def run_stores(spark: SparkSession, job: str) -> tuple[Lake, LakeServing]:
    root = run_dir(spark, job)
    return Lake(spark, f"{root}/bronze"), LakeServing(spark, f"{root}/serving")


def latest_season(df: DataFrame) -> int:
    """The largest season in a table (one aggregate)."""
    return int(df.agg(F.max("season")).first()[0])


def latest_shared_season(land: Landing) -> int:
    """The latest season that the pitches, season lines and schedules all have."""
    pitched = land.pitches.select(F.year(parse_ymd("game_date")).alias("season"))
    tables = (pitched, land.batting_lines, land.pitching_lines, land.team_games)
    seasons = [{row.season for row in table.select("season").distinct().collect()} for table in tables]
    return max(set.intersection(*seasons) - {None})


def pitch_date_span(pitches: DataFrame) -> tuple[date, date]:
    """First and last readable game date of the pitch extract."""
    d = parse_ymd("game_date")
    row = pitches.agg(F.min(d), F.max(d)).first()
    return row[0], row[1]


def ingest_statcast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land every readable game date of the pitch extract as the bronze statcast table."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "ingest_statcast")
    start, end = pitch_date_span(land.pitches)
    ingest.ingest_statcast(land.pitches, lake, start, end, RUN_CLOCK)
    return lake.read("mlb", "statcast")


def ingest_batting(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the latest season of batting lines."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "ingest_batting")
    ingest.ingest_batting(land.batting_lines, lake, latest_season(land.batting_lines), RUN_CLOCK)
    return lake.read("mlb", "batting")


def ingest_pitching(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the latest season of pitching lines."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "ingest_pitching")
    ingest.ingest_pitching(land.pitching_lines, lake, latest_season(land.pitching_lines), RUN_CLOCK)
    return lake.read("mlb", "pitching")


def ingest_schedules(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the latest season of schedules for the baseball franchises."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "ingest_schedules")
    ingest.ingest_schedules(land.team_games, lake, latest_season(land.team_games),
                            mlb_team_codes(land.franchises), RUN_CLOCK)
    return lake.read("mlb", "schedules")


def ingest_batting_seasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Backfill every landed season of batting lines in per-season mode.

    The first season is loaded again at the end, which must not double it.
    """
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "ingest_batting_seasons")
    seasons = sorted(r[0] for r in land.batting_lines.select("season").distinct().collect())
    ingest.ingest_batting_seasons(land.batting_lines, lake, seasons + seasons[:1], RUN_CLOCK)
    return lake.read("mlb", "batting")


def restart_statcast_backfill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Backfill all pitch weeks, stopping after a few weeks and restarting.

    The first run stops after 30 weeks; the second resumes and finishes; a
    third run after completion changes nothing.
    """
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "restart_statcast_backfill")
    start, end = pitch_date_span(land.pitches)
    ingest.backfill_statcast(land.pitches, lake, start, end, RUN_CLOCK, max_weeks=30)
    ingest.backfill_statcast(land.pitches, lake, start, end, RUN_CLOCK)
    ingest.backfill_statcast(land.pitches, lake, start, end, RUN_CLOCK)
    return ingest.read_backfill(lake)


def publish_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the latest batting season twice and read the serving copy back."""
    land = Landing(spark, landing_dir)
    lake, serving = run_stores(spark, "publish_table")
    ingest.ingest_batting(land.batting_lines, lake, latest_season(land.batting_lines), RUN_CLOCK)
    for _ in range(2):
        publish.publish_table(lake.read("mlb", "batting"), serving, "raw_mlb", "batting")
    return serving.read("raw_mlb", "batting")


def _land_refresh_inputs(land: Landing, lake: Lake) -> None:
    """The four ingests with the runs' parameters, as concurrent Spark jobs."""
    jobs = [
        lambda: ingest.ingest_statcast(land.pitches, lake, *pitch_date_span(land.pitches), RUN_CLOCK),
        lambda: ingest.ingest_batting(land.batting_lines, lake, latest_season(land.batting_lines), RUN_CLOCK),
        lambda: ingest.ingest_pitching(land.pitching_lines, lake, latest_season(land.pitching_lines),
                                       RUN_CLOCK),
        lambda: ingest.ingest_schedules(land.team_games, lake, latest_season(land.team_games),
                                        mlb_team_codes(land.franchises), RUN_CLOCK),
    ]
    lake.create_namespace("mlb")
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()


def publish_domain(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest the four baseball datasets, then publish them; rows per table."""
    land = Landing(spark, landing_dir)
    lake, serving = run_stores(spark, "publish_domain")
    _land_refresh_inputs(land, lake)
    return publish.publish_domain(lake, serving)


def refresh_domain(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The weekly refresh for the latest season in all four extracts and its calendar year of pitches."""
    land = Landing(spark, landing_dir)
    lake, serving = run_stores(spark, "refresh_domain")
    season = latest_shared_season(land)
    return publish.refresh_mlb(land.pitches, land.batting_lines, land.pitching_lines, land.team_games,
                               mlb_team_codes(land.franchises), lake, serving, season,
                               date(season, 1, 1), date(season, 12, 31), RUN_CLOCK)


def _refresh_league(spark: SparkSession, landing_dir: str, sport: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    lake, serving = run_stores(spark, f"refresh_{sport}")
    season = latest_season(land.league_games.where(F.col("sport") == sport))
    extracts = publish.league_extracts(sport, season, land.league_games, land.player_games,
                                       land.plays, land.rosters)
    return publish.refresh_league(sport, extracts, lake, serving, season, RUN_CLOCK)


def refresh_nfl(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Football refresh of the latest season."""
    return _refresh_league(spark, landing_dir, "nfl")


def refresh_nba(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Basketball refresh of the latest season."""
    return _refresh_league(spark, landing_dir, "nba")


def refresh_nhl(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hockey refresh of the latest season."""
    return _refresh_league(spark, landing_dir, "nhl")
