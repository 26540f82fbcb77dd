"""Transform jobs: staging views, seeds and mart tables in dependency order, then tests.

A job registers each staging frame as a temporary view, saves each mart as a
Parquet table under the given folder (marts are read back from storage, so a
lost executor never has to recompute the whole chain), and finally runs
not-null and uniqueness tests on each model's key.  It returns one row per
model: ``(model, kind, rows, tests_failed)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.operators import checks, marts, staging
from sportlake.plans.landing import Landing
from sportlake.session import run_dir


class ModelBuild:
    """Builds models in order and records what each produced."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.report: list[tuple[str, str, DataFrame, list[str]]] = []

    def view(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        df.createOrReplaceTempView(name)
        self._record(name, "view", df, key)
        return self.spark.table(name)

    def seed(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        return self._save(name, "seed", df, key)

    def table(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        return self._save(name, "table", df, key)

    def _save(self, name: str, kind: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        saved = self.spark.read.parquet(path)
        self._record(name, kind, saved, key)
        return saved

    def _record(self, name: str, kind: str, df: DataFrame, key: Sequence[str]) -> None:
        self.report.append((name, kind, df, list(key)))

    def finish(self) -> DataFrame:
        """Run the column tests after all models are built; return the report."""
        rows = []
        for name, kind, df, key in self.report:
            count, failed = checks.model_tests(df, key, key)
            rows.append((name, kind, count, int(failed)))
        return self.spark.createDataFrame(rows, "model string, kind string, rows bigint, tests_failed int")


def build_mlb_marts(spark: SparkSession, land: Landing, root: str, as_of: datetime,
                    warn_hours: float, error_hours: float) -> DataFrame:
    """Baseball: freshness check, staging views, team seed, dimension and facts, tests.

    The job stops before building anything when the pitch source is older
    than ``error_hours`` at ``as_of``.
    """
    fresh = checks.check_freshness(spark, {"pitches": (land.pitches, "landed_at")}, as_of,
                                   warn_hours, error_hours).first()
    if fresh["status"] == "error":
        raise RuntimeError(f"pitch source is stale: newest row {fresh['newest']}")
    b = ModelBuild(spark, root)
    b.view("stg_mlb_statcast", staging.stage_statcast(land.pitches),
           ["game_pk", "at_bat_number", "pitch_number"])
    bat = b.view("stg_mlb_batting", staging.stage_batting(land.batting_lines, land.franchises))
    pit = b.view("stg_mlb_pitching", staging.stage_pitching(land.pitching_lines, land.franchises))
    b.view("stg_mlb_schedules", staging.stage_schedules(land.team_games))
    b.seed("mlb_teams", marts.mlb_teams(checks.team_list(land.franchises)), ["team"])
    b.table("dim_mlb_players", marts.dim_mlb_players(bat, pit), ["player_id"])
    b.table("fct_mlb_batting_season", marts.fct_mlb_batting_season(bat), ["player_id", "season"])
    b.table("fct_mlb_pitching_season", marts.fct_mlb_pitching_season(pit), ["player_id", "season"])
    return b.finish()


def build_league_marts(spark: SparkSession, land: Landing, root: str) -> DataFrame:
    """Football, basketball and hockey: staging views, then dimensions and facts, then tests."""
    b = ModelBuild(spark, root)
    b.view("stg_nfl_play_by_play", staging.stage_plays(land.plays, land.league_games), ["game_id", "play_id"])
    games = staging.stage_player_games(land.player_games)
    weekly = b.view("stg_nfl_weekly_stats", games.where(F.col("sport") == "nfl"), ["game_id", "player_id"])
    nba = b.view("stg_nba_game_logs", games.where(F.col("sport") == "nba"), ["game_id", "player_id"])
    nhl = b.view("stg_nhl_game_stats", games.where(F.col("sport") == "nhl"), ["game_id", "player_id"])
    rosters = b.view("stg_nfl_rosters", staging.stage_rosters(land.rosters),
                     ["season", "team", "player_id", "week"])
    schedules = staging.stage_league_games(land.league_games)
    nfl_s = b.view("stg_nfl_schedules", schedules.where(F.col("sport") == "nfl"), ["game_id"])
    nba_s = b.view("stg_nba_schedules", schedules.where(F.col("sport") == "nba"), ["game_id"])
    nhl_s = b.view("stg_nhl_schedules", schedules.where(F.col("sport") == "nhl"), ["game_id"])
    b.table("dim_nfl_players", marts.dim_nfl_players(rosters), ["player_id"])
    b.table("fct_nfl_team_season", marts.fct_nfl_team_season(nfl_s), ["team", "season"])
    b.table("fct_nfl_player_weekly", marts.fct_nfl_player_weekly(weekly, rosters),
            ["player_id", "season", "week"])
    b.table("dim_nba_players", marts.dim_league_players(nba, nba_s, "nba"), ["player_id"])
    b.table("fct_nba_player_season", marts.fct_nba_player_season(nba), ["player_id", "season"])
    b.table("dim_nhl_players", marts.dim_league_players(nhl, nhl_s, "nhl"), ["player_id"])
    b.table("fct_nhl_player_season", marts.fct_nhl_player_season(nhl), ["player_id", "season"])
    return b.finish()


def build_daily_schedule(spark: SparkSession, schedule: DataFrame, path: str) -> DataFrame:
    """Save the daily schedule as a mart table and test it; returns the saved table.

    Raises when a game lacks its date, sport or a team, or has a sport other than the four leagues'.
    """
    schedule.write.parquet(path)
    saved = spark.read.parquet(path)
    needed = ("game_date", "sport", "home_team", "away_team")
    found = saved.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c} is null") for c in needed],
                      F.count_if(~F.col("sport").isin(*marts.SPORTS)).alias("unknown sport")).first().asDict()
    failed = {test: rows for test, rows in found.items() if rows}
    if failed:
        raise RuntimeError(f"daily schedule fails its tests: {failed}")
    return saved


# Freshness bounds of the scheduled baseball build, in hours.
MLB_BUILD_WARN_HOURS = 24.0 * 30
MLB_BUILD_ERROR_HOURS = 24.0 * 365


def build_mlb_marts_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the baseball marts, if the pitches are no staler than the other landed feeds allow."""
    land = Landing(spark, landing_dir)
    newest = max(table.agg(F.max(column)).first()[0] for table, column in
                 ((land.pitches, "landed_at"), (land.league_games, "landed_at"), (land.stats_pages, "fetched_at")))
    return build_mlb_marts(spark, land, run_dir(spark, "build_mlb_marts"), newest,
                           MLB_BUILD_WARN_HOURS, MLB_BUILD_ERROR_HOURS)


def build_league_marts_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the football, basketball and hockey marts."""
    return build_league_marts(spark, Landing(spark, landing_dir), run_dir(spark, "build_league_marts"))
