"""Football, basketball and hockey staging views and marts, and ratings of all leagues' teams, over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.operators import marts, staging
from sportlake.operators.ratings import team_power_ratings as rate_teams
from sportlake.plans.landing import Landing
from sportlake.session import run_dir


def stage_league_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One current row per game of the three leagues."""
    return staging.stage_league_games(Landing(spark, landing_dir).league_games)


def stage_player_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-player game lines without repeats."""
    return staging.stage_player_games(Landing(spark, landing_dir).player_games)


def stage_rosters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Football roster stints with dates and heights."""
    return staging.stage_rosters(Landing(spark, landing_dir).rosters)


def stage_plays(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Football plays with their game's season."""
    land = Landing(spark, landing_dir)
    return staging.stage_plays(land.plays, land.league_games)


def fct_nfl_team_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Football team season records."""
    return marts.fct_nfl_team_season(staging.stage_league_games(Landing(spark, landing_dir).league_games))


def fct_nfl_team_efficiency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Football team efficiency per season, saved as a mart table."""
    path = f"{run_dir(spark, 'fct_nfl_team_efficiency')}/marts/fct_nfl_team_efficiency"
    marts.fct_nfl_team_efficiency(stage_plays(spark, landing_dir)).write.parquet(path)
    return spark.read.parquet(path)


def fct_nfl_player_weekly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Football player weeks with roster attributes."""
    land = Landing(spark, landing_dir)
    return marts.fct_nfl_player_weekly(staging.stage_player_games(land.player_games),
                                       staging.stage_rosters(land.rosters))


def fct_nba_player_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Basketball player season totals and averages."""
    return marts.fct_nba_player_season(staging.stage_player_games(Landing(spark, landing_dir).player_games))


def fct_nhl_player_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hockey player season totals."""
    return marts.fct_nhl_player_season(staging.stage_player_games(Landing(spark, landing_dir).player_games))


def dim_nfl_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per football player."""
    return marts.dim_nfl_players(staging.stage_rosters(Landing(spark, landing_dir).rosters))


def dim_nba_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per basketball player."""
    land = Landing(spark, landing_dir)
    return marts.dim_league_players(staging.stage_player_games(land.player_games),
                                    staging.stage_league_games(land.league_games), "nba")


def dim_nhl_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per hockey player."""
    land = Landing(spark, landing_dir)
    return marts.dim_league_players(staging.stage_player_games(land.player_games),
                                    staging.stage_league_games(land.league_games), "nhl")


def fct_nba_team_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Basketball team season records."""
    return marts.fct_nba_team_season(staging.stage_league_games(Landing(spark, landing_dir).league_games))


def fct_nhl_team_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hockey team season records with overtime losses apart."""
    return marts.fct_nhl_team_season(staging.stage_league_games(Landing(spark, landing_dir).league_games))


def league_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Basketball and hockey standings per season, conference and division."""
    land = Landing(spark, landing_dir)
    return marts.league_standings(staging.stage_league_games(land.league_games), land.franchises)


def team_power_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ratings of the teams of all four leagues per season, adjusted for the strength of their opponents."""
    land = Landing(spark, landing_dir)
    columns = ("sport", "season", "home_team", "away_team", "home_score", "away_score")
    baseball = staging.stage_schedules(land.team_games).where("is_home").select(
        F.lit("mlb").alias("sport"), "season", F.col("team").alias("home_team"), F.col("opponent").alias("away_team"),
        F.col("runs_for").alias("home_score"), F.col("runs_against").alias("away_score"))
    return rate_teams(staging.stage_league_games(land.league_games).select(*columns).unionByName(baseball))
