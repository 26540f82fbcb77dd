"""Baseball staging views, marts and pitch analytics over a landing folder.

Every function here takes ``(spark, landing_dir)`` and returns a lazy frame
built from the landed extracts under ``landing_dir``; the work grows with the
tables and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sportlake.operators import marts, pitching, staging
from sportlake.operators.checks import team_list
from sportlake.plans.landing import Landing
from sportlake.plans.marts_build import build_daily_schedule
from sportlake.session import run_dir


def _staged_lines(land: Landing) -> tuple[DataFrame, DataFrame]:
    return (staging.stage_batting(land.batting_lines, land.franchises),
            staging.stage_pitching(land.pitching_lines, land.franchises))


# ------------------------------------------------------------------ staging

def stage_statcast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed, renamed pitch table with one current row per pitch."""
    return staging.stage_statcast(Landing(spark, landing_dir).pitches)


def stage_batting(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed, renamed season batting lines."""
    land = Landing(spark, landing_dir)
    return staging.stage_batting(land.batting_lines, land.franchises)


def stage_pitching(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed, renamed season pitching lines with innings as outs."""
    land = Landing(spark, landing_dir)
    return staging.stage_pitching(land.pitching_lines, land.franchises)


def stage_schedules(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-team schedule rows with dates, doubleheader numbers and results."""
    return staging.stage_schedules(Landing(spark, landing_dir).team_games)


def dedupe_pitches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed pitch extract reduced to one current row per pitch."""
    return staging.dedupe_pitches(Landing(spark, landing_dir).pitches)


def attach_team_seed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Schedule rows with team and opponent franchise attributes."""
    land = Landing(spark, landing_dir)
    return marts.attach_team_seed(staging.stage_schedules(land.team_games), team_list(land.franchises))


# -------------------------------------------------------------------- marts

def fct_mlb_batting_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season batting facts per player."""
    bat, _ = _staged_lines(Landing(spark, landing_dir))
    return marts.fct_mlb_batting_season(bat)


def fct_mlb_pitching_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season pitching facts per player."""
    _, pit = _staged_lines(Landing(spark, landing_dir))
    return marts.fct_mlb_pitching_season(pit)


def dim_mlb_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per baseball player."""
    bat, pit = _staged_lines(Landing(spark, landing_dir))
    return marts.dim_mlb_players(bat, pit)


def season_leaders(spark: SparkSession, landing_dir: str, k: int = 10, min_pa: int = 502) -> DataFrame:
    """Top qualified hitters by batting average per season."""
    bat, pit = _staged_lines(Landing(spark, landing_dir))
    return marts.season_leaders(marts.fct_mlb_batting_season(bat), marts.dim_mlb_players(bat, pit),
                                k=k, min_pa=min_pa)


def pitching_leaders(spark: SparkSession, landing_dir: str, k: int = 10, min_outs: int = 486) -> DataFrame:
    """Top qualified pitchers by lowest ERA per season."""
    bat, pit = _staged_lines(Landing(spark, landing_dir))
    return marts.pitching_leaders(marts.fct_mlb_pitching_season(pit), marts.dim_mlb_players(bat, pit),
                                  k=k, min_outs=min_outs)


def mlb_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Division standings per season."""
    land = Landing(spark, landing_dir)
    return marts.mlb_standings(staging.stage_schedules(land.team_games), land.franchises)


def fct_daily_schedule(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All games of the four leagues, saved as one tested mart table."""
    land = Landing(spark, landing_dir)
    schedule = marts.fct_daily_schedule(staging.stage_schedules(land.team_games),
                                        staging.stage_league_games(land.league_games))
    return build_daily_schedule(spark, schedule, f"{run_dir(spark, 'fct_daily_schedule')}/schedule")


# ---------------------------------------------------------- pitch analytics

def _dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    return staging.dedupe_pitches(Landing(spark, landing_dir).pitches)


def pitch_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pitch mix per pitcher and season."""
    return pitching.pitch_mix(_dedup(spark, landing_dir))


def pitcher_game_logs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pitcher and game line."""
    return pitching.pitcher_game_logs(_dedup(spark, landing_dir))


def plate_appearances(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per plate appearance."""
    return pitching.plate_appearances(_dedup(spark, landing_dir))


def batter_vs_pitcher(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Career batter-pitcher matchups."""
    return pitching.batter_vs_pitcher(_dedup(spark, landing_dir))


def statcast_batting_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season batting from pitch tracking."""
    return pitching.statcast_batting_season(_dedup(spark, landing_dir))


def pitches_with_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pitches with player and franchise names."""
    land = Landing(spark, landing_dir)
    bat, pit = _staged_lines(land)
    # Both the pitcher's and the batter's name come from the dimension, which is computed once.
    path = f"{run_dir(spark, 'pitches_with_names')}/players"
    marts.dim_mlb_players(bat, pit).write.parquet(path)
    return pitching.pitches_with_names(staging.dedupe_pitches(land.pitches), spark.read.parquet(path),
                                       land.franchises)


def approx_release_speed_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate release-speed percentiles per pitcher and season."""
    return pitching.approx_release_speed_quantiles(_dedup(spark, landing_dir))


def approx_distinct_batters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct batters faced per pitcher and season."""
    return pitching.approx_distinct_batters(_dedup(spark, landing_dir))


def quarantine_bad_pitches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantined pitch rows with their reason; clean rows go to the staging table."""
    from sportlake.plans.pipelines import run_stores

    lake, _ = run_stores(spark, "quarantine_bad_pitches")
    split = staging.quarantine_pitches(Landing(spark, landing_dir).pitches)
    lake.create_namespace("staging")
    split.clean.write.mode("overwrite").parquet(lake.path("staging", "pitches_clean"))
    split.quarantined.write.mode("overwrite").parquet(lake.path("staging", "pitches_quarantine"))
    split.counted.unpersist()
    return spark.read.parquet(lake.path("staging", "pitches_quarantine"))


def batting_splits_by_hand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season batting from pitch tracking split by pitcher hand."""
    return pitching.batting_splits_by_hand(_dedup(spark, landing_dir))


def pitcher_workload(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rolling 7- and 30-day pitch counts per pitcher at each dated game."""
    return pitching.pitcher_workload(pitching.pitcher_game_logs(_dedup(spark, landing_dir)))
