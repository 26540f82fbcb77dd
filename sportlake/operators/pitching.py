"""Pitch-level analytics over the deduplicated pitch table.

All of these start from :func:`sportlake.operators.staging.dedupe_pitches`
(one current row per pitch) and aggregate with built-in functions, so each
is a partial aggregation on the map side followed by one shuffle on the
grouping key.  One pitcher can throw a large share of all pitches; partial
aggregation (and, for the approximate sketches, mergeable sketch buffers)
keeps that pitcher's rows from gathering in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportlake.functions.events import pa_flags
from sportlake.functions.parse import parse_ymd
from sportlake.operators.joins import bounded_broadcast
from sportlake.operators.marts import ratio

_OUTCOMES = ("pa", "ab", "hits", "home_runs", "strikeouts", "walks")


def _speed():
    """Release speed with NaN as null."""
    return F.nanvl("release_speed", F.lit(None).cast("double"))


def _with_season(pitches: DataFrame) -> DataFrame:
    """Pitches with ``season`` from a readable game date; unreadable ones left out."""
    return (pitches.withColumn("season", F.year(parse_ymd("game_date")))
            .where(F.col("season").isNotNull()))


def _outcome_sums(*extra):
    flags = pa_flags("events")
    return [F.sum(flags[k]).cast("bigint").alias(k) for k in _OUTCOMES] + list(extra)


def pitch_mix(dedup: DataFrame) -> DataFrame:
    """Each pitcher's pitch types per season: count, share, average and top speed."""
    p = _with_season(dedup).where(F.col("pitch_type").isNotNull())
    mix = p.groupBy("pitcher", "season", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.avg(_speed()).alias("avg_speed"),
        F.max(_speed()).alias("max_speed"))
    # At most one row per pitch type per pitcher-season reaches this window.
    total = F.sum("pitches").over(Window.partitionBy("pitcher", "season"))
    return mix.select("pitcher", "season", "pitch_type", "pitches",
                      (F.col("pitches") / total).alias("share"), "avg_speed", "max_speed")


def pitcher_game_logs(dedup: DataFrame) -> DataFrame:
    """Per pitcher and game: pitches, batters faced and plate-appearance outcomes."""
    flags = pa_flags("events")
    logs = dedup.groupBy("pitcher", "game_pk").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.sum(flags["pa"]).cast("bigint").alias("batters_faced"),
        F.sum(flags["strikeouts"]).cast("bigint").alias("strikeouts"),
        F.sum(flags["walks"]).cast("bigint").alias("walks"),
        F.sum(flags["hits"]).cast("bigint").alias("hits"),
        F.sum(flags["home_runs"]).cast("bigint").alias("home_runs"),
        F.max(parse_ymd("game_date")).alias("_date"))
    # The game's date over all its pitches: a window over the few pitcher
    # rows of each game, so the pitches are read and deduplicated once.
    game_date = F.max("_date").over(Window.partitionBy("game_pk"))
    return logs.select("pitcher", "game_pk", game_date.alias("game_date"), "pitches", "batters_faced",
                       "strikeouts", "walks", "hits", "home_runs")


def plate_appearances(dedup: DataFrame) -> DataFrame:
    """One row per plate appearance, described by its last pitch."""
    last = F.max_by(F.struct("batter", "pitcher", "inning", "inning_topbot", "events"),
                    "pitch_number")
    pa = dedup.groupBy("game_pk", "at_bat_number").agg(
        last.alias("_last"), F.count(F.lit(1)).alias("pitches"))
    return pa.select("game_pk", "at_bat_number", "_last.batter", "_last.pitcher", "_last.inning",
                     "_last.inning_topbot", "pitches", F.col("_last.events").alias("result"))


def batter_vs_pitcher(dedup: DataFrame) -> DataFrame:
    """Career matchups: pitches and plate-appearance outcomes per (batter, pitcher)."""
    flags = pa_flags("events")
    return dedup.groupBy("batter", "pitcher").agg(
        F.count(F.lit(1)).alias("pitches"),
        *[F.sum(flags[k]).cast("bigint").alias(k)
          for k in ("pa", "ab", "hits", "home_runs", "strikeouts", "walks")])


def statcast_batting_season(dedup: DataFrame) -> DataFrame:
    """Season batting per batter from pitch tracking, with exit velocity."""
    p = _with_season(dedup)
    ls = F.nanvl("launch_speed", F.lit(None).cast("double"))
    agg = p.groupBy("batter", "season").agg(
        *_outcome_sums(),
        F.count(ls).alias("batted_balls"),
        F.avg(ls).alias("avg_exit_velocity"),
        F.count_if(ls >= 95).alias("_hard"))
    return agg.select(
        "batter", "season", "pa", "ab", "hits", "home_runs", "strikeouts", "walks",
        ratio(F.col("hits"), F.col("ab")).alias("avg"),
        "batted_balls", "avg_exit_velocity",
        ratio(F.col("_hard"), F.col("batted_balls")).alias("hard_hit_rate"))


def pitches_with_names(dedup: DataFrame, dim_players: DataFrame, franchises: DataFrame) -> DataFrame:
    """Pitches with pitcher, batter and both franchise names attached.

    Player names and the franchise list are broadcast after a size check.
    Should the names outgrow it, adaptive execution splits the partition of a
    pitcher who throws a large share of pitches.
    """
    names = bounded_broadcast(dim_players.select("player_id", "player_name"))
    pitcher_names = names.select(F.col("player_id").alias("pitcher"),
                                 F.col("player_name").alias("pitcher_name"))
    batter_names = names.select(F.col("player_id").alias("batter"),
                                F.col("player_name").alias("batter_name"))
    teams = bounded_broadcast(franchises.select("abbreviation", "name"))
    home = teams.select(F.col("abbreviation").alias("home_team"), F.col("name").alias("home_team_name"))
    away = teams.select(F.col("abbreviation").alias("away_team"), F.col("name").alias("away_team_name"))
    p = dedup.select("game_pk", "at_bat_number", "pitch_number", "pitcher", "batter", "home_team",
                     "away_team", "pitch_type", _speed().alias("release_speed"))
    return (p.join(pitcher_names, "pitcher", "left").join(batter_names, "batter", "left")
            .join(home, "home_team", "left").join(away, "away_team", "left")
            .select("game_pk", "at_bat_number", "pitch_number", "pitcher", "pitcher_name", "batter",
                    "batter_name", "home_team", "home_team_name", "away_team", "away_team_name",
                    "pitch_type", "release_speed"))


def approx_release_speed_quantiles(dedup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile release speed per pitcher-season.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is combined on the map side; ``accuracy`` bounds the rank error to
    ``1 / accuracy`` of the group size.
    """
    p = _with_season(dedup).withColumn("_speed", _speed()).where(F.col("_speed").isNotNull())
    agg = p.groupBy("pitcher", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_speed", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return agg.select("pitcher", "season", "n", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_batters(dedup: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batters faced per pitcher-season (HyperLogLog sketches).

    A sketch holds the few batters that it has seen and grows to its full size,
    set by ``rsd``, the largest relative standard deviation, only with
    thousands of them.  So memory and shuffle do not go by pitcher-seasons
    times the full size, which is 16 KB at one percent.
    """
    p = _with_season(dedup)
    sketch = F.hll_sketch_agg("batter", math.ceil(2 * math.log2(1.04 / rsd)))
    return p.groupBy("pitcher", "season").agg(F.hll_sketch_estimate(sketch).cast("double").alias("batters_estimate"))


def batting_splits_by_hand(dedup: DataFrame) -> DataFrame:
    """Season batting per batter split by the pitcher's throwing hand."""
    p = _with_season(dedup)
    agg = p.groupBy("batter", "season", F.col("p_throws").alias("pitcher_hand")).agg(*_outcome_sums())
    return agg.select("batter", "season", "pitcher_hand", "pa", "ab", "hits", "home_runs", "strikeouts",
                      "walks", ratio(F.col("hits"), F.col("ab")).alias("avg"))


def pitcher_workload(game_logs: DataFrame) -> DataFrame:
    """Pitches thrown by each pitcher in the 7 and 30 days up to each dated game.

    Game lines are first summed per pitcher and day, so the rolling window
    runs over at most one row per calendar day of a pitcher's career however
    many pitches they throw; the rolling sums are then joined back to the
    game lines (adaptive execution splits a prolific pitcher's partition of
    that join).
    """
    dated = game_logs.where(F.col("game_date").isNotNull()).withColumn("_day", F.unix_date("game_date"))
    daily = dated.groupBy("pitcher", "_day").agg(F.sum("pitches").alias("_p"), F.count(F.lit(1)).alias("_g"))
    by_day = Window.partitionBy("pitcher").orderBy("_day")
    rolling = daily.select(
        "pitcher", "_day",
        F.sum("_p").over(by_day.rangeBetween(-6, 0)).alias("pitches_7d"),
        F.sum("_p").over(by_day.rangeBetween(-29, 0)).alias("pitches_30d"),
        F.sum("_g").over(by_day.rangeBetween(-29, 0)).alias("games_30d"))
    return dated.join(rolling, ["pitcher", "_day"]).select(
        "pitcher", "game_pk", "game_date", "pitches", "pitches_7d", "pitches_30d", "games_30d")
