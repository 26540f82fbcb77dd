"""Team strength from scores, adjusted for the strength of the opponents.

A team's rating is its mean scoring margin plus the mean rating of the teams it
played, which ties all teams of a season together in one system of linear
equations.  Spark sums the games up to one row per pair of teams; what is left
of a season is as small as its list of pairings, and is solved by conjugate
gradients in one task per season.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_SCHEMA = ("sport string, season int, team string, games bigint, avg_margin double, "
                 "schedule_strength double, rating double")


def linked_groups(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` teams the lowest team that it is linked to by the pairs ``(a, b)``."""
    group = np.arange(size)
    while True:
        lowest = group.copy()
        np.minimum.at(lowest, a, group[b])
        np.minimum.at(lowest, b, group[a])
        lowest = lowest[lowest]
        if (lowest == group).all():
            return group
        group = lowest


def solve_ratings(a: np.ndarray, b: np.ndarray, games: np.ndarray, margin: np.ndarray, size: int,
                  tolerance: float = 1e-10) -> np.ndarray:
    """The rating of each team, where ``games`` of team ``a`` against team ``b`` ended with ``margin`` in total.

    Every pair is listed from both sides.  Ratings are fixed up to one constant
    for each group of linked teams; the mean over a group's games is set to 0.
    """
    played, goal = (np.bincount(a, values, size) for values in (games, margin))

    def against(ratings: np.ndarray) -> np.ndarray:
        return np.bincount(a, games * ratings[b], size)

    ratings, left = np.zeros(size), goal.copy()
    step = scaled = left / played
    product = left @ scaled
    for _ in range(20 * size):
        if np.abs(left).max() <= tolerance * max(1.0, np.abs(goal).max()):
            break
        change = played * step - against(step)
        length = product / (step @ change)
        ratings += length * step
        left -= length * change
        scaled = left / played
        product, last = left @ scaled, product
        step = scaled + product / last * step
    group = linked_groups(a, b, size)
    centre = np.bincount(group, played * ratings, size) / np.maximum(np.bincount(group, played, size), 1)
    return ratings - centre[group]


def _rate_season(pairs: pa.Table) -> pa.Table:
    """Ratings of one season's teams from its pairs of teams."""
    number: dict[str | None, int] = {}
    a, b = (np.array([number.setdefault(team, len(number)) for team in pairs.column(side).to_pylist()])
            for side in ("team", "opponent"))
    games, margin = (pairs.column(name).to_numpy().astype(float) for name in ("games", "margin"))
    ratings = solve_ratings(a, b, games, margin, len(number))
    played = np.bincount(a, games)
    average, strength = np.bincount(a, margin) / played, np.bincount(a, games * ratings[b]) / played
    return pa.table({
        "sport": pa.repeat(pairs.column("sport")[0], len(number)), "season": pa.repeat(pairs.column("season")[0], len(number)),
        "team": pa.array(number, pa.string()), "games": pa.array(played.astype(np.int64)), "avg_margin": pa.array(average),
        "schedule_strength": pa.array(strength), "rating": pa.array(average + strength)})


def team_power_ratings(games: DataFrame) -> DataFrame:
    """Ratings per sport and season from ``games(sport, season, home_team, away_team, home_score, away_score)``.

    Games without both scores are left out.  Each game counts once for each of
    its two teams; repeated games count each time, which changes no rating when
    all games are repeated alike.
    """
    margin = (F.col("home_score") - F.col("away_score")).cast("double")
    sides = games.where(margin.isNotNull()).select("sport", F.col("season").cast("int").alias("season"), F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), margin.alias("margin")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), (-margin).alias("margin")))))
    pairs = sides.groupBy("sport", "season", "team", "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin"))
    return pairs.groupBy("sport", "season").applyInArrow(_rate_season, RATING_SCHEMA)
