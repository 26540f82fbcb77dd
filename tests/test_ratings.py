"""Team ratings against a direct solution of the same equations, on games that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sportlake.operators.ratings import team_power_ratings
from sportlake.plans import leagues

SCHEMA = "sport string, season int, home_team string, away_team string, home_score int, away_score int"


def direct(games: list[tuple]) -> dict[str, float]:
    """Ratings of one season by dense least squares, each group of linked teams centred on its games."""
    teams = sorted({team for game in games for team in game[2:4]})
    place = {team: i for i, team in enumerate(teams)}
    matrix, margin = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for _, _, home, away, scored, allowed in games:
        for a, b, won in ((place[home], place[away], scored - allowed), (place[away], place[home], allowed - scored)):
            matrix[a, a] += 1
            matrix[a, b] -= 1
            margin[a] += won
    found = np.linalg.lstsq(matrix, margin, rcond=None)[0]
    reach = np.linalg.matrix_power((matrix != 0).astype(float), len(teams)) > 0
    played = np.diag(matrix)
    return {team: found[i] - (found[reach[i]] @ played[reach[i]]) / played[reach[i]].sum() for team, i in place.items()}


def season(seed: int, groups: int, sizes: int, games: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for group in range(groups):
        teams = [f"T{group}-{i}" for i in range(sizes)]
        for _ in range(games):
            home, away = draw.sample(teams, 2)
            rows.append(("nba", seed, home, away, draw.randint(60, 130), draw.randint(60, 130)))
    return rows


@pytest.mark.parametrize("seed,groups,sizes,games", [(1, 1, 30, 200), (2, 3, 7, 20), (3, 4, 2, 1), (4, 5, 9, 8)])
def test_ratings_match_a_direct_solution(spark, seed, groups, sizes, games):
    rows = season(seed, groups, sizes, games)
    expected = direct(rows)
    unplayed = [("nba", seed, "T0-0", "T0-1", None, None), ("nba", seed, "never", "played", 1, None)]
    for played in (rows + unplayed, rows[::-1] + rows):
        found = team_power_ratings(spark.createDataFrame(played, SCHEMA)).collect()
        assert {row.team: row.rating for row in found} == pytest.approx(expected, abs=1e-6)
        for row in found:
            assert row.rating == pytest.approx(row.avg_margin + row.schedule_strength, abs=1e-9)
    assert sum(row.games for row in found) == 4 * len(rows)


def test_a_chain_of_teams_is_solved_too(spark):
    rows = [("nhl", 2020, f"{i:03d}", f"{i + 1:03d}", 3, i % 4) for i in range(120)]
    found = team_power_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.team: row.rating for row in found} == pytest.approx(direct(rows), abs=1e-3)


def test_no_games_give_no_ratings(spark):
    assert team_power_ratings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_landed_teams_are_rated_per_season(spark, request, scale):
    found = leagues.team_power_ratings(spark, request.getfixturevalue(scale)).toPandas()
    assert set(found.sport) == {"mlb", "nfl", "nba", "nhl"} and not found.duplicated(["sport", "season", "team"]).any()
    weighted = (found.rating * found.games).groupby([found.sport, found.season]).sum()
    assert weighted.abs().max() < 1e-6
    assert (found.rating - found.avg_margin - found.schedule_strength).abs().max() < 1e-9
