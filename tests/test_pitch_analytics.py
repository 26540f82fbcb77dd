"""Pitch-level queries agree with their reference SQL; sketches stay in bounds."""

from __future__ import annotations

import math

import pytest

from sportlake.operators import pitching
from sportlake.plans import baseball
from sportlake.plans.sql import reference_sql
from tests.compare import assert_same, duck

QUERIES = ["dedupe_pitches", "stage_statcast", "stage_schedules", "attach_team_seed", "mlb_standings",
           "fct_daily_schedule", "pitch_mix", "pitcher_game_logs", "plate_appearances",
           "batter_vs_pitcher", "statcast_batting_season", "pitches_with_names"]


def _exact_quantile(speeds, q):
    speeds = sorted(speeds)
    need = math.ceil(q * len(speeds))
    return speeds[max(need, 1) - 1]


@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_release_speed_quantiles_within_one_percent(spark, request, landing):
    root = request.getfixturevalue(landing)
    got = {(r.pitcher, r.season): r for r in baseball.approx_release_speed_quantiles(spark, root).collect()}
    speeds = duck(reference_sql("pitch_outcomes"), root)
    speeds = speeds[speeds.season.notna() & speeds.speed.notna()]
    assert len(got) == speeds.groupby(["pitcher", "season"]).ngroups
    for (pitcher, season), grp in speeds.groupby(["pitcher", "season"]):
        row = got[(pitcher, int(season))]
        values = list(grp.speed)
        assert row.n == len(values)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            want = _exact_quantile(values, q)
            assert abs(v - want) <= 0.01 * abs(want), (pitcher, season, q, v, want)


@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_distinct_batters_within_five_percent(spark, request, landing):
    root = request.getfixturevalue(landing)
    got = {(r.pitcher, r.season): r.batters_estimate
           for r in baseball.approx_distinct_batters(spark, root).collect()}
    exact = duck(reference_sql("pitch_outcomes"), root)
    exact = exact[exact.season.notna()].groupby(["pitcher", "season"]).batter.nunique()
    assert len(got) == len(exact)
    for (pitcher, season), n in exact.items():
        assert abs(got[(pitcher, int(season))] - n) <= 0.05 * n


def test_distinct_batters_are_held_one_by_one_while_they_are_few(spark):
    # Made-up pitches: twenty pitchers with 500 batters each. A sketch of full size would be off by some.
    faced = spark.range(10_000).selectExpr("id % 20 AS pitcher", "id AS batter", "'2024-05-01' AS game_date")
    found = pitching.approx_distinct_batters(faced.union(faced)).collect()
    assert sorted((r.pitcher, r.batters_estimate) for r in found) == [(i, 500.0) for i in range(20)]


@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_quarantine_matches_reference_sql(spark, request, landing):
    root = request.getfixturevalue(landing)
    assert_same(baseball.quarantine_bad_pitches(spark, root), reference_sql("quarantine_bad_pitches"), root)


def test_quarantine_keeps_every_row(spark, odd):
    from sportlake.operators.staging import quarantine_pitches
    from sportlake.plans.landing import Landing

    pitches = Landing(spark, odd).pitches
    clean, bad, counted = quarantine_pitches(pitches)
    assert clean.count() + bad.count() == pitches.count()
    assert clean.count() == clean.distinct().count()
    counted.unpersist()


def test_heavily_repeated_row_is_quarantined_in_chunks(spark, monkeypatch):
    from sportlake.operators import staging

    monkeypatch.setattr(staging, "COPIES_PER_TASK", 3)
    cols = "game_date string, release_speed double, game_pk bigint"
    # Pitch rows made up for the test: one row repeated ten times, one twice, one bad.
    rows = [("2024-05-01", 90.0, 1)] * 10 + [("2024-05-02", 91.0, 2)] * 2 + [("junk", 92.0, 3)]
    clean, bad, _ = staging.quarantine_pitches(spark.createDataFrame(rows, cols))
    assert sorted(r.game_pk for r in clean.collect()) == [1, 2]
    got = sorted((r.game_pk, r.reason) for r in bad.collect())
    assert got == [(1, "duplicate")] * 9 + [(2, "duplicate"), (3, "bad_game_date")]


def test_only_repeated_rows_are_grouped(spark):
    from sportlake.operators.staging import quarantine_pitches

    # Pitch rows made up for the test; NaN equals NaN, and zero equals minus zero.
    rows = [("2024-05-01", 90.0, float(i), i) for i in range(1000)]
    rows += [("2024-05-01", None, float("nan"), 5000)] * 2 + [("2024-05-01", 91.0, 0.0, 5001), ("2024-05-01", 91.0, -0.0, 5001)]
    cols = "game_date string, release_speed double, plate_x double, game_pk bigint"
    clean, bad, counted = quarantine_pitches(spark.createDataFrame(rows, cols))
    assert sorted(r.game_pk for r in clean.collect()) == [*range(1000), 5000, 5001]
    assert sorted((r.game_pk, r.reason) for r in bad.collect()) == [(5000, "duplicate"), (5001, "duplicate")]
    assert 2 <= counted.count() < 10
    counted.unpersist()
