"""Feature tables match their SQL; models beat a constant baseline; metrics are exact."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from sportlake.plans import ml
from sportlake.plans.sql import reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["pitcher_lag_features", "nfl_game_features"])
def test_features_match_reference_sql(spark, sf01, odd, name):
    for root in (sf01, odd):
        assert_same(getattr(ml, name)(spark, root), reference_sql(name), root)


def _usable(root):
    lag = duck(reference_sql("pitcher_lag_features"), root)
    return lag[lag.prev_outs > 0]


@pytest.mark.parametrize("scale", ["sf01", "sf1"])
def test_strikeout_model_beats_training_mean(spark, request, scale):
    root = request.getfixturevalue(scale)
    usable = _usable(root)
    latest = usable.season.max()
    test, train = usable[usable.season == latest], usable[usable.season < latest]
    pred = ml.train_strikeout_model(spark, root).toPandas()
    assert sorted(zip(pred.player_id, pred.strikeouts)) == sorted(zip(test.player_id, test.strikeouts))
    assert np.isfinite(pred.prediction).all()
    if len(test) >= 30:
        rmse = math.sqrt(((pred.prediction - pred.strikeouts) ** 2).mean())
        baseline = math.sqrt(((train.strikeouts.mean() - test.strikeouts) ** 2).mean())
        assert rmse < baseline


def test_strikeout_model_is_deterministic(spark, sf01):
    a = ml.train_strikeout_model(spark, sf01).orderBy("player_id").toPandas()
    b = ml.train_strikeout_model(spark, sf01).orderBy("player_id").toPandas()
    assert np.allclose(a.prediction, b.prediction)


def test_tuning_marks_one_best_setting(spark, sf01):
    grid = ml.tune_strikeout_model(spark, sf01).toPandas()
    assert len(grid) == 6 and grid.best.sum() == 1
    assert np.isfinite(grid.rmse).all()
    best = grid[grid.best].iloc[0]
    assert best.rmse == grid.rmse.min()


def test_projections_are_nonnegative_and_cover_latest_season(spark, sf01):
    proj = ml.score_strikeout_projections(spark, sf01).toPandas()
    fct = duck(reference_sql("fct_mlb_pitching_season"), sf01)
    latest = fct.season.max()
    want = fct[(fct.season == latest) & (fct.outs > 0)]
    assert sorted(proj.player_id) == sorted(want.player_id)
    assert (proj.projected_strikeouts >= 0).all() and np.isfinite(proj.projected_strikeouts).all()


def test_each_run_adds_a_row_to_the_run_table(spark, sf01):
    before = {r.run_id for r in spark.read.parquet(ml.run_table(spark, "game_winner")).collect()} \
        if ml.game_winner_run(spark, sf01).count() else set()
    run = ml.game_winner_run(spark, sf01).toPandas()
    after = {r.run_id for r in spark.read.parquet(ml.run_table(spark, "game_winner")).collect()}
    assert len(run) == 1 and before and after - before == set(run.run_id)


def test_backtest_predicts_each_season_from_earlier_ones(spark, sf1):
    found = ml.backtest_strikeout_model(spark, sf1).orderBy("season").collect()
    usable = ml.pitcher_lag_features(spark, sf1).where("prev_outs > 0 AND strikeouts IS NOT NULL")
    sizes = {row.season: row["count"] for row in usable.groupBy("season").count().collect()}
    seasons = sorted(sizes)
    assert [row.season for row in found] == seasons[1:]
    assert [(row.n_train, row.n_test) for row in found] == [
        (sum(sizes[s] for s in seasons if s < row.season), sizes[row.season]) for row in found]
    large = [row for row in found if row.n_train >= 100 and row.n_test >= 30]
    assert large and sum(row.rmse for row in large) < sum(row.baseline_rmse for row in large)
    runs = spark.read.parquet(ml.run_table(spark, "strikeouts"))
    before = {row.run_id for row in runs.collect()}
    assert {row.run_id for row in found} <= before
    again = {row.run_id for row in ml.backtest_strikeout_model(spark, sf1).collect()}
    spark.catalog.refreshByPath(ml.run_table(spark, "strikeouts"))
    after = {row.run_id for row in spark.read.parquet(ml.run_table(spark, "strikeouts")).collect()}
    assert after == before | again and len(again) == len(found) and not again & before
