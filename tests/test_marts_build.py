"""Mart build jobs report every model with its row count and no failing tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import Row

from sportlake.operators import checks
from sportlake.plans import marts_build
from sportlake.plans.landing import Landing


def test_stale_source_stops_the_build(spark, sf01, scratch):
    with pytest.raises(RuntimeError, match="stale"):
        marts_build.build_mlb_marts(spark, Landing(spark, sf01), scratch, datetime(2030, 1, 1), 24.0, 48.0)


def test_column_tests_count_failures(spark):
    rows = [Row(player_id=1, season=2024), Row(player_id=1, season=2024), Row(player_id=None, season=2023)]
    df = spark.createDataFrame(rows, "player_id bigint, season int")
    assert checks.column_tests(df, ["player_id", "season"], ["player_id", "season"]) == 2


def test_daily_schedule_with_bad_rows_fails(spark, scratch):
    schema = "game_date date, sport string, home_team string, away_team string, result string"
    good = (date(2024, 5, 1), "mlb", "AAA", "BBB", None)
    assert marts_build.build_daily_schedule(spark, spark.createDataFrame([good], schema), f"{scratch}/a").count() == 1
    for i, bad in enumerate([(None, *good[1:]), (good[0], "golf", *good[2:]), (*good[:3], None, None)]):
        with pytest.raises(RuntimeError, match="fails its tests"):
            marts_build.build_daily_schedule(spark, spark.createDataFrame([good, bad], schema), f"{scratch}/b{i}")
