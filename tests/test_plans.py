"""Physical plans: filters reach the scan, reference tables are broadcast, no Python in transforms."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from sportlake.plans import baseball, leagues
from sportlake.plans.landing import Landing
from sportlake.sinks.bronze import Lake
from sportlake.sources.extracts import source_pitch_range
from sportlake.plans import ingest


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_pitch_date_range_reaches_the_scan(spark, sf01):
    text = plan(source_pitch_range(Landing(spark, sf01).pitches, "2024-05-01", "2024-05-07"))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(game_date,2024-05-01)" in text


def test_season_filter_prunes_bronze_partitions(spark, sf001, scratch):
    lake = Lake(spark, scratch)
    ingest.ingest_batting(Landing(spark, sf001).batting_lines, lake, 2024, "2024-01-01T00:00:00")
    text = plan(lake.read("mlb", "batting").where(F.col("season") == 2024).select("Name"))
    assert "PartitionFilters: [isnotnull(season" in text and "ReadSchema: struct<Name:string>" in text


def test_franchise_lookup_is_broadcast(spark, sf01):
    assert "BroadcastHashJoin" in plan(baseball.stage_batting(spark, sf01))


def test_latest_row_per_key_is_limited_before_the_shuffle(spark, sf01):
    text = plan(baseball.dedupe_pitches(spark, sf01))
    first_limit, exchange = text.index("WindowGroupLimit"), text.index("Exchange")
    assert text.count("WindowGroupLimit") >= 2 and first_limit < exchange


def test_leaderboard_rank_is_limited_per_partition(spark, sf01):
    assert plan(baseball.season_leaders(spark, sf01)).count("WindowGroupLimit") >= 2


def test_pitch_aggregations_prune_columns(spark, sf01):
    text = plan(baseball.pitch_mix(spark, sf01))
    scan = text[text.index("ReadSchema"):].splitlines()[0]
    assert "des:" not in scan and "launch_speed" not in scan


@pytest.mark.parametrize("module,name", [
    (baseball, "stage_statcast"), (baseball, "fct_mlb_batting_season"), (baseball, "dim_mlb_players"),
    (baseball, "pitch_mix"), (baseball, "pitches_with_names"), (baseball, "mlb_standings"),
    (baseball, "quarantine_bad_pitches"), (leagues, "fct_nfl_player_weekly"), (leagues, "dim_nba_players"),
])
def test_transforms_run_without_python(spark, sf01, module, name):
    text = plan(getattr(module, name)(spark, sf01))
    assert "EvalPython" not in text and "PythonUDF" not in text
