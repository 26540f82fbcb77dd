"""Edge cases of landing, conforming, publishing and the marts, on small frames built here."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql import functions as F

from sportlake.functions.conform import cast_for_union, conform_types, normalize_missing
from sportlake.functions.lineage import iso_clock, stamp_lineage
from sportlake.operators import marts, staging
from sportlake.plans import ingest, publish
from sportlake.sinks.bronze import Lake
from sportlake.sinks.serving import LakeServing

CLOCK = "2024-01-01T00:00:00"


def _lines(spark, season, n=2):
    return spark.createDataFrame([Row(Name=f"P{i}", AB=500 + i, H=140, season=season) for i in range(n)])


def test_replace_keeps_only_last_season_and_season_mode_keeps_both(spark, scratch):
    lake = Lake(spark, scratch)
    ingest.ingest_batting(_lines(spark, 2023).unionByName(_lines(spark, 2024)), lake, 2023, CLOCK)
    ingest.ingest_batting(_lines(spark, 2023).unionByName(_lines(spark, 2024)), lake, 2024, CLOCK)
    assert {r.season for r in lake.read("mlb", "batting").collect()} == {2024}
    seasons = Lake(spark, f"{scratch}/seasons")
    both = _lines(spark, 2023).unionByName(_lines(spark, 2024))
    ingest.ingest_batting_seasons(both, seasons, [2023, 2024, 2023], CLOCK)
    got = seasons.read("mlb", "batting")
    assert sorted((r.season, r.Name) for r in got.collect()) == [
        (2023, "P0"), (2023, "P1"), (2024, "P0"), (2024, "P1")]


def test_empty_extract_leaves_table_and_is_skipped(spark, scratch):
    lake = Lake(spark, scratch)
    ingest.ingest_batting(_lines(spark, 2024), lake, 2024, CLOCK)
    result = ingest.ingest_batting(_lines(spark, 2024), lake, 1999, CLOCK)
    assert result.status == "skipped" and result.rows == 0
    assert lake.read("mlb", "batting").count() == 2


def test_wide_integers_and_nulls_stay_exact(spark):
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(big,), (None,)], "v bigint")
    out = conform_types(df)
    assert out.schema["v"].dataType.typeName() == "long"
    assert sorted(r.v for r in out.collect() if r.v is not None) == [big]


def test_booleans_stay_boolean_and_markers_become_null_when_asked(spark):
    df = spark.createDataFrame([(True, "<NA>"), (None, "NaT"), (False, "x")], "b boolean, s string")
    out = normalize_missing(conform_types(df), text_markers=["<NA>", "NaT"])
    assert out.schema["b"].dataType.typeName() == "boolean"
    assert [r.s for r in out.collect()] == [None, None, "x"]
    assert [r.s for r in conform_types(df).collect()] == ["<NA>", "NaT", "x"]


def test_nan_becomes_null_in_doubles(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in conform_types(df).collect()] == [1.0, None, None]


def test_lineage_replaces_same_named_payload_columns(spark):
    df = spark.createDataFrame([Row(Season=1999, source="payload", value=1)])
    out = stamp_lineage(df, "pybaseball.test", 2024, "2024-01-01T00:00:00")
    assert out.columns == ["value", "ingested_at", "source", "season"]
    row = out.first()
    assert (row.ingested_at, row.source, row.season) == ("2024-01-01T00:00:00", "pybaseball.test", 2024)
    assert iso_clock("2024-01-01T00:00:00.250000") == "2024-01-01T00:00:00.250000"


def test_season_from_game_date_with_unreadable_dates(spark):
    df = spark.createDataFrame([("2023-12-31",), ("2024-01-01",), ("junk",), (" 2024-05-02 ",)], "game_date string")
    out = stamp_lineage(df, "s", None, CLOCK, season_from="game_date")
    assert [r.season for r in out.collect()] == [2023, 2024, None, 2024]


def test_extracts_that_disagree_on_types_stack_as_text(spark):
    a = spark.createDataFrame([("NYY", 5)], "team string, Attendance int")
    b = spark.createDataFrame([("BOS", "5,000")], "team string, Attendance string")
    c = spark.createDataFrame([("TOR",)], "team string")
    frames = cast_for_union([a, b, c])
    out = frames[0].unionByName(frames[1], allowMissingColumns=True).unionByName(frames[2], allowMissingColumns=True)
    assert out.schema["Attendance"].dataType.typeName() == "string"
    assert sorted((r.team, r.Attendance) for r in out.collect()) == [("BOS", "5,000"), ("NYY", "5"), ("TOR", None)]


def test_publish_fails_on_missing_table_and_rerun_repairs(spark, scratch):
    lake, serving = Lake(spark, f"{scratch}/bronze"), LakeServing(spark, f"{scratch}/serving")
    for t in ("statcast", "batting"):
        ingest.ingest_dataset(_lines(spark, 2024), lake, "mlb", t, "s", as_of=CLOCK)
    with pytest.raises(AnalysisException):
        publish.publish_domain(lake, serving, tables=["statcast", "batting", "pitching"])
    assert serving.read("raw_mlb", "batting").count() == 2
    ingest.ingest_dataset(_lines(spark, 2024, 3), lake, "mlb", "pitching", "s", as_of=CLOCK)
    report = {r.table: r.rows for r in publish.publish_domain(
        lake, serving, tables=["statcast", "batting", "pitching"]).collect()}
    assert report == {"statcast": 2, "batting": 2, "pitching": 3}


def test_new_namespace_is_created(spark, scratch):
    lake = Lake(spark, scratch)
    assert not lake.exists("nhl", "schedules")
    ingest.ingest_dataset(_lines(spark, 2030), lake, "nhl", "schedules", "s", as_of=CLOCK)
    assert lake.readable(f"{scratch}/nhl/_namespace") and lake.exists("nhl", "schedules")


def _franchises(spark):
    return spark.createDataFrame([Row(abbreviation="NYA", name="New York Aces", sport="mlb", league="AL",
                                      division="East")])


def _batting_row(**kw):
    base = dict(Name=" Jo Doe ", Age=30, Lev="Maj-AL", Tm="New York", G=10, PA=0, AB=0, R=0, H=0, X2B=0,
                X3B=0, HR=0, RBI=0, BB=0, IBB=0, SO=0, HBP=0, SH=0, SF=0, GDP=0, SB=0, CS=None,
                mlbID=1, season=2024)
    base.update(kw)
    return Row(**base)


BATTING_SCHEMA = ("Name string, Age bigint, Lev string, Tm string, G bigint, PA bigint, AB bigint, R bigint, "
                  "H bigint, X2B bigint, X3B bigint, HR bigint, RBI bigint, BB bigint, IBB bigint, SO bigint, "
                  "HBP bigint, SH bigint, SF bigint, GDP bigint, SB bigint, CS bigint, mlbID bigint, season int")


def test_zero_at_bats_give_null_rates_and_traded_lines_sum(spark):
    lines = spark.createDataFrame([_batting_row(), _batting_row(Tm="Elsewhere", AB=10, H=3, PA=11, BB=1)],
                                  BATTING_SCHEMA)
    fct = marts.fct_mlb_batting_season(staging.stage_batting(lines, _franchises(spark))).collect()
    assert len(fct) == 1 and fct[0].teams == 2 and fct[0].ab == 10
    assert math.isclose(fct[0].avg, 0.3)
    lone = spark.createDataFrame([_batting_row()], BATTING_SCHEMA)
    one = marts.fct_mlb_batting_season(staging.stage_batting(lone, _franchises(spark))).first()
    assert one.avg is None and one.slg is None and one.obp is None


def test_box_score_innings_become_outs(spark):
    ip = spark.createDataFrame([(6.2,), (0.1,), (None,), (200.0,)], "IP double")
    from sportlake.functions.parse import innings_to_outs
    assert [r.o for r in ip.select(innings_to_outs("IP").alias("o")).collect()] == [20, 1, None, 600]


def test_doubleheader_keeps_both_games(spark):
    # Schedule rows made up for the test: one doubleheader listed by both teams.
    rows = []
    for n in (1, 2):
        rows.append(Row(Date=f"Sunday, Jul 7 ({n})", Tm="NYA", Home_Away="Home", Opp="BOS", W_L="W", R=3, RA=1,
                        Inn=None, Win="A", Loss="B", Save=None, Time="3:01", D_N="D", Attendance=100,
                        team="NYA", season=2024))
        rows.append(Row(Date=f"Sunday, Jul 7 ({n})", Tm="BOS", Home_Away="@", Opp="NYA", W_L="L", R=1, RA=3,
                        Inn=None, Win="A", Loss="B", Save=None, Time="3:01", D_N="D", Attendance=100,
                        team="BOS", season=2024))
    schema = ("Date string, Tm string, Home_Away string, Opp string, W_L string, R bigint, RA bigint, "
              "Inn bigint, Win string, Loss string, Save string, Time string, D_N string, Attendance bigint, "
              "team string, season int")
    stg = staging.stage_schedules(spark.createDataFrame(rows, schema))
    empty_games = spark.createDataFrame([], staging.stage_league_games(spark.createDataFrame(
        [], "game_id bigint, sport string, season int, game_type string, week int, gameday string, "
            "gametime string, home_team string, away_team string, home_score int, away_score int, "
            "overtime int, location string, landed_at timestamp_ntz")).schema)
    daily = marts.fct_daily_schedule(stg, empty_games).collect()
    assert len(daily) == 2 and all(r.game_date == date(2024, 7, 7) and r.result == "home_win" for r in daily)
    assert sorted(r.game_number for r in stg.collect()) == [1, 1, 2, 2]


def test_checked_broadcast_falls_back_for_large_tables(spark):
    from sportlake.operators.joins import bounded_broadcast
    big = spark.range(1000).withColumn("k", F.col("id"))
    plan = big.join(bounded_broadcast(big, max_rows=10), "k")._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()
