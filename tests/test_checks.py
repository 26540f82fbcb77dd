"""Data-contract checks agree with their reference SQL on landed data."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sportlake.operators.checks import compare_copies, team_list
from sportlake.plans import quality
from sportlake.plans.sql import reference_sql
from tests.compare import assert_same, duck

QUERIES = ["check_row_counts", "check_lineage", "reconcile_counts", "check_idempotent",
           "check_team_codes", "check_not_null", "check_unique", "check_accepted_values",
           "check_freshness"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf01, name):
    assert_same(getattr(quality, name)(spark, sf01), reference_sql(name), sf01)


@pytest.mark.parametrize("name", QUERIES)
def test_odd_rows(spark, odd, name):
    assert_same(getattr(quality, name)(spark, odd), reference_sql(name), odd)


def test_partitions_follow_seasons(spark, sf01):
    report = quality.check_partitions(spark, sf01)
    assert report.where(~F.col("ok") | (F.col("files") < 1)).count() == 0
    got = {(r["table"], r["season"]): r["rows"] for r in report.collect()}
    want = duck(reference_sql("reconcile_counts"), sf01)
    assert got == {(r.table, None if pd.isna(r.season) else int(r.season)): r.source_rows
                   for r in want.itertuples()}


def test_lost_lineage_and_a_short_team_list_are_caught(spark):
    # Made-up rows.
    bronze = {"batting": spark.createDataFrame([("2024", "lines", 2024)], "ingested_at string, source string, season int")}
    assert quality.same_lineage(spark, bronze, bronze).where("ok").count() == 3
    with pytest.raises(RuntimeError, match="source"):
        quality.same_lineage(spark, bronze, {"batting": bronze["batting"].drop("source")})
    codes = [("mlb", f"T{chr(65 + i // 26)}{chr(65 + i % 26)}") for i in range(30)]
    assert team_list(spark.createDataFrame(codes, "sport string, abbreviation string")).count() == 30
    with pytest.raises(ValueError, match="29"):
        team_list(spark.createDataFrame(codes[1:], "sport string, abbreviation string"))


def test_copies_differ_by_rows_and_by_places_of_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 2)], "x int, y int")
    b = spark.createDataFrame([(1, None), (None, 1), (2, 2)], "x int, y int")
    row = compare_copies(spark, {"t": a}, {"t": b}).first()
    assert (row.rows_first, row.rows_second, row.only_first, row.only_second, row.ok) == (3, 3, 1, 1, False)


def test_planted_changes_between_copies_are_counted_exactly(spark):
    a = spark.range(50_000).selectExpr("id % 20000 AS x", "cast(id % 7 AS string) AS y")
    changed = a.where("x <> 11").union(spark.createDataFrame([(-1, "new")] * 5 + [(-2, None)], "x long, y string"))
    found = {r.table: r for r in compare_copies(spark, {"same": a, "changed": a, "empty": a.limit(0)}, {
        "same": a.repartition(5), "changed": changed, "empty": a.limit(0)}).collect()}
    gone = a.where("x = 11").count()
    assert tuple(found["same"]) == ("same", 50_000, 50_000, 0, 0, True)
    assert tuple(found["changed"]) == ("changed", 50_000, 50_006 - gone, gone, 6, False)
    assert tuple(found["empty"]) == ("empty", 0, 0, 0, 0, True)
    # Two rows twice each: the same number of rows, and pairs that cancel out under exclusive or.
    twice = [spark.createDataFrame([(i, "x")] * 2, "x long, y string") for i in (1, 2)]
    assert compare_copies(spark, {"t": twice[0]}, {"t": twice[1]}).first()[3:5] == (2, 2)
