"""Extracts whose columns and types disagree are stacked without losing rows or values."""

from __future__ import annotations

import itertools

from sportlake.functions.conform import stack_extracts
from sportlake.plans.ingest import SCHEDULE_TYPES, ingest_uneven_schedules
from sportlake.sinks.bronze import Lake

CLOCK = "2024-01-01T00:00:00"


def test_order_of_extracts_changes_nothing(spark):
    frames = [spark.createDataFrame([(1, "31000", 5)], "R bigint, Attendance string, extra int"),
              spark.createDataFrame([(2.5, 31000.0), (float("nan"), 1.5)], "r double, attendance double"),
              spark.sql("SELECT CAST(NULL AS void) AS R, 7L AS Attendance, 'text' AS extra"),
              spark.createDataFrame([], "R int, Save string")]
    types = {"R": "double", "Attendance": "string", "Save": "string", "Inn": "bigint"}
    results = set()
    for order in itertools.permutations(frames):
        stacked = stack_extracts(list(order), types)
        results.add((stacked.schema.simpleString(), tuple(sorted(map(str, stacked.collect())))))
    assert len(results) == 1
    schema, rows = results.pop()
    assert schema == "struct<R:double,Attendance:string,Save:string,Inn:bigint,extra:string>"
    assert rows == ("Row(R=1.0, Attendance='31000', Save=None, Inn=None, extra='5')",
                    "Row(R=2.5, Attendance='31000', Save=None, Inn=None, extra=None)",
                    "Row(R=None, Attendance='7', Save=None, Inn=None, extra='text')",
                    "Row(R=nan, Attendance='1.5', Save=None, Inn=None, extra=None)")


def test_uneven_schedules_are_landed_whole(spark, scratch):
    lake = Lake(spark, scratch)
    columns = "Date string, Opp string, R {0}, RA {0}, Inn bigint"
    extracts = {
        "BOS": spark.createDataFrame([("Monday, Apr 1", "NYY", 3, 2, None, "12000")] * 2,
                                     columns.format("bigint") + ", Attendance string"),
        "CHC": spark.createDataFrame([("Monday, Apr 1", "STL", 3.0, None, 11, 31000, "Smith")],
                                     columns.format("double") + ", Attendance bigint, Save string"),
        "SEA": spark.createDataFrame([], columns.format("bigint"))}
    ingest_uneven_schedules(extracts, lake, 2024, CLOCK)
    found = lake.read("mlb", "schedules")
    assert found.columns == [*SCHEDULE_TYPES, "ingested_at", "source", "season"]
    assert sorted((r.team, r.R, r.RA, r.Inn, r.Attendance, r.Save, r.season) for r in found.collect()) == [
        ("BOS", 3.0, 2.0, None, "12000", None, 2024), ("BOS", 3.0, 2.0, None, "12000", None, 2024),
        ("CHC", 3.0, None, 11, "31000", "Smith", 2024)]
    # A later run without any row leaves the table as it is.
    ingest_uneven_schedules({"SEA": extracts["SEA"]}, lake, 2025, CLOCK)
    assert lake.read("mlb", "schedules").count() == 3
