"""Proposed pitch types: missing measurements, unseen types and the landed pitches."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sportlake.operators.pitch_types import MEASURES, fit_pitch_types, propose_types, throw_measures
from sportlake.plans import ml
from sportlake.plans.baseball import dedupe_pitches

SCHEMA = "id int, pitch_type string, p_throws string, " + ", ".join(f"{name} double" for name in MEASURES)


def throws(spark, rows: list[dict]):
    values = [(i, row.get("pitch_type"), row.get("p_throws", "R"), *(row.get(name) for name in MEASURES))
              for i, row in enumerate(rows)]
    return throw_measures(spark.createDataFrame(values, SCHEMA), "id", "pitch_type")


def made_up(seed: int, n: int) -> list[dict]:
    """Pitches of two types that differ in speed and in sideways movement, which left-handers mirror."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        fast, left = i % 3 > 0, draw.random() < 0.3
        move = draw.gauss(1.0 if fast else -1.0, 0.4)
        rows.append({"pitch_type": "FF" if fast else "SL", "p_throws": "L" if left else "R",
                     "release_speed": draw.gauss(94 if fast else 85, 1.5), "pfx_x": -move if left else move})
    return rows


def test_types_are_proposed_from_whatever_was_measured(spark):
    model = fit_pitch_types(throws(spark, [*made_up(1, 900), {"release_speed": 70.0}]))
    assert {row.pitch_type: row.pitches for row in model.collect()} == {"FF": 600, "SL": 300}
    rows = [*made_up(2, 300), {"release_speed": 94.0}, {"pfx_x": -1.0}, {"pfx_x": -1.0, "p_throws": "L"}, {},
            {"release_speed": math.nan, "pfx_x": math.nan}]
    found = [row for row in propose_types(throws(spark, rows), model).orderBy("id").collect()]
    assert sum(row.proposed_type == row.pitch_type for row in found[:300]) >= 297
    assert [row.proposed_type for row in found[300:]] == ["FF", "SL", "FF", "FF", "FF"]
    assert found[303].probability == pytest.approx(2 / 3) == found[304].probability
    assert all(0 <= row.probability <= 1 for row in found)


def test_one_type_and_no_type(spark):
    rows = throws(spark, [{"pitch_type": "FF", "release_speed": 90.0}, {}])
    assert {(row.proposed_type, row.probability) for row in propose_types(rows, fit_pitch_types(rows)).collect()} == {("FF", 1.0)}
    nothing = propose_types(rows, fit_pitch_types(rows.limit(0))).collect()
    assert {(row.proposed_type, row.probability) for row in nothing} == {(None, None)}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_landed_pitches_get_the_right_type_more_often_than_the_usual_one(spark, request, scale):
    root = request.getfixturevalue(scale)
    found = ml.propose_pitch_types(spark, root).cache()
    dated = dedupe_pitches(spark, root).withColumn("year", F.year(F.try_to_date(F.trim("game_date"), "yyyy-MM-dd")))
    latest = dated.where(F.col("year") == dated.agg(F.max("year")).first()[0])
    key = ["game_pk", "at_bat_number", "pitch_number", "pitch_type"]
    assert found.select(key).exceptAll(latest.select(key)).isEmpty() and found.count() == latest.count()
    typed = found.where("pitch_type IS NOT NULL")
    right = typed.where("pitch_type = proposed_type").count()
    assert right > 1.5 * typed.groupBy("pitch_type").count().agg(F.max("count")).first()[0]
