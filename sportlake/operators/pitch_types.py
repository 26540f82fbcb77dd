"""Pitch types from how a pitch was thrown.

A Gaussian naive Bayes classifier: one aggregation over the training pitches
gives each type's share and the mean and spread of every measurement.  A
measurement that a pitch lacks is left out of its score, so rows with missing
values need no filling in.  The model is a table of one row per type.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Measurements of the throw itself.
PLAIN = ("release_speed", "release_spin_rate", "release_extension", "release_pos_z", "pfx_z", "vy0")
#: Sideways measurements, which change sign with the throwing hand.
SIDEWAYS = ("release_pos_x", "pfx_x")
MEASURES = (*PLAIN, *SIDEWAYS, "spin_axis")

#: Pitches' worth of the overall spread that every type's spread starts from.
PRIOR_PITCHES = 20
#: More types than this are no pitch types; the model would not fit a query plan.
MAX_TYPES = 200


def throw_measures(pitches: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the measurements as doubles, seen from the pitching arm's side; NaN becomes null."""
    left = F.col("p_throws") == "L"
    mirrored = {name: F.when(left, -F.col(name)).otherwise(F.col(name)) for name in SIDEWAYS}
    mirrored["spin_axis"] = F.when(left, 360 - F.col("spin_axis")).otherwise(F.col("spin_axis"))
    values = {name: mirrored.get(name, F.col(name)).cast("double") for name in MEASURES}
    return pitches.select(*keep, *(F.nanvl(value, F.lit(None)).alias(name) for name, value in values.items()))


def fit_pitch_types(throws: DataFrame) -> DataFrame:
    """The model from ``throws(pitch_type, measurements)``: one row per type with its count, means and variances.

    Rows without a type are left out.
    """
    known = throws.where("pitch_type IS NOT NULL")
    sums = [named for name in MEASURES for named in (
        F.count(name).alias(f"{name}_n"), F.avg(name).alias(f"{name}_mean"), F.var_pop(name).alias(f"{name}_var"))]
    return known.groupBy("pitch_type").agg(F.count("*").alias("pitches"), *sums)


def _log_density(name: str, row: Row, spread: float) -> Column | None:
    """How likely the type is to give this measurement, on a log scale; 0 for a pitch that lacks it."""
    n, mean = row[f"{name}_n"], row[f"{name}_mean"]
    if not n or not spread:
        return None
    variance = (n * row[f"{name}_var"] + PRIOR_PITCHES * spread) / (n + PRIOR_PITCHES)
    away = F.col(name) - mean
    return F.coalesce(away * away * (-0.5 / variance) - 0.5 * math.log(variance), F.lit(0.0))


def propose_types(throws: DataFrame, model: DataFrame) -> DataFrame:
    """``throws`` with ``proposed_type`` and its ``probability``; both are null when the model knows no type.

    Of equally likely types the last in code-point order is proposed.
    """
    types = model.orderBy("pitch_type").limit(MAX_TYPES + 1).collect()
    if len(types) > MAX_TYPES:
        raise ValueError(f"more than {MAX_TYPES} pitch types")
    if not types:
        return throws.withColumns({"proposed_type": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    total = sum(row.pitches for row in types)
    # The spread of a measurement within the types, pooled over all of them.
    spread = {name: sum(row[f"{name}_n"] * (row[f"{name}_var"] or 0) for row in types)
              / max(1, sum(row[f"{name}_n"] for row in types)) for name in MEASURES}
    scores = []
    for row in types:
        parts = [_log_density(name, row, spread[name]) for name in MEASURES]
        score = reduce(add, (part for part in parts if part is not None), F.lit(math.log(row.pitches / total)))
        scores.append(F.struct(score.alias("score"), F.lit(row.pitch_type).alias("type")))
    scored = throws.withColumn("_scores", F.array(*scores)).withColumn("_best", F.array_max("_scores"))
    others = F.aggregate("_scores", F.lit(0.0), lambda total, one: total + F.exp(one.score - F.col("_best.score")))
    return scored.withColumns({"proposed_type": F.col("_best.type"), "probability": 1 / others}).drop("_scores", "_best")
