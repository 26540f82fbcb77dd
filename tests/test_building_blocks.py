"""Each ingest building block, run alone over landed tables, agrees with its reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sportlake.plans import building_blocks
from sportlake.sources.statsapi import BODY_SCHEMA

QUERIES = ["source_pitch_range", "source_batting_season", "source_pitching_season", "source_team_schedules",
           "scan_bronze", "conform_types", "normalize_missing", "stamp_lineage", "assign_season"]


def test_flattened_bodies_round_trip(spark, odd):
    flat = building_blocks.flatten_to_text(spark, odd)
    assert dict(flat.dtypes)["parsed"] == "string"
    back = flat.select("page_id", F.from_json("parsed", BODY_SCHEMA).alias("again"))
    pages = spark.read.parquet(f"{odd}/stats_pages.parquet").select(
        "page_id", F.from_json("body", BODY_SCHEMA).alias("orig"))
    joined = back.join(pages, "page_id")
    assert joined.count() == pages.count()
    assert joined.where(F.to_json("again") != F.to_json("orig")).count() == 0
    sample = flat.where(F.col("parsed").isNotNull()).first()
    assert "stats" in json.loads(sample.parsed)
