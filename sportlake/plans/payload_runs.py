"""Runs over the landed official-service payloads (leaderboard CSV, stats JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.operators import payloads
from sportlake.plans import ingest, publish
from sportlake.plans.landing import Landing
from sportlake.plans.pipelines import RUN_CLOCK, latest_season, run_stores
from sportlake.sources import leaderboard, statsapi


def read_expected_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accepted batter leaderboard rows; rejected lines are written to a quarantine table."""
    lake, _ = run_stores(spark, "read_expected_stats")
    accepted, rejected = leaderboard.split_leaderboard(Landing(spark, landing_dir).leaderboard_csv, "batter")
    lake.create_namespace("mlb")
    rejected.write.mode("overwrite").parquet(lake.path("mlb", "expected_stats_batter_rejected"))
    return accepted


def ingest_expected_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the latest season's batter leaderboard as a bronze table."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "ingest_expected_stats")
    ingest.ingest_expected_stats(land.leaderboard_csv, lake, "batter",
                                 latest_season(land.leaderboard_csv.where("role = 'batter'")), RUN_CLOCK)
    return lake.read("mlb", "expected_stats_batter").select(
        *leaderboard.OUTPUT_COLUMNS, "ingested_at", "source")


def read_counting_hitting(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hitting splits of the current stats pages."""
    return statsapi.read_counting_hitting(Landing(spark, landing_dir).stats_pages)


def read_counting_pitching(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pitching splits of the current stats pages."""
    return statsapi.read_counting_pitching(Landing(spark, landing_dir).stats_pages)


def merge_player_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batters' expected stats with their official counting stats."""
    land = Landing(spark, landing_dir)
    return payloads.merge_player_stats(leaderboard.read_expected_stats(land.leaderboard_csv, "batter"),
                                       statsapi.read_counting_hitting(land.stats_pages))


def upsert_counting_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge all hitting pages into a keyed serving table, twice, and read it back."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "upsert_counting_stats")
    path = lake.path("serving", "counting_hitting")
    payloads.merge_counting_stats(spark, land.stats_pages, path)
    merged = payloads.merge_counting_stats(spark, land.stats_pages, path)
    return merged.select(*payloads.COUNTING_COLUMNS)


OFFICIAL_COLUMNS = (*payloads.EXPECTED_COLUMNS, *dict.fromkeys(payloads.BATTING_SUMS + payloads.PITCHING_SUMS),
                    "matched", "source", "ingested_at")


def refresh_official_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land and publish the latest season of official stats; returns the rows of both serving tables."""
    land = Landing(spark, landing_dir)
    lake, serving = run_stores(spark, "refresh_official_stats")
    tables = publish.refresh_official_stats(land.leaderboard_csv, land.stats_pages, lake, serving,
                                            latest_season(land.leaderboard_csv), RUN_CLOCK)
    if not tables:
        raise ValueError("the latest season has no readable leaderboard line")
    rows = None
    for table in tables:
        copy = serving.read("raw_mlb", table)
        copy = copy.select(F.lit(table).alias("table"), *[
            F.col(c) if c in copy.columns else F.lit(None).cast("bigint").alias(c) for c in OFFICIAL_COLUMNS])
        rows = copy if rows is None else rows.unionByName(copy)
    return rows
