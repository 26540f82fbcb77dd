"""Data-contract check runs over a landing folder.

The bronze checks land every row of the four baseball extracts as bronze
tables (pitches get the season of their game date, null when unreadable; the
others keep their own), publish them where the check needs serving copies,
and report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sportlake.functions.events import EXPECTED_PA_RESULTS
from sportlake.operators import checks
from sportlake.operators.marts import SPORTS
from sportlake.plans import ingest, publish
from sportlake.plans.landing import Landing
from sportlake.plans.pipelines import RUN_CLOCK, run_stores
from sportlake.sinks.bronze import Lake
from sportlake.sinks.serving import LakeServing

# Clock and ages used by the freshness run.
FRESHNESS_AS_OF = datetime(2025, 1, 1)
FRESHNESS_WARN_HOURS = 24.0 * 30
FRESHNESS_ERROR_HOURS = 24.0 * 365

PITCH_KEY_COLUMNS = ("game_pk", "game_date", "batter", "pitcher", "pitch_type", "release_speed",
                     "launch_speed")


def _whole_domain(spark: SparkSession, landing_dir: str, job: str) -> tuple[Lake, LakeServing]:
    land = Landing(spark, landing_dir)
    lake, serving = run_stores(spark, job)
    ingest.land_whole_domain(land.pitches, land.batting_lines, land.pitching_lines, land.team_games,
                             lake, RUN_CLOCK)
    return lake, serving


def _bronze(lake: Lake) -> dict[str, DataFrame]:
    return {t: lake.read("mlb", t) for t in publish.MLB_TABLES}


def check_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Existence and row counts of the four bronze baseball tables."""
    lake, _ = _whole_domain(spark, landing_dir, "check_row_counts")
    found = {t: (lake.read("mlb", t) if lake.exists("mlb", t) else None) for t in publish.MLB_TABLES}
    return checks.check_row_counts(spark, found)


def check_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lineage columns and their nulls in each bronze table; raises if a published copy differs in them."""
    lake, serving = _whole_domain(spark, landing_dir, "check_lineage")
    publish.publish_domain(lake, serving)
    return same_lineage(spark, _bronze(lake), {t: serving.read("raw_mlb", t) for t in publish.MLB_TABLES})


def same_lineage(spark: SparkSession, bronze: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """The lineage report of ``bronze``, which that of its published ``copies`` must equal."""
    # Three rows a table.
    report, published = (checks.check_lineage(spark, tables).collect() for tables in (bronze, copies))
    lost = set(report) ^ set(published)
    if lost:
        raise RuntimeError(f"published copies differ in lineage: {sorted({(r.table, r.column) for r in lost})}")
    return spark.createDataFrame(report, "table string, column string, present boolean, nulls bigint, ok boolean")


def check_partitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season partition layout of each bronze table."""
    lake, _ = _whole_domain(spark, landing_dir, "check_partitions")
    return checks.check_partitions(_bronze(lake))


def reconcile_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-season row counts of bronze tables against their published copies."""
    lake, serving = _whole_domain(spark, landing_dir, "reconcile_counts")
    publish.publish_domain(lake, serving)
    targets = {t: serving.read("raw_mlb", t) for t in publish.MLB_TABLES}
    return checks.reconcile_counts(_bronze(lake), targets, tolerance=0)


def check_idempotent(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish twice and compare the serving tables as multisets of rows."""
    lake, serving = _whole_domain(spark, landing_dir, "check_idempotent")
    publish.publish_domain(lake, serving)
    # Frames read before the second publish stay on the first version of each table.
    first = {t: serving.read("raw_mlb", t) for t in publish.MLB_TABLES}
    publish.publish_domain(lake, serving)
    second = {t: serving.read("raw_mlb", t) for t in publish.MLB_TABLES}
    return checks.compare_copies(spark, first, second)


def check_team_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Schedule team codes against the baseball franchise list."""
    land = Landing(spark, landing_dir)
    return checks.check_team_codes(land.team_games, land.franchises)


def check_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing values in the pitch table's key and metric columns."""
    return checks.check_not_null(Landing(spark, landing_dir).pitches, PITCH_KEY_COLUMNS)


def check_unique(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pitch keys found on more than one row."""
    return checks.check_unique(Landing(spark, landing_dir).pitches,
                               ["game_pk", "at_bat_number", "pitch_number"])


def check_accepted_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unexpected plate-appearance results and sports outside the three other leagues."""
    land = Landing(spark, landing_dir)
    return (checks.check_accepted_values(land.pitches, "pitches", "events", EXPECTED_PA_RESULTS)
            .unionByName(checks.check_accepted_values(land.league_games, "league_games", "sport",
                                                      [s for s in SPORTS if s != "mlb"])))


def check_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Age of the newest landed row of pitches, league games and stats pages."""
    land = Landing(spark, landing_dir)
    sources = {"pitches": (land.pitches, "landed_at"),
               "league_games": (land.league_games, "landed_at"),
               "stats_pages": (land.stats_pages, "fetched_at")}
    return checks.check_freshness(spark, sources, FRESHNESS_AS_OF, FRESHNESS_WARN_HOURS,
                                  FRESHNESS_ERROR_HOURS)
