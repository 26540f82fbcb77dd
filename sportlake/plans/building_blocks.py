"""The ingest building blocks, each run on its own over a landing folder.

Every ingest job is a chain of these steps: select the extract, conform its
types, normalise missing values, flatten nested values to text, assign the
season, stamp lineage, write and scan bronze.  Running a step alone over the
landed tables shows exactly what it does to real extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions.conform import conform_types as conform
from sportlake.functions.conform import flatten_to_text as flatten
from sportlake.functions.conform import normalize_missing as normalize
from sportlake.functions.lineage import season_from_date
from sportlake.functions.lineage import stamp_lineage as stamp
from sportlake.plans import ingest
from sportlake.plans.landing import Landing
from sportlake.plans.pipelines import RUN_CLOCK, latest_season, pitch_date_span, run_stores
from sportlake.sources import extracts as ex
from sportlake.sources.statsapi import BODY_SCHEMA

# Text values that the pitch feed uses for "no value".
PITCH_TEXT_MARKERS = ("", "TBD")


def source_pitch_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pitch rows of the whole landed date span, both ends included."""
    pitches = Landing(spark, landing_dir).pitches
    start, end = pitch_date_span(pitches)
    return ex.source_pitch_range(pitches, start, end)


def source_batting_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batting lines of the latest landed season."""
    lines = Landing(spark, landing_dir).batting_lines
    return ex.source_season(lines, latest_season(lines))


def source_pitching_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pitching lines of the latest landed season."""
    lines = Landing(spark, landing_dir).pitching_lines
    return ex.source_season(lines, latest_season(lines))


def source_team_schedules(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The latest season's schedule extracts of every baseball franchise, stacked."""
    land = Landing(spark, landing_dir)
    return ex.source_team_schedules(land.team_games, latest_season(land.team_games),
                                    ex.mlb_team_codes(land.franchises))


def scan_bronze(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land every batting line as a bronze table and scan it back whole."""
    land = Landing(spark, landing_dir)
    lake, _ = run_stores(spark, "scan_bronze")
    ingest.ingest_dataset(land.batting_lines, lake, "mlb", "batting", ingest.SOURCE_BATTING, as_of=RUN_CLOCK)
    return lake.read("mlb", "batting")


def conform_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The pitch extract in the bronze type set (NaN in doubles as null)."""
    return conform(Landing(spark, landing_dir).pitches)


def normalize_missing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The pitch extract with NaN and the feed's "no value" text markers as null."""
    return normalize(Landing(spark, landing_dir).pitches, PITCH_TEXT_MARKERS)


def flatten_to_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stats pages with their parsed bodies flattened back to JSON text."""
    pages = Landing(spark, landing_dir).stats_pages
    parsed = pages.select("page_id", "stat_group", F.from_json("body", BODY_SCHEMA).alias("parsed"))
    return flatten(parsed)


def stamp_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every batting line stamped with the run clock, source label and season."""
    lines = Landing(spark, landing_dir).batting_lines
    return stamp(lines, ingest.SOURCE_BATTING, F.col("season"), RUN_CLOCK)


def assign_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every pitch row with the season of its game date (null when unreadable)."""
    pitches = Landing(spark, landing_dir).pitches
    return pitches.withColumn("season", season_from_date("game_date").cast("int"))
