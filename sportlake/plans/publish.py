"""Publishing bronze tables to a serving schema, and the refresh jobs.

Publishing replaces each serving table with every row and column of its
bronze table.  Tables are published one after another; if one fails, the
earlier ones are already replaced and a rerun repairs the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.operators import payloads
from sportlake.plans import ingest
from sportlake.sinks.bronze import Lake, WriteResult
from sportlake.sinks.serving import ServingStore
from sportlake.sources import statsapi
from sportlake.sources.leaderboard import split_leaderboard

MLB_TABLES = ("statcast", "batting", "pitching", "schedules")


def publish_table(bronze: DataFrame, serving: ServingStore, schema: str = "raw_mlb",
                  table: str = "batting") -> int:
    """Create the schema if absent and replace ``schema.table`` with ``bronze``."""
    serving.create_schema(schema)
    return serving.replace(bronze, schema, table)


def publish_domain(lake: Lake, serving: ServingStore, namespace: str = "mlb",
                   schema: str = "raw_mlb", tables: Iterable[str] = MLB_TABLES) -> DataFrame:
    """Publish the namespace's bronze tables in order; returns ``(table, rows)``.

    A missing bronze table raises after the tables before it were replaced.
    """
    report = []
    serving.create_schema(schema)
    for table in tables:
        bronze = lake.read(namespace, table)
        report.append((table, serving.replace(bronze, schema, table)))
    return lake.spark.createDataFrame(report, "table string, rows bigint")


#: Bronze tables of official stats: leaderboard role, reader of the counting stats, and what is summed of them.
OFFICIAL_TABLES = {
    "batting": ("batter", statsapi.read_counting_hitting, payloads.BATTING_SUMS),
    "pitching": ("pitcher", statsapi.read_counting_pitching, payloads.PITCHING_SUMS)}


def refresh_official_stats(leaderboard_csv: DataFrame, stats_pages: DataFrame, lake: Lake, serving: ServingStore,
                           season: int, as_of: datetime | str | None = None, namespace: str = "mlb",
                           schema: str = "raw_mlb") -> list[str]:
    """Land one season of official batting and pitching stats, then publish both tables.

    A table holds every accepted leaderboard line of its role with the
    player's counting stats; rejected lines go to ``<table>_rejected``.  Both
    tables are replaced, so a rerun doubles nothing.  Returns the tables
    published: a role without accepted lines has none and leaves its old one.
    """
    lines = leaderboard_csv.where(F.col("season") == season)

    def land(table: str) -> WriteResult:
        role, read_counting, sums = OFFICIAL_TABLES[table]
        accepted, rejected = split_leaderboard(lines, role)
        lake.write(rejected.withColumn("season", F.lit(season)), namespace, f"{table}_rejected")
        merged = payloads.official_stats(accepted, read_counting(stats_pages), sums)
        return ingest.ingest_dataset(merged, lake, namespace, table, ingest.SOURCE_EXPECTED.format(role=role),
                                     as_of=as_of)

    lake.create_namespace(namespace)
    with ThreadPoolExecutor(max_workers=len(OFFICIAL_TABLES)) as pool:
        landed = dict(zip(OFFICIAL_TABLES, pool.map(land, OFFICIAL_TABLES), strict=True))
    written = [table for table, result in landed.items() if result.status == "written"]
    publish_domain(lake, serving, namespace, schema, written)
    return written


@dataclass(frozen=True)
class Dataset:
    """One dataset of a refresh: its bronze table name and how to ingest it."""

    table: str
    ingest: Callable[[], WriteResult]


def refresh(spark: SparkSession, datasets: list[Dataset], lake: Lake, serving: ServingStore,
            namespace: str, schema: str, parallelism: int = 4) -> DataFrame:
    """Run the ingests independently, then publish once all have succeeded.

    Ingests run as concurrent Spark jobs.  Any failure stops the refresh
    before anything is published.  Returns ``(table, status, rows)`` where
    rows are those now in the serving copy; a skipped dataset publishes its
    previous bronze table, and fails if there is none.
    """
    lake.create_namespace(namespace)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(datasets)))) as pool:
        results = list(pool.map(lambda d: d.ingest(), datasets))
    published = publish_domain(lake, serving, namespace, schema, [d.table for d in datasets])
    rows = {r["table"]: r["rows"] for r in published.collect()}
    report = [(d.table, r.status, rows[d.table]) for d, r in zip(datasets, results)]
    return spark.createDataFrame(report, "table string, status string, rows bigint")


def refresh_mlb(pitches: DataFrame, batting_lines: DataFrame, pitching_lines: DataFrame,
                team_games: DataFrame, teams: list[str], lake: Lake, serving: ServingStore,
                season: int, start_dt: date | str, end_dt: date | str,
                as_of: datetime | str | None = None, namespace: str = "mlb",
                schema: str = "raw_mlb") -> DataFrame:
    """The weekly baseball refresh: four ingests, then publish all four."""
    datasets = [
        Dataset("statcast", lambda: ingest.ingest_statcast(pitches, lake, start_dt, end_dt, as_of, namespace)),
        Dataset("batting", lambda: ingest.ingest_batting(batting_lines, lake, season, as_of, namespace)),
        Dataset("pitching", lambda: ingest.ingest_pitching(pitching_lines, lake, season, as_of, namespace)),
        Dataset("schedules", lambda: ingest.ingest_schedules(team_games, lake, season, teams, as_of, namespace)),
    ]
    return refresh(pitches.sparkSession, datasets, lake, serving, namespace, schema)


# Upstream dataset labels of the other leagues.
LEAGUE_SOURCES = {
    "play_by_play": "nflverse.play_by_play",
    "weekly_stats": "nflverse.weekly_stats",
    "rosters": "nflverse.rosters",
    "game_logs": "nba_api.game_logs",
    "game_stats": "nhl_api.game_stats",
    "schedules": "{sport}.schedules",
}


def refresh_league(sport: str, extracts: dict[str, DataFrame], lake: Lake, serving: ServingStore,
                   season: int, as_of: datetime | str | None = None) -> DataFrame:
    """Land one season of a league's extracts as bronze tables and publish them.

    ``extracts`` maps dataset names to the season's rows.  Each becomes
    ``<sport>.<dataset>`` stamped with the season, replacing its old content,
    and is published to ``raw_<sport>`` once every ingest has succeeded.
    Returns ``(table, rows)`` with the published row counts; a dataset with no
    rows writes nothing and reports 0.
    """
    spark = lake.spark
    names = list(extracts)

    def land(name: str) -> WriteResult:
        source = LEAGUE_SOURCES.get(name, f"{sport}.{name}").format(sport=sport)
        return ingest.ingest_dataset(extracts[name], lake, sport, name, source,
                                     season=season, as_of=as_of)

    lake.create_namespace(sport)
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(names)))) as pool:
        results = dict(zip(names, pool.map(land, names)))
    schema = f"raw_{sport}"
    written = [n for n in names if results[n].status == "written"]
    published = {}
    if written:
        report = publish_domain(lake, serving, sport, schema, written)
        published = {r["table"]: r["rows"] for r in report.collect()}
    rows = [(n, int(published.get(n, 0))) for n in names]
    return spark.createDataFrame(rows, "table string, rows bigint")


def league_extracts(sport: str, season: int, league_games: DataFrame, player_games: DataFrame,
                    plays: DataFrame | None = None, rosters: DataFrame | None = None) -> dict[str, DataFrame]:
    """One season's extracts of a league, selected from the landed tables."""
    games = league_games.where((F.col("sport") == sport) & (F.col("season") == season))
    players = player_games.where((F.col("sport") == sport) & (F.col("season") == season))
    if sport == "nfl":
        game_ids = games.select("game_id").distinct()
        return {
            "play_by_play": plays.join(game_ids, "game_id", "left_semi"),
            "weekly_stats": players,
            "rosters": rosters.where(F.col("season") == season),
            "schedules": games,
        }
    if sport == "nba":
        return {"game_logs": players, "schedules": games}
    if sport == "nhl":
        return {"game_stats": players, "schedules": games}
    raise ValueError(f"unknown league {sport!r}")
