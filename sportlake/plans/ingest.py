"""Ingest jobs: landed extract -> conformed, lineage-stamped bronze table.

Every job has the same shape: select what the run asks for from the landed
extract, skip the write when nothing qualifies, conform the types (NaN in
doubles becomes null), stamp ``ingested_at``, ``source`` and ``season``, and
write a season-partitioned bronze table.  By default the write replaces the
whole table; per-season mode replaces only the seasons written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.functions.conform import conform_types, stack_extracts
from sportlake.functions.lineage import stamp_lineage
from sportlake.functions.parse import parse_ymd
from sportlake.sinks.bronze import Lake, WriteResult
from sportlake.sinks.versions import VersionedTable
from sportlake.sources import extracts as ex

# Upstream dataset labels written to the ``source`` lineage column.
SOURCE_STATCAST = "pybaseball.statcast"
SOURCE_BATTING = "pybaseball.batting_stats_bref"
SOURCE_PITCHING = "pybaseball.pitching_stats_bref"
SOURCE_SCHEDULES = "pybaseball.schedule_and_record"

MLB_NAMESPACE = "mlb"


def ingest_dataset(extract: DataFrame, lake: Lake, namespace: str, table: str, source: str,
                   season: int | Column | None = None, season_from: str | None = None,
                   as_of: datetime | str | None = None, mode: str = "replace") -> WriteResult:
    """Conform, stamp and write one extract as a bronze table.

    ``season`` is a constant or column; ``season_from`` names a date column
    whose calendar year is the season.  With neither, an existing ``season``
    column of the extract is kept.
    """
    if season is None and season_from is None:
        season = F.col("season")
    stamped = stamp_lineage(conform_types(extract), source, season, as_of, season_from)
    return lake.write(stamped, namespace, table, mode=mode)


def ingest_statcast(pitches: DataFrame, lake: Lake, start_dt: date | str, end_dt: date | str,
                    as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                    table: str = "statcast") -> WriteResult:
    """Land pitch rows of an inclusive date range; the season is each row's year."""
    extract = ex.source_pitch_range(pitches, start_dt, end_dt)
    return ingest_dataset(extract, lake, namespace, table, SOURCE_STATCAST,
                          season_from="game_date", as_of=as_of)


def ingest_batting(batting_lines: DataFrame, lake: Lake, season: int,
                   as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                   table: str = "batting", mode: str = "replace") -> WriteResult:
    """Land one season of batting lines."""
    return ingest_dataset(ex.source_season(batting_lines, season), lake, namespace, table,
                          SOURCE_BATTING, season=season, as_of=as_of, mode=mode)


def ingest_pitching(pitching_lines: DataFrame, lake: Lake, season: int,
                    as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                    table: str = "pitching", mode: str = "replace") -> WriteResult:
    """Land one season of pitching lines (innings stay in box-score notation)."""
    return ingest_dataset(ex.source_season(pitching_lines, season), lake, namespace, table,
                          SOURCE_PITCHING, season=season, as_of=as_of, mode=mode)


def ingest_schedules(team_games: DataFrame, lake: Lake, season: int, teams: Iterable[str],
                     as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                     table: str = "schedules") -> WriteResult:
    """Land one season of schedule-and-record extracts for the listed teams."""
    extract = ex.source_team_schedules(team_games, season, teams)
    return ingest_dataset(extract, lake, namespace, table, SOURCE_SCHEDULES,
                          season=season, as_of=as_of)


#: A season's schedule extract as bronze keeps it, whatever types a team's extract comes with.
SCHEDULE_TYPES = {
    "Date": "string", "Tm": "string", "Home_Away": "string", "Opp": "string", "W_L": "string", "R": "double",
    "RA": "double", "Inn": "bigint", "Win": "string", "Loss": "string", "Save": "string", "Time": "string",
    "D_N": "string", "Attendance": "string", "team": "string"}


def ingest_uneven_schedules(extracts: Mapping[str, DataFrame], lake: Lake, season: int,
                            as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                            table: str = "schedules") -> WriteResult:
    """Land one season of schedule extracts whose columns and types disagree, one for each team code.

    Each extract is tagged with its team and all are stacked by column name.
    Nothing is written only when every extract is empty.
    """
    tagged = [extract.withColumn("team", F.lit(team)) for team, extract in extracts.items()]
    return ingest_dataset(stack_extracts(tagged, SCHEDULE_TYPES), lake, namespace, table, SOURCE_SCHEDULES,
                          season=season, as_of=as_of)


def ingest_batting_seasons(batting_lines: DataFrame, lake: Lake, seasons: Iterable[int],
                           as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                           table: str = "batting") -> list[WriteResult]:
    """Backfill several seasons, each load replacing only its own season."""
    return [ingest_batting(batting_lines, lake, s, as_of, namespace, table, mode="seasons")
            for s in seasons]


def land_whole_domain(pitches: DataFrame, batting_lines: DataFrame, pitching_lines: DataFrame,
                      team_games: DataFrame, lake: Lake, as_of: datetime | str | None = None,
                      namespace: str = MLB_NAMESPACE) -> dict[str, WriteResult]:
    """Land every row of the four baseball extracts as bronze tables.

    Pitches take their season from ``game_date`` (null when unreadable); the
    season lines and schedules keep the season they were landed with.
    """
    jobs = {
        "statcast": lambda: ingest_dataset(pitches, lake, namespace, "statcast", SOURCE_STATCAST,
                                           season_from="game_date", as_of=as_of),
        "batting": lambda: ingest_dataset(batting_lines, lake, namespace, "batting", SOURCE_BATTING,
                                          as_of=as_of),
        "pitching": lambda: ingest_dataset(pitching_lines, lake, namespace, "pitching", SOURCE_PITCHING,
                                           as_of=as_of),
        "schedules": lambda: ingest_dataset(team_games, lake, namespace, "schedules", SOURCE_SCHEDULES,
                                            as_of=as_of),
    }
    # The four loads are independent Spark jobs; they run concurrently.
    lake.create_namespace(namespace)
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


# ------------------------------------------------------------ week backfill

@dataclass(frozen=True)
class BackfillProgress:
    """Weeks loaded in this run and weeks left after it."""

    loaded: list[date]
    remaining: int


def calendar_weeks(start_dt: date, end_dt: date) -> list[date]:
    """Monday of every calendar week touching [start_dt, end_dt]."""
    first = start_dt - timedelta(days=start_dt.weekday())
    weeks = []
    d = first
    while d <= end_dt:
        weeks.append(d)
        d += timedelta(days=7)
    return weeks


def backfill_statcast(pitches: DataFrame, lake: Lake, start_dt: date | str, end_dt: date | str,
                      as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                      table: str = "statcast", weeks_per_job: int = 26,
                      max_weeks: int | None = None) -> BackfillProgress:
    """Load pitch rows of a long range week by week, resumable after a stop.

    The table is partitioned by season; within it each calendar week is a part,
    named by its Monday, so a week can be replaced on its own.
    Completed weeks are appended to a progress table next to it after their
    rows are committed, each with the dates it was loaded for.  A restart skips
    them, a week that was being written when the job stopped is written again,
    and a week that an earlier range covered only in part is loaded anew for
    the dates of both ranges.  ``weeks_per_job`` weeks share one Spark job (one scan of
    the landed extract); ``max_weeks`` bounds the weeks loaded by this run.
    """
    start = ex.as_date(start_dt)
    end = ex.as_date(end_dt)
    spark = pitches.sparkSession
    progress_path = lake.path(namespace, f"_{table}_weeks_done")
    done: dict[date, tuple[date, date]] = {}
    if lake.readable(progress_path):
        # One row per completed week: bounded by the length of the range.
        rows = spark.read.parquet(progress_path).groupBy("week").agg(F.min("first_day"), F.max("last_day")).collect()
        done = {week: (first, last) for week, first, last in rows}
    wanted = {}
    for week in calendar_weeks(start, end):
        first, last = max(week, start), min(week + timedelta(days=6), end)
        held = done.get(week)
        if held is None or first < held[0] or last > held[1]:
            wanted[week] = (min(first, held[0]), max(last, held[1])) if held else (first, last)
    todo = list(wanted)
    if max_weeks is not None:
        todo, rest = todo[:max_weeks], len(todo) - max_weeks
    else:
        rest = 0
    loaded: list[date] = []
    for i in range(0, len(todo), weeks_per_job):
        chunk = todo[i:i + weeks_per_job]
        # Finished weeks between those of the chunk are left alone.
        extract = ex.source_pitch_range(pitches, wanted[chunk[0]][0], wanted[chunk[-1]][1]).where(
            F.date_trunc("week", parse_ymd("game_date")).cast("date").isin(chunk))
        stamped = (stamp_lineage(conform_types(extract), SOURCE_STATCAST, None, as_of,
                                 season_from="game_date")
                   .withColumn("load_week", F.date_trunc("week", parse_ymd("game_date")).cast("date")))
        lake.create_namespace(namespace)
        VersionedTable(spark, lake.path(namespace, table)).replace(
            stamped, [str(week) for week in chunk], "load_week", partition_by="season")
        spark.createDataFrame([(w, *wanted[w]) for w in chunk], "week date, first_day date, last_day date").write.mode("append").parquet(progress_path)
        loaded.extend(chunk)
    return BackfillProgress(loaded, max(rest, 0))


def read_backfill(lake: Lake, namespace: str = MLB_NAMESPACE, table: str = "statcast") -> DataFrame:
    """The backfilled table."""
    return lake.read(namespace, table)


# ------------------------------------------------- expected-stats downloads

SOURCE_EXPECTED = "baseball_savant.leaderboard.{role}"


def ingest_expected_stats(leaderboard_csv: DataFrame, lake: Lake, role: str, season: int,
                          as_of: datetime | str | None = None, namespace: str = MLB_NAMESPACE,
                          table: str | None = None) -> tuple[WriteResult, WriteResult]:
    """Land one season's leaderboard for a role; rejected lines go to a quarantine table.

    Returns the results of the bronze write and of the quarantine write.
    """
    from sportlake.sources.leaderboard import split_leaderboard

    table = table or f"expected_stats_{role}"
    lines = leaderboard_csv.where(F.col("season") == F.lit(int(season)))
    accepted, rejected = split_leaderboard(lines, role)
    stamped = stamp_lineage(accepted, SOURCE_EXPECTED.format(role=role), F.col("season"), as_of)
    written = lake.write(stamped, namespace, table)
    quarantined = lake.write(rejected.withColumn("season", F.lit(int(season))), namespace,
                             f"{table}_rejected")
    return written, quarantined
