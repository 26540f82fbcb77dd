"""Table changes happen whole or not at all, whatever the order and timing of the rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.operators.checks import check_freshness, check_partitions
from sportlake.plans.ingest import backfill_statcast, read_backfill
from sportlake.sinks.bronze import Lake
from sportlake.sinks.serving import LakeServing
from sportlake.sinks.versions import VersionedTable
from sportlake.sources import statsapi
from sportlake.streaming import daily_counts
from sportlake.streaming.pitch_bronze import merge_pitch_batch
from sportlake.streaming.player_game_logs import merge_player_games_batch
from sportlake.streaming.upsert import upsert_latest

GAME = "game_id long, day date, score int, at int"


def newest():
    return [F.col("at").desc()]


def rows_of(spark, path):
    return sorted(tuple(row) for row in VersionedTable(spark, path).read().collect())


def test_failed_write_keeps_the_table(spark, scratch):
    path = f"{scratch}/games"
    upsert_latest(spark.createDataFrame([(1, None, 3, 1), (2, None, 4, 1)], GAME), path, ["game_id"], newest())
    broken = spark.createDataFrame([(3, None, 5, 2)], GAME).withColumn("score", F.raise_error("no").cast("int"))
    with pytest.raises(Exception, match="no"):
        upsert_latest(broken, path, ["game_id"], newest())
    upsert_latest(spark.createDataFrame([(3, None, 5, 2)], GAME), path, ["game_id"], newest())
    assert [row[0] for row in rows_of(spark, path)] == [1, 2, 3]


def test_moved_key_leaves_one_row_and_other_parts_alone(spark, scratch):
    path, table = f"{scratch}/games", VersionedTable(spark, f"{scratch}/games")
    first = [(1, None, 3, 1), (2, date(2024, 5, 1), 4, 1), (3, date(2024, 5, 2), 4, 1)]
    upsert_latest(spark.createDataFrame(first, GAME), path, ["game_id"], newest(), part_by="day", prune_column="game_id")
    before = table.parts()
    moved = spark.createDataFrame([(1, date(2024, 5, 1), 9, 2)], GAME)
    for _ in range(2):
        upsert_latest(moved, path, ["game_id"], newest(), part_by="day", prune_column="game_id")
    assert [row[:3:2] for row in rows_of(spark, path)] == [(1, 9), (2, 4), (3, 4)]
    assert table.parts()["2024-05-02"] == before["2024-05-02"] and set(table.parts()) == {"2024-05-01", "2024-05-02"}


def test_merge_reads_its_batch_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for at in (1, 2):
        batch = spark.createDataFrame([(1, date(2024, 5, at), 3, at), (2, None, 4, at)], GAME).mapInArrow(count, GAME)
        upsert_latest(batch, f"{scratch}/games", ["game_id"], newest(), part_by="day", prune_column="game_id")
    assert read.value == 4
    assert [row[3] for row in rows_of(spark, f"{scratch}/games")] == [2, 2]


def test_daily_counts_do_not_depend_on_batches(spark, scratch):
    path, noon = f"{scratch}/landings", datetime(2024, 5, 6, 12)
    schema = "game_pk long, at_bat_number int, pitch_number int, game_date string, home_team string, landed_at timestamp_ntz"
    pitch = lambda n, at: (1, 1, n, "2024-05-01", "BOS", at)
    batches = [[pitch(1, noon)], [pitch(2, noon), pitch(1, noon + timedelta(days=40))], [pitch(3, noon - timedelta(minutes=5))],
               [pitch(4, noon + timedelta(days=20)), (1, 1, 5, "TBD", "BOS", noon)]]
    # Landed again under another day and team, a pitch still counts once, where it first did.
    batches.append([(1, 1, 1, "2024-05-02", "NYY", noon + timedelta(days=1))])
    for epoch, batch in enumerate([*batches, batches[-1]]):
        daily_counts.merge_landings_batch(spark.createDataFrame(batch, schema), path, min(epoch, 4))
    assert [tuple(r) for r in daily_counts.daily_counts(spark, path).collect()] == [(date(2024, 5, 1), "BOS", 3)]
    assert [r.pitch_number for r in spark.read.parquet(daily_counts.late_table(path)).collect()] == [4]
    # The day closed with the second batch; it is given out once, though a batch was repeated.
    closed = spark.read.parquet(daily_counts.closed_table(path)).drop("batch").collect()
    assert [tuple(r) for r in closed] == [(date(2024, 5, 1), "BOS", 2)]


def test_extended_backfill_loads_the_missing_days(spark, sf01, scratch):
    pitches: DataFrame = spark.read.parquet(f"{sf01}/pitches.parquet")
    days = [f"2024-05-{day:02d}" for day in range(6, 20)]
    made = pitches.limit(1).drop("game_date").crossJoin(spark.createDataFrame([(d,) for d in days], "game_date string"))
    made, lake = made.select(*pitches.columns), Lake(spark, scratch)
    for start, end in (("2024-05-08", "2024-05-09"), ("2024-05-06", "2024-05-15"), ("2024-05-14", "2024-05-14")):
        backfill_statcast(made, lake, start, end, "2024-06-01T00:00:00")
    loaded = read_backfill(lake).select("game_date").collect()
    assert sorted(row.game_date for row in loaded) == days[:10]


@pytest.mark.parametrize("body", ['{"stats": []}', '{"stats": [{}]}', "{}"])
def test_stats_page_without_splits_gives_no_rows(spark, body):
    pages = spark.createDataFrame([(1, datetime(2024, 1, 1), body)], "page_id long, fetched_at timestamp_ntz, body string")
    assert statsapi.page_splits(pages).count() == 0


def test_freshness_is_the_same_in_every_time_zone(spark, monkeypatch):
    import time

    landed = spark.createDataFrame([(datetime(2024, 5, 1, 6),)], "at timestamp_ntz")
    for zone in ("UTC", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        report = check_freshness(spark, {"games": (landed, "at")}, datetime(2024, 5, 1, 7), 2, 4).first()
        assert (report.age_hours, report.status) == (1.0, "pass")
    monkeypatch.undo()
    time.tzset()


def test_failed_bronze_and_serving_writes_keep_the_tables(spark, scratch):
    lake, serving = Lake(spark, f"{scratch}/bronze"), LakeServing(spark, f"{scratch}/serving")
    lines = spark.createDataFrame([(1, 2023), (2, 2024)], "player long, season int")
    broken = lines.withColumn("player", F.raise_error("no").cast("long"))
    lake.write(lines, "mlb", "batting")
    serving.replace(lines, "raw_mlb", "batting")
    for write in (lambda: lake.write(broken, "mlb", "batting"), lambda: serving.replace(broken, "raw_mlb", "batting")):
        with pytest.raises(Exception, match="no"):
            write()
    assert lake.write(lines.where("player > 9"), "mlb", "batting").status == "skipped"
    assert lake.write(spark.createDataFrame([(3, 2024)], lines.schema), "mlb", "batting", mode="seasons").rows == 1
    assert sorted(map(tuple, lake.read("mlb", "batting").select("player", "season").collect())) == [(1, 2023), (3, 2024)]
    assert serving.read("raw_mlb", "batting").count() == 2
    serving.replace(lines.limit(0), "raw_mlb", "batting")
    assert serving.read("raw_mlb", "batting").schema == lines.schema


def test_seasons_loaded_one_by_one_lie_in_season_folders(spark, scratch):
    lake = Lake(spark, scratch)
    for season in (2022, 2023, 2022):
        lake.write(spark.createDataFrame([(1, season), (2, season)], "player long, season int"), "mlb", "batting", mode="seasons")
    report = check_partitions({"batting": lake.read("mlb", "batting")}).collect()
    assert sorted((r.season, r.rows, r.files, r.ok) for r in report) == [(2022, 2, 1, True), (2023, 2, 1, True)]


def test_backfill_and_stream_tables_have_season_folders(spark, sf01, scratch):
    pitches, lake = spark.read.parquet(f"{sf01}/pitches.parquet"), Lake(spark, f"{scratch}/lake")
    backfill_statcast(pitches, lake, "2023-08-25", "2024-05-10", "2024-06-01T00:00:00")
    merge_pitch_batch(pitches.where("game_date > '2024-09-20' OR game_date < '2018-04-10'"), f"{scratch}/stream")
    merge_pitch_batch(pitches.where("game_date > '2024-09-25' OR game_date < '2018'"), f"{scratch}/stream")
    for table in (read_backfill(lake), VersionedTable(spark, f"{scratch}/stream").read()):
        assert table.schema["season"].dataType.simpleString() == "int"
        assert all(row.ok for row in check_partitions({"pitches": table}).collect())


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark, scratch):
    path, table = f"{scratch}/games", VersionedTable(spark, f"{scratch}/games")
    upsert_latest(spark.createDataFrame([(i, None, 1, 1) for i in range(40)], GAME), path, ["game_id"], newest())
    before = table.parts()
    upsert_latest(spark.createDataFrame([(7, None, 2, 2)], GAME), path, ["game_id"], newest())
    after = table.parts()
    assert sum(before[part] != after[part] for part in before) == 1 and before.keys() == after.keys()
    assert [row[2] for row in rows_of(spark, path)] == [2 if i == 7 else 1 for i in range(40)]


def test_player_lines_keep_the_latest_landing_in_any_order(spark, scratch):
    # Made-up game lines: a partial one, its final form with a value taken back, and one of another player.
    schema = "game_id long, player_id long, player_name string, minutes double, points int, fantasy_points double, landed_at int"
    early, late = (1, 5, " Ann Lee", 12.0, 8, 3.0, 10), (1, 5, "Ann Lee ", float("nan"), None, 9.5, 20)
    other = (1, 6, "Bo Day", 30.0, 2, float("nan"), 15)
    tables = []
    for name, batches in (("in order", [[early], [late, other]]), ("late", [[late, late], [early, other], [early]])):
        path = f"{scratch}/{name}"
        for batch in batches:
            merge_player_games_batch(spark.createDataFrame(batch, schema), path)
        tables.append(rows_of(spark, path))
    assert tables[0] == tables[1] == [(1, 5, "Ann Lee", None, None, 9.5, 20), (1, 6, "Bo Day", 30.0, 2, None, 15)]
