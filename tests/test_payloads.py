"""Leaderboard CSV and stats-service JSON readers agree with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from sportlake.plans import payload_runs
from sportlake.plans.sql import reference_sql
from sportlake.sources.leaderboard import split_leaderboard
from tests.compare import assert_same

QUERIES = ["read_expected_stats", "ingest_expected_stats", "read_counting_hitting",
           "read_counting_pitching", "merge_player_stats", "upsert_counting_stats", "refresh_official_stats"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf01, name):
    assert_same(getattr(payload_runs, name)(spark, sf01), reference_sql(name), sf01)


@pytest.mark.parametrize("name", QUERIES)
def test_odd_rows(spark, odd, name):
    assert_same(getattr(payload_runs, name)(spark, odd), reference_sql(name), odd)


def test_malformed_lines_are_rejected_not_fatal(spark):
    header = '\ufeff"last_name, first_name",player_id,year,pa,bip,ba,est_ba,slg,est_slg,woba,est_woba,' \
             'barrel_batted_rate,hard_hit_percent,sprint_speed'
    # Leaderboard lines made up for the test, one per kind of malformed line.
    lines = [
        (1, header),
        (2, '"Doe, Jane",7,2024,600,400,0.3,0.31,0.5,0.52,0.4,0.41,10.1,45.0,27.5\r'),
        (3, '"Doe, Jane",x7,2024,600,400,0.3,0.31,0.5,0.52,0.4,0.41,10.1,45.0,27.5'),
        (4, '"Roe, Rick",8,2024,600'),
        (5, '"Poe, Pat",9,2024,600,400,0.3,0.31,0.5,0.52,0.4,0.41,10.1,45.0,27.5,extra'),
        (6, 'Solo,10,2024,,,,,,,,,,,'),
        (7, ''),
    ]
    df = spark.createDataFrame([Row(extract_id=1, season=2024, role="batter", division="AL East",
                                    line_no=n, line=t) for n, t in lines])
    accepted, rejected = split_leaderboard(df, "batter")
    got = {r.line_no: r for r in accepted.collect()}
    assert set(got) == {2, 6}
    assert got[2].player_name == "Jane Doe" and got[2].sprint_speed == 27.5
    assert got[6].player_name == "Solo" and got[6].pa is None
    assert sorted(r.line_no for r in rejected.collect()) == [3, 4, 5]
