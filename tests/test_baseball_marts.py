"""Baseball staging and marts agree with their reference SQL."""

from __future__ import annotations

import pytest

from sportlake.plans import baseball
from sportlake.plans.sql import reference_sql
from tests.compare import assert_same

QUERIES = ["stage_batting", "stage_pitching", "fct_mlb_batting_season", "fct_mlb_pitching_season",
           "dim_mlb_players", "season_leaders", "pitching_leaders"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf01, name):
    assert_same(getattr(baseball, name)(spark, sf01), reference_sql(name), sf01)


@pytest.mark.parametrize("name", QUERIES)
def test_odd_rows(spark, odd, name):
    assert_same(getattr(baseball, name)(spark, odd), reference_sql(name), odd)
