"""Queries beyond the core list agree with their reference SQL."""

from __future__ import annotations

import pytest

from sportlake.plans import baseball, leagues
from sportlake.plans.sql import reference_sql
from tests.compare import assert_same

QUERIES = [(baseball, "batting_splits_by_hand"), (baseball, "pitcher_workload"),
           (leagues, "fct_nba_team_season"), (leagues, "fct_nhl_team_season"),
           (leagues, "league_standings")]


@pytest.mark.parametrize("module,name", QUERIES)
@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, landing, module, name):
    root = request.getfixturevalue(landing)
    assert_same(getattr(module, name)(spark, root), reference_sql(name), root)
