"""Access to a landing folder of raw extracts, one Parquet table per dataset."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sportlake.session import apply_sql_conf
from sportlake.sources import extracts as ex


class Landing:
    """The landed extracts under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        apply_sql_conf(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return ex.read_landed(self.spark, self.root, name)

    @cached_property
    def pitches(self) -> DataFrame:
        return self.table(ex.PITCHES)

    @cached_property
    def batting_lines(self) -> DataFrame:
        return self.table(ex.BATTING_LINES)

    @cached_property
    def pitching_lines(self) -> DataFrame:
        return self.table(ex.PITCHING_LINES)

    @cached_property
    def team_games(self) -> DataFrame:
        return self.table(ex.TEAM_GAMES)

    @cached_property
    def franchises(self) -> DataFrame:
        return self.table(ex.FRANCHISES)

    @cached_property
    def leaderboard_csv(self) -> DataFrame:
        return self.table(ex.LEADERBOARD_CSV)

    @cached_property
    def stats_pages(self) -> DataFrame:
        return self.table(ex.STATS_PAGES)

    @cached_property
    def league_games(self) -> DataFrame:
        return self.table(ex.LEAGUE_GAMES)

    @cached_property
    def player_games(self) -> DataFrame:
        return self.table(ex.PLAYER_GAMES)

    @cached_property
    def rosters(self) -> DataFrame:
        return self.table(ex.ROSTERS)

    @cached_property
    def plays(self) -> DataFrame:
        return self.table(ex.PLAYS)
