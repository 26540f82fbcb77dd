"""Marts: player and team facts, dimensions, leaderboards and standings.

Rates are always computed once from summed counts, never by averaging the
rates of separate lines, and a zero or missing denominator gives null.
Grouped aggregations run partially on each map partition, so a hot key
(one season, one prolific player) is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportlake.operators.joins import bounded_broadcast

SPORTS = ("mlb", "nfl", "nba", "nhl")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _sum(name: str, alias: str | None = None) -> Column:
    return F.sum(name).alias(alias or name)


# ---------------------------------------------------------------- baseball

def fct_mlb_batting_season(stg_batting: DataFrame) -> DataFrame:
    """Season batting per player, summed over the player's team lines."""
    counts = ["games", "pa", "ab", "hits", "doubles", "triples", "home_runs", "rbi", "walks",
              "strikeouts", "hit_by_pitch", "sac_flies"]
    agg = (stg_batting.where(F.col("player_id").isNotNull())
           .groupBy("player_id", "season")
           .agg(F.count_distinct("team_city").alias("teams"), *[_sum(c) for c in counts]))
    h, ab, bb, hbp, sf = (F.col(c) for c in ("hits", "ab", "walks", "hit_by_pitch", "sac_flies"))
    total_bases = h + F.col("doubles") + 2 * F.col("triples") + 3 * F.col("home_runs")
    return agg.select(
        "player_id", "season", "teams", *counts,
        ratio(h, ab).alias("avg"),
        ratio(h + bb + hbp, ab + bb + hbp + sf).alias("obp"),
        ratio(total_bases, ab).alias("slg"),
    )


def fct_mlb_pitching_season(stg_pitching: DataFrame) -> DataFrame:
    """Season pitching per player from summed outs; ERA, WHIP and K/9."""
    counts = ["games", "games_started", "wins", "losses", "saves"]
    more = ["strikeouts", "walks", "earned_runs", "hits_allowed", "batters_faced"]
    agg = (stg_pitching.where(F.col("player_id").isNotNull())
           .groupBy("player_id", "season")
           .agg(F.count_distinct("team_city").alias("teams"),
                *[_sum(c) for c in counts],
                # One line without innings makes the season's outs unknown.
                F.when(F.count_if(F.col("outs").isNull()) == 0, F.sum("outs")).alias("outs"),
                *[_sum(c) for c in more]))
    outs = F.col("outs")
    return agg.select(
        "player_id", "season", "teams", *counts, "outs", *more,
        ratio(27 * F.col("earned_runs"), outs).alias("era"),
        ratio(3 * (F.col("walks") + F.col("hits_allowed")), outs).alias("whip"),
        ratio(27 * F.col("strikeouts"), outs).alias("k_per_9"),
    )


def dim_mlb_players(stg_batting: DataFrame, stg_pitching: DataFrame) -> DataFrame:
    """One row per baseball player: current name and team, season span, roles.

    The name is the one on the player's last-season lines (the smallest in
    code-point order if they differ); the team is that season's line with the
    most games, ties to the smallest code, unknown codes last.
    """
    cols = ["player_id", "season", "player_name", "team", "games"]
    lines = (stg_batting.select(*cols, F.lit(True).alias("bat"), F.lit(False).alias("pit"))
             .unionByName(stg_pitching.select(*cols, F.lit(False).alias("bat"), F.lit(True).alias("pit")))
             .where(F.col("player_id").isNotNull()))
    team_order = F.struct(-F.coalesce(F.col("games"), F.lit(0)), F.col("team").isNull(), F.col("team"))
    per_season = lines.groupBy("player_id", "season").agg(
        F.min("player_name").alias("player_name"),
        F.min_by("team", team_order).alias("team"),
        F.bool_or("bat").alias("bat"),
        F.bool_or("pit").alias("pit"))
    per_player = per_season.groupBy("player_id").agg(
        F.max_by(F.struct("player_name", "team"), "season").alias("cur"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"),
        F.bool_or("bat").alias("is_batter"),
        F.bool_or("pit").alias("is_pitcher"))
    return per_player.select(
        "player_id", F.col("cur.player_name").alias("player_name"), F.col("cur.team").alias("team"),
        "first_season", "last_season", "seasons", "is_batter", "is_pitcher")


def _top_k(df: DataFrame, order: Column, k: int) -> DataFrame:
    """Rows ranked within their season, ties sharing a rank, rank <= k.

    The rank filter is planned as a per-partition group limit before the
    shuffle by season, so a season's rows never gather in one task whole.
    """
    w = Window.partitionBy("season").orderBy(order)
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def season_leaders(fct_batting: DataFrame, dim_players: DataFrame, k: int = 10,
                   min_pa: int = 502) -> DataFrame:
    """Top ``k`` qualified hitters by batting average in each season, ties included."""
    qualified = fct_batting.where((F.col("pa") >= min_pa) & F.col("avg").isNotNull())
    top = _top_k(qualified, F.col("avg").desc(), k)
    names = dim_players.select("player_id", "player_name")
    return top.join(names, "player_id", "left").select(
        "season", F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
        "avg", "hits", "ab", "pa")


def pitching_leaders(fct_pitching: DataFrame, dim_players: DataFrame, k: int = 10,
                     min_outs: int = 486) -> DataFrame:
    """Top ``k`` qualified pitchers by lowest ERA in each season, ties included."""
    qualified = fct_pitching.where((F.col("outs") >= min_outs) & F.col("era").isNotNull())
    top = _top_k(qualified, F.col("era").asc(), k)
    names = dim_players.select("player_id", "player_name")
    return top.join(names, "player_id", "left").select(
        "season", F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
        "era", "outs", "strikeouts")


def mlb_teams(franchises: DataFrame) -> DataFrame:
    """The baseball team seed: code, name, league and division."""
    return (franchises.where(F.col("sport") == "mlb")
            .select(F.col("abbreviation").alias("team"), "name", "league", "division"))


def mlb_standings(stg_schedules: DataFrame, franchises: DataFrame) -> DataFrame:
    """Standings per season and division with games behind and division rank."""
    teams = bounded_broadcast(mlb_teams(franchises).select("team", "league", "division"))
    played = stg_schedules.where(F.col("result").isNotNull()).join(teams, "team", "inner")
    rec = played.groupBy("season", "team", "league", "division").agg(
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.count_if(F.col("result") == "T").alias("ties"))
    rec = rec.withColumn("win_pct", ratio(F.col("wins"), F.col("wins") + F.col("losses")))
    div = Window.partitionBy("season", "league", "division")
    # Leader: best winning percentage, then most wins, then fewest losses
    # (winless teams share a percentage of zero whatever their losses).
    leader = F.max_by(F.struct("wins", "losses"),
                      F.struct("win_pct", "wins", -F.col("losses"))).over(div)
    rank_w = div.orderBy(F.col("win_pct").desc_nulls_last())
    return (rec.withColumn("_lead", leader)
            .withColumn("games_behind",
                        ((F.col("_lead.wins") - F.col("wins")) + (F.col("losses") - F.col("_lead.losses"))) / 2.0)
            .withColumn("division_rank", F.rank().over(rank_w).cast("int"))
            .select("season", "team", "league", "division", "wins", "losses", "ties", "win_pct",
                    "games_behind", "division_rank"))


def attach_team_seed(stg_schedules: DataFrame, franchises: DataFrame) -> DataFrame:
    """Schedule rows with the team's and the opponent's franchise attributes."""
    seed = bounded_broadcast(mlb_teams(franchises))
    team_side = seed.select("team", F.col("name").alias("team_name"), "league", "division")
    opp_side = seed.select(F.col("team").alias("opponent"), F.col("name").alias("opponent_name"))
    return (stg_schedules.join(team_side, "team", "left").join(opp_side, "opponent", "left")
            .select("season", "team", "game_date", "game_number", "opponent", "team_name",
                    "league", "division", "opponent_name"))


def fct_daily_schedule(stg_schedules: DataFrame, stg_league_games: DataFrame) -> DataFrame:
    """Every game of the four leagues: date, sport, home team, away team, result.

    Baseball games come from the home side's schedule row, so a doubleheader
    keeps both games.
    """
    mlb_result = (F.when(F.col("result") == "W", "home_win")
                   .when(F.col("result") == "L", "away_win")
                   .when(F.col("result") == "T", "tie"))
    mlb = stg_schedules.where(F.col("is_home")).select(
        "game_date", F.lit("mlb").alias("sport"), F.col("team").alias("home_team"),
        F.col("opponent").alias("away_team"), mlb_result.alias("result"))
    others = stg_league_games.select("game_date", "sport", "home_team", "away_team", "result")
    return mlb.unionByName(others)


# ------------------------------------------------------------ other leagues

def _team_sides(stg_league_games: DataFrame, sport: str) -> DataFrame:
    """Each completed game once for its home team and once for its away team."""
    g = stg_league_games.where((F.col("sport") == sport) & F.col("home_score").isNotNull()
                               & F.col("away_score").isNotNull())
    return g.select("season", "overtime", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("pf"),
                 F.col("away_score").alias("pa")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("pf"),
                 F.col("home_score").alias("pa")))))


def _team_record(sides: DataFrame, *extra: Column) -> DataFrame:
    return sides.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"),
        *extra)


def fct_nfl_team_season(stg_league_games: DataFrame) -> DataFrame:
    """Football team records per season from completed games, home and away."""
    return _team_record(_team_sides(stg_league_games, "nfl")).select(
        "team", "season", "games", "wins", "losses", "ties", "points_for", "points_against")


def fct_nba_team_season(stg_league_games: DataFrame) -> DataFrame:
    """Basketball team records per season from completed games."""
    return _team_record(_team_sides(stg_league_games, "nba")).select(
        "team", "season", "games", "wins", "losses", "points_for", "points_against")


def fct_nhl_team_season(stg_league_games: DataFrame) -> DataFrame:
    """Hockey team records per season; losses after overtime are counted apart."""
    ot_loss = F.count_if((F.col("pf") < F.col("pa")) & (F.col("overtime") == 1)).alias("ot_losses")
    rec = _team_record(_team_sides(stg_league_games, "nhl"), ot_loss)
    return rec.select("team", "season", "games", "wins",
                      (F.col("losses") - F.col("ot_losses")).alias("regulation_losses"), "ot_losses",
                      "points_for", "points_against")


def league_standings(stg_league_games: DataFrame, franchises: DataFrame) -> DataFrame:
    """Basketball and hockey standings per season, conference and division.

    Basketball ranks teams by winning percentage.  Hockey counts losses in
    overtime apart from regulation losses and ranks by points (two per win,
    one per overtime loss).  ``division_rank`` is one plus the number of
    division rivals with a strictly better ranking value.
    """
    ot_loss = F.count_if((F.col("pf") < F.col("pa")) & (F.col("overtime") == 1)).alias("ot_losses")
    nba = _team_record(_team_sides(stg_league_games, "nba")).select(
        F.lit("nba").alias("sport"), "season", "team", "games", "wins", "losses",
        F.lit(0).cast("bigint").alias("ot_losses"), F.lit(None).cast("bigint").alias("points"))
    nhl = _team_record(_team_sides(stg_league_games, "nhl"), ot_loss).select(
        F.lit("nhl").alias("sport"), "season", "team", "games", "wins",
        (F.col("losses") - F.col("ot_losses")).alias("losses"), "ot_losses",
        (2 * F.col("wins") + F.col("ot_losses")).alias("points"))
    teams = bounded_broadcast(franchises.where(F.col("sport").isin("nba", "nhl")).select(
        F.col("sport"), F.col("abbreviation").alias("team"), F.col("league").alias("conference"),
        "division"))
    rec = nba.unionByName(nhl).join(teams, ["sport", "team"], "inner").withColumn(
        "win_pct", ratio(F.col("wins"), F.col("games")))
    metric = F.when(F.col("sport") == "nhl", F.col("points").cast("double")).otherwise(F.col("win_pct"))
    div = Window.partitionBy("sport", "season", "conference", "division").orderBy(metric.desc_nulls_last())
    return rec.select("sport", "season", "team", "conference", "division", "games", "wins", "losses",
                      "ot_losses", "points", "win_pct", F.rank().over(div).cast("int").alias("division_rank"))


def fct_nfl_team_efficiency(stg_plays: DataFrame) -> DataFrame:
    """Football team efficiency per season from passing and running plays.

    A play counts for its offence and its defence, so each is split into two
    sides that are summed up before the shuffle.  A side without a team code
    is left out, as are plays of unlisted games; with nothing to average a
    rate is null.
    """
    plays = stg_plays.where(F.col("play_type").isin("pass", "run") & F.col("season").isNotNull())
    sides = plays.select("season", "play_type", "yards_gained", "epa", F.explode(F.array(
        F.struct(F.col("posteam").alias("team"), F.lit(True).alias("offence")),
        F.struct(F.col("defteam").alias("team"), F.lit(False).alias("offence")))).alias("side"))
    sides = sides.select("*", "side.*").where(F.col("team").isNotNull())
    offence, epa = F.col("offence"), F.col("epa")
    return sides.groupBy("team", "season").agg(
        F.count_if(offence).alias("off_plays"),
        F.avg(F.when(offence, epa)).alias("off_epa_per_play"),
        F.avg(F.when(offence, (epa > 0).cast("int"))).alias("off_success_rate"),
        F.avg(F.when(offence, F.col("yards_gained"))).alias("off_yards_per_play"),
        F.avg(F.when(offence, (F.col("play_type") == "pass").cast("int"))).alias("off_pass_rate"),
        F.count_if(~offence).alias("def_plays"),
        F.avg(F.when(~offence, epa)).alias("def_epa_per_play"))


def fct_nfl_player_weekly(stg_player_games: DataFrame, stg_rosters: DataFrame) -> DataFrame:
    """Football player weeks with the roster attributes in force that week.

    The roster row is the player's row of that season with the largest week not
    after this one (ties to the smallest team): an as-of join done as one sorted
    pass per player-season, never as all pairs of weeks and stints.
    """
    weekly = (stg_player_games.where((F.col("sport") == "nfl") & F.col("week").isNotNull())
              .groupBy("player_id", "season", "week").agg(
                  F.count_distinct("game_id").alias("games"),
                  F.min("team").alias("team"),
                  F.sum("passing_yards").cast("bigint").alias("passing_yards"),
                  F.sum("rushing_yards").cast("bigint").alias("rushing_yards"),
                  F.sum("receiving_yards").cast("bigint").alias("receiving_yards"),
                  F.sum("touchdowns").cast("bigint").alias("touchdowns"),
                  F.sum("fantasy_points").alias("fantasy_points")))
    roster = stg_rosters.select(
        "player_id", "season", "week",
        F.struct("full_name", "position", "status").alias("_attrs"),
        F.col("team").alias("_roster_team"))
    # Roster rows sort before the weekly row of the same week; among roster rows
    # of one week the smallest team sorts last so it is the one carried forward.
    stream = (weekly.select("*", F.lit(None).cast(roster.schema["_attrs"].dataType).alias("_attrs"),
                            F.lit(None).cast("string").alias("_roster_team"), F.lit(1).alias("_kind"))
              .unionByName(roster.select("*", F.lit(0).alias("_kind")), allowMissingColumns=True))
    w = (Window.partitionBy("player_id", "season")
         .orderBy("week", "_kind", F.col("_roster_team").desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stream.withColumn("_cur", F.last("_attrs", ignorenulls=True).over(w))
    return carried.where(F.col("_kind") == 1).select(
        "player_id", "season", "week", "games", "team", "passing_yards", "rushing_yards",
        "receiving_yards", "touchdowns", "fantasy_points",
        F.col("_cur.full_name").alias("full_name"), F.col("_cur.position").alias("position"),
        F.col("_cur.status").alias("status"))


def fct_nba_player_season(stg_player_games: DataFrame) -> DataFrame:
    """Basketball season totals and per-game averages per player."""
    agg = (stg_player_games.where(F.col("sport") == "nba")
           .groupBy("player_id", "season").agg(
               F.count_distinct("game_id").alias("games"),
               F.sum("minutes").alias("minutes"),
               F.sum("points").cast("bigint").alias("points"),
               F.sum("rebounds").cast("bigint").alias("rebounds"),
               F.sum("assists").cast("bigint").alias("assists")))
    g = F.col("games")
    return agg.select(
        "player_id", "season", "games", "minutes", "points", "rebounds", "assists",
        ratio(F.col("points"), g).alias("points_per_game"),
        ratio(F.col("rebounds"), g).alias("rebounds_per_game"),
        ratio(F.col("assists"), g).alias("assists_per_game"),
        ratio(F.col("minutes"), g).alias("minutes_per_game"))


def fct_nhl_player_season(stg_player_games: DataFrame) -> DataFrame:
    """Hockey season totals per player; points are goals plus assists."""
    agg = (stg_player_games.where(F.col("sport") == "nhl")
           .groupBy("player_id", "season").agg(
               F.count_distinct("game_id").alias("games"),
               F.sum("goals").cast("bigint").alias("goals"),
               F.sum("assists").cast("bigint").alias("assists"),
               F.sum("shots").cast("bigint").alias("shots"),
               F.sum("minutes").alias("toi_minutes")))
    return agg.select("player_id", "season", "games", "goals", "assists",
                      (F.col("goals") + F.col("assists")).alias("points"), "shots", "toi_minutes")


def dim_nfl_players(stg_rosters: DataFrame) -> DataFrame:
    """One row per football player from the latest roster row."""
    order = F.struct(-F.col("season"), -F.col("week"), F.col("team"))
    agg = stg_rosters.groupBy("player_id").agg(
        F.min_by(F.struct("full_name", "position", "team", "birth_date"), order).alias("cur"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"))
    return agg.select("player_id", "cur.full_name", "cur.position", "cur.team", "cur.birth_date",
                      "first_season", "last_season", "seasons")


def dim_league_players(stg_player_games: DataFrame, stg_league_games: DataFrame, sport: str) -> DataFrame:
    """One row per basketball or hockey player: usual name and position, latest team.

    The latest team is the one on the player's most recent game by date
    (undated games count as earliest), ties to the largest game id.
    """
    games = stg_player_games.where(F.col("sport") == sport)
    dates = stg_league_games.select("game_id", "game_date")
    dated = games.join(dates, "game_id", "left")
    latest = F.struct(F.col("game_date").isNotNull(), F.col("game_date"), F.col("game_id"))
    # The usual value is the most frequent one that is not null, ties to the smallest.
    return dated.groupBy("player_id").agg(
        F.mode("player_name", True).alias("player_name"),
        F.mode("position", True).alias("position"),
        F.max_by("team", latest).alias("team"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("game_id").alias("games"))
