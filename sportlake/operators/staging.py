"""Staging: typed, readably named views of the landed extracts.

Each function takes landed frames and returns a lazy frame; nothing is read
or written here.  Repeated landings are reduced to one current row per key
with a ranking window that Spark limits per partition before the shuffle, so
a key with many landings never piles up in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportlake.functions.conform import nan_to_null
from sportlake.functions.parse import (duration_minutes, game_number, height_inches,
                                       innings_to_outs, outcome, parse_ymd, schedule_date)
from sportlake.operators.joins import bounded_broadcast

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (for example newest landing first).

    Spark plans ``row_number() <= 1`` as a group limit applied on each map
    partition before the shuffle and again after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def dedupe_pitches(pitches: DataFrame) -> DataFrame:
    """One current row per pitch key: the latest landing, exact repeats collapsed.

    Columns are returned unchanged (NaN included); no row is dropped for dirty
    values.  Rows equal in the key and ``landed_at`` are copies, so the choice
    among them does not matter.
    """
    return latest_per_key(pitches, PITCH_KEY, [F.col("landed_at").desc()])


def _team_from_city(franchises: DataFrame) -> DataFrame:
    """Baseball franchise code per city (the name without its last word)."""
    city = F.regexp_replace(F.col("name"), r"\s+\S+$", "")
    return (franchises.where(F.col("sport") == "mlb")
            .groupBy(city.alias("_city"))
            .agg(F.min("abbreviation").alias("_team")))


def _with_team_code(lines: DataFrame, franchises: DataFrame) -> DataFrame:
    lines = lines.withColumn("_city", F.trim(F.col("Tm")))
    cities = bounded_broadcast(_team_from_city(franchises))
    return lines.join(cities, "_city", "left")


def stage_batting(batting_lines: DataFrame, franchises: DataFrame) -> DataFrame:
    """Season batting lines, one per distinct landed line, readably named."""
    lines = _with_team_code(batting_lines.distinct(), franchises)
    return lines.select(
        F.col("mlbID").alias("player_id"),
        F.trim("Name").alias("player_name"),
        F.col("season").cast("int").alias("season"),
        F.col("_city").alias("team_city"),
        F.col("_team").alias("team"),
        F.regexp_replace("Lev", "^Maj-", "").alias("league"),
        F.col("Age").alias("age"),
        F.col("G").alias("games"),
        F.col("PA").alias("pa"),
        F.col("AB").alias("ab"),
        F.col("R").alias("runs"),
        F.col("H").alias("hits"),
        F.col("X2B").alias("doubles"),
        F.col("X3B").alias("triples"),
        F.col("HR").alias("home_runs"),
        F.col("RBI").alias("rbi"),
        F.col("BB").alias("walks"),
        F.col("IBB").alias("intentional_walks"),
        F.col("SO").alias("strikeouts"),
        F.col("HBP").alias("hit_by_pitch"),
        F.col("SH").alias("sac_hits"),
        F.col("SF").alias("sac_flies"),
        F.col("GDP").alias("gidp"),
        F.col("SB").alias("stolen_bases"),
        F.col("CS").alias("caught_stealing"),
    )


def stage_pitching(pitching_lines: DataFrame, franchises: DataFrame) -> DataFrame:
    """Season pitching lines, one per distinct landed line, innings as outs."""
    lines = _with_team_code(pitching_lines.distinct(), franchises)
    return lines.select(
        F.col("mlbID").alias("player_id"),
        F.trim("Name").alias("player_name"),
        F.col("season").cast("int").alias("season"),
        F.col("_city").alias("team_city"),
        F.col("_team").alias("team"),
        F.regexp_replace("Lev", "^Maj-", "").alias("league"),
        F.col("Age").alias("age"),
        F.col("G").alias("games"),
        F.col("GS").alias("games_started"),
        F.col("W").alias("wins"),
        F.col("L").alias("losses"),
        F.col("SV").alias("saves"),
        innings_to_outs(F.nanvl("IP", F.lit(None).cast("double"))).alias("outs"),
        F.col("H").alias("hits_allowed"),
        F.col("R").alias("runs_allowed"),
        F.col("ER").alias("earned_runs"),
        F.col("BB").alias("walks"),
        F.col("SO").alias("strikeouts"),
        F.col("HR").alias("home_runs_allowed"),
        F.col("HBP").alias("hit_batters"),
        F.col("BF").alias("batters_faced"),
    )


def stage_schedules(team_games: DataFrame) -> DataFrame:
    """Per-team schedule rows with real dates, doubleheader numbers and results.

    Exact repeats collapse; each game still appears once per team.
    """
    g = team_games.distinct()
    played = F.col("W_L").isNotNull()
    return g.select(
        F.col("season").cast("int").alias("season"),
        F.col("team"),
        schedule_date("Date", "season").alias("game_date"),
        game_number("Date").alias("game_number"),
        (F.col("Home_Away") == "Home").alias("is_home"),
        F.col("Opp").alias("opponent"),
        F.when(played, F.substring("W_L", 1, 1)).alias("result"),
        F.when(played, F.col("W_L").endswith("-wo")).alias("walk_off"),
        F.col("R").alias("runs_for"),
        F.col("RA").alias("runs_against"),
        F.when(played, F.coalesce(F.col("Inn"), F.lit(9).cast("bigint"))).alias("innings"),
        F.col("Win").alias("winning_pitcher"),
        F.col("Loss").alias("losing_pitcher"),
        F.col("Save").alias("save_pitcher"),
        duration_minutes("Time").alias("duration_minutes"),
        F.col("D_N").alias("day_night"),
        F.col("Attendance").alias("attendance"),
    )


def stage_statcast(pitches: DataFrame) -> DataFrame:
    """One row per pitch (latest landing), readably named, NaN as null."""
    p = nan_to_null(dedupe_pitches(pitches))
    game_date = parse_ymd("game_date")
    return p.select(
        "game_pk", "at_bat_number", "pitch_number",
        game_date.alias("game_date"),
        F.year(game_date).alias("season"),
        "game_type", "home_team", "away_team", "inning",
        F.col("inning_topbot").alias("inning_half"),
        F.col("batter").alias("batter_id"),
        F.col("player_name").alias("batter_name"),
        F.col("stand").alias("batter_side"),
        F.col("pitcher").alias("pitcher_id"),
        F.col("p_throws").alias("pitcher_hand"),
        "balls", "strikes",
        F.col("outs_when_up").alias("outs"),
        "pitch_type",
        F.col("release_speed").alias("release_speed_mph"),
        F.col("release_spin_rate").alias("spin_rate_rpm"),
        "plate_x", "plate_z", "zone",
        F.col("description").alias("pitch_result"),
        F.col("events").alias("pa_result"),
        F.col("des").alias("pa_text"),
        F.col("launch_speed").alias("launch_speed_mph"),
        F.col("launch_angle").alias("launch_angle_deg"),
        F.col("estimated_ba_using_speedangle").alias("expected_ba"),
        F.col("bb_type").alias("batted_ball_type"),
        "home_score", "away_score", "landed_at",
    )


def stage_league_games(league_games: DataFrame) -> DataFrame:
    """One current row per game (latest landing) with a date and a result."""
    g = latest_per_key(league_games, ["game_id"], [F.col("landed_at").desc()])
    return g.select(
        "game_id", "sport", "season", "game_type", "week",
        parse_ymd("gameday").alias("game_date"),
        "gametime", "home_team", "away_team", "home_score", "away_score",
        "overtime", "location",
        outcome("home_score", "away_score").alias("result"),
        "landed_at",
    )


PLAYER_GAME_COLUMNS = ("game_id", "sport", "season", "week", "player_id", "player_name", "team",
                       "position", "minutes", "points", "rebounds", "assists", "goals", "shots",
                       "passing_yards", "rushing_yards", "receiving_yards", "touchdowns",
                       "fantasy_points")


def stage_player_games(player_games: DataFrame) -> DataFrame:
    """Per-player game lines: exact repeats collapsed, NaN as null, names trimmed."""
    g = nan_to_null(player_games.distinct(), ["minutes", "fantasy_points"])
    return g.select(*[F.trim("player_name").alias("player_name") if c == "player_name"
                      else F.col(c) for c in PLAYER_GAME_COLUMNS])


def stage_rosters(rosters: DataFrame) -> DataFrame:
    """Football roster stints with real birth dates and heights in inches."""
    r = rosters.distinct()
    return r.select(
        "season", "team", "player_id", "week",
        F.trim("full_name").alias("full_name"),
        "position", "status", "jersey_number",
        parse_ymd("birth_date").alias("birth_date"),
        height_inches("height").alias("height_inches"),
        "weight", "college", "years_exp", "entry_year",
    )


def stage_plays(plays: DataFrame, league_games: DataFrame) -> DataFrame:
    """Football plays, one per (game, play), with the season of the game attached.

    Plays whose game is not listed keep a null season.
    """
    p = nan_to_null(plays.distinct(), ["epa", "wp"])
    seasons = league_games.groupBy("game_id").agg(F.max("season").alias("season"))
    return p.join(seasons, "game_id", "left").select(
        "game_id", "play_id", "posteam", "defteam", "qtr", "down", "ydstogo", "yardline_100",
        "play_type", "yards_gained", "touchdown", "passer_player_id", "rusher_player_id",
        "receiver_player_id", "epa", "wp", "desc", "season")


QUARANTINE_SPEED_RANGE = (30.0, 110.0)
# Extra copies of one row generated by a single task at most.
COPIES_PER_TASK = 100_000
# Rows, of 64 marks each, of the table that tells which rows may have copies; every task holds it.
MARK_ROWS = 1 << 20


class QuarantineSplit(NamedTuple):
    """Clean rows, quarantined rows, and the cached copy counts both are read from.

    Call ``counted.unpersist()`` once both frames have been written.
    """

    clean: DataFrame
    quarantined: DataFrame
    counted: DataFrame


def _with_repeats_marked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_repeated``: false only where no other row is equal.

    Digests of the pitch and its landing alone are shuffled, as equal rows
    agree in these.  Those that occur again are marked in a table of bounded
    size, so a few rows without a copy share a mark with one that has.
    """
    keys = [c for c in (*PITCH_KEY, "landed_at") if c in rows.columns] or rows.columns
    slot, bit = F.pmod("_digest", F.lit(MARK_ROWS)), F.pmod(F.shiftright("_digest", 32), F.lit(64)).cast("int")
    digests = rows.withColumn("_digest", F.xxhash64(*keys))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = (digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .groupBy(slot.alias("_slot")).agg(F.bit_or(mark).alias("_marks")))
    return (digests.withColumn("_slot", slot).join(F.broadcast(marks), "_slot", "left")
            .withColumn("_repeated", F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False)))
            .select(*rows.columns, "_repeated"))


def quarantine_pitches(pitches: DataFrame) -> QuarantineSplit:
    """Split raw pitch rows into clean and quarantined rows.

    Rules in order, the first failure giving the reason: ``bad_game_date``
    (not a valid trimmed yyyy-mm-dd date), ``bad_release_speed`` (NaN or
    outside 30-110 mph; null passes), then ``duplicate`` for every copy but
    one of a row repeated exactly.  Only rows that may have copies are grouped,
    all others are clean where they stand.  Copies are counted with a grouped
    aggregation, which combines repeats on the map side, so a row repeated
    millions of times never gathers in one task; the extra copies are
    generated again from the count, in chunks of at most
    ``COPIES_PER_TASK`` spread over tasks.  Clean plus quarantined is every
    input row.
    """
    lo, hi = QUARANTINE_SPEED_RANGE
    speed = F.col("release_speed")
    reason = (F.when(parse_ymd("game_date").isNull(), "bad_game_date")
               .when(F.isnan(speed) | (speed < lo) | (speed > hi), "bad_release_speed"))
    cols = pitches.columns
    tagged = pitches.withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull())
    marked = _with_repeats_marked(tagged.where(F.col("reason").isNull()).select(*cols))
    # Used twice (clean rows and extra copies): kept after the first use.
    copies = marked.where("_repeated").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).persist()
    clean = marked.where("not _repeated").select(*cols).unionByName(copies.select(*cols))
    extra = copies.where(F.col("_n") > 1).withColumn("_extra", F.col("_n") - 1)
    chunks = F.sequence(F.lit(0), ((F.col("_extra") - 1) / COPIES_PER_TASK).cast("bigint"))
    spread = (extra.withColumn("_chunk", F.explode(chunks))
              .withColumn("_size", F.least(F.lit(COPIES_PER_TASK).cast("bigint"),
                                           F.col("_extra") - F.col("_chunk") * COPIES_PER_TASK)))
    # Rows with more copies than one task should make are dealt out first.
    big = spread.where(F.col("_extra") > COPIES_PER_TASK).repartition(F.xxhash64(*cols, "_chunk"))
    small = spread.where(F.col("_extra") <= COPIES_PER_TASK)
    dupes = (big.unionByName(small)
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
             .select(*cols, F.lit("duplicate").alias("reason")))
    return QuarantineSplit(clean, bad.unionByName(dupes), copies)
