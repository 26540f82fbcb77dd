"""Parsers for the text formats found in landed sports extracts.

All of them are built-in column expressions, so they run inside whole-stage
code generation and never fail a job on a malformed value: anything unreadable
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: Column | str) -> Column:
    """Trimmed ``yyyy-mm-dd`` text as a date; null when not a real date of year 1 or later."""
    day = F.try_to_date(F.trim(_col(c)), "yyyy-MM-dd")
    return F.when(F.year(day) >= 1, day)


def innings_to_outs(ip: Column | str) -> Column:
    """Box-score innings (a double such as 6.2) as outs: 3 x whole + tenths.

    ``6.2`` is 20 outs and ``0.1`` is one; null stays null.
    """
    ip = _col(ip)
    whole = F.floor(ip)
    tenths = F.round((ip - whole) * 10)
    return (whole * 3 + tenths).cast("bigint")


def innings_text_to_outs(ip: Column | str) -> Column:
    """Innings given as text ``W.T`` (``123.1``) as outs: 3 x W + T."""
    ip = F.trim(_col(ip))
    ok = ip.rlike(r"^[0-9]+(\.[0-9])?$")
    whole = F.regexp_extract(ip, r"^([0-9]+)", 1).try_cast("bigint")
    tenths = F.coalesce(F.regexp_extract(ip, r"\.([0-9])$", 1).try_cast("bigint"), F.lit(0))
    return F.when(ok, whole * 3 + tenths)


def number_text(c: Column | str, to: str = "double") -> Column:
    """A number sent as text or as a number; other text becomes null.

    Rates such as ``.281`` read as 0.281; ``.---`` gives null.
    """
    return F.trim(_col(c).cast("string")).try_cast(to)


def height_inches(c: Column | str) -> Column:
    """Height as ``f-i`` text (``6-2`` is 74) or plain inches; else null."""
    c = F.trim(_col(c))
    feet = F.regexp_extract(c, r"^([0-9]+)-([0-9]+)$", 1).try_cast("int")
    inches = F.regexp_extract(c, r"^([0-9]+)-([0-9]+)$", 2).try_cast("int")
    return (F.when(c.rlike(r"^[0-9]+-[0-9]+$"), feet * 12 + inches)
             .when(c.rlike(r"^[0-9]+$"), c.try_cast("int")))


def schedule_date(date_text: Column | str, season: Column | str) -> Column:
    """Date of a schedule line such as ``Thursday, Mar 28 (1)`` in year ``season``.

    The weekday and the doubleheader suffix are ignored; the year comes from
    the season because the text has none.
    """
    date_text = _col(date_text)
    month = F.regexp_extract(date_text, r",\s*([A-Za-z]{3})[A-Za-z]*\s+([0-9]{1,2})", 1)
    day = F.regexp_extract(date_text, r",\s*([A-Za-z]{3})[A-Za-z]*\s+([0-9]{1,2})", 2)
    text = F.concat_ws(" ", _col(season).cast("string"), month, day)
    return F.try_to_date(text, "yyyy MMM d")


def game_number(date_text: Column | str) -> Column:
    """Doubleheader game number from a trailing `` (n)``; 1 otherwise."""
    n = F.regexp_extract(_col(date_text), r"\(([0-9]+)\)\s*$", 1)
    return F.coalesce(n.try_cast("int"), F.lit(1))


def duration_minutes(c: Column | str) -> Column:
    """Duration text ``h:mm`` in minutes; null when malformed."""
    c = F.trim(_col(c))
    hours = F.regexp_extract(c, r"^([0-9]+):([0-5][0-9])$", 1).try_cast("int")
    mins = F.regexp_extract(c, r"^([0-9]+):([0-5][0-9])$", 2).try_cast("int")
    return F.when(c.rlike(r"^[0-9]+:[0-5][0-9]$"), hours * 60 + mins)


def outcome(score_for: Column | str, score_against: Column | str) -> Column:
    """``home_win``/``away_win``/``tie`` from home and away scores; null if unplayed."""
    a, b = _col(score_for), _col(score_against)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("string"))
             .when(a > b, "home_win").when(a < b, "away_win").otherwise("tie"))
