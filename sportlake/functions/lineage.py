"""Lineage columns stamped on every bronze table.

Each bronze row carries ``ingested_at`` (the run clock as ISO text in UTC with
no offset), ``source`` (the upstream dataset) and ``season``.  A payload column
whose name equals a lineage column in any letter case is replaced, which makes
restamping a table idempotent.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.functions.parse import parse_ymd

LINEAGE_COLUMNS = ("ingested_at", "source", "season")


def iso_clock(as_of: datetime | str | None = None) -> str:
    """The run clock as ISO text without offset, in UTC.

    ``2024-01-01T00:00:00``; fractions of a second appear only when non-zero.
    ``None`` means now.
    """
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return as_of.isoformat()


def season_from_date(date_col: str) -> Column:
    """Calendar year of a yyyy-mm-dd text column; null when unreadable."""
    return F.year(parse_ymd(F.col(date_col)))


def stamp_lineage(df: DataFrame, source: str, season: int | Column | None,
                  as_of: datetime | str | None = None,
                  season_from: str | None = None) -> DataFrame:
    """Replace any lineage-named payload columns and append the lineage triple.

    ``season`` is a constant, a column expression, or ``None`` together with
    ``season_from`` naming a date column whose year is the season.
    """
    if season_from is not None:
        season_col = season_from_date(season_from)
    elif isinstance(season, Column):
        season_col = season
    elif season is None:
        season_col = F.lit(None)
    else:
        season_col = F.lit(int(season))
    lowered = {c.lower() for c in LINEAGE_COLUMNS}
    # The season expression may read a payload column; evaluate it first.
    keep = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered]
    return df.select(
        *keep,
        F.lit(iso_clock(as_of)).alias("ingested_at"),
        F.lit(source).alias("source"),
        season_col.cast("int").alias("season"),
    )
