"""Joins against reference tables.

Small reference tables (the franchise list, a team seed) are broadcast so the
large side is never shuffled for them, but only after their size is checked:
a reference table that has grown past ``max_rows`` or ``MAX_BROADCAST_BYTES`` is joined with an ordinary
shuffle join instead, where adaptive execution can still choose a broadcast
from measured sizes and split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest reference table broadcast without asking the optimizer.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(ref: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``ref`` marked for broadcast when it holds at most ``max_rows`` rows of bounded size as text.

    The check reads at most ``max_rows + 1`` rows.
    """
    size = F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))
    n, text = ref.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return F.broadcast(ref) if n <= max_rows and text <= MAX_BROADCAST_BYTES else ref


def lookup_join(df: DataFrame, ref: DataFrame, on: Column | str | list[str], how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to a reference table, broadcasting it when it is small."""
    return df.join(bounded_broadcast(ref, max_rows), on, how)
