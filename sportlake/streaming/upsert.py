"""Keyed "first under an order wins" upserts into a table, for streaming micro-batches.

The batch is read once and reduced to one row per key, the current rows of the
parts it touches are added, and the winning row per key is kept.  The result becomes a
new version of these parts in one step (see :mod:`sportlake.sinks.versions`),
so a write that fails loses nothing, and a batch replayed after a failure gives
the same table.  Keys are compared with null-safe equality.

Rows are dealt to parts by a hash of the first key column, so that a batch about
a few games reads and writes the parts of these games alone.  A table may go by
another column instead, such as a date.  Then touched parts are those of the
batch's rows and those that hold one of its keys now: a key whose part changes
between landings leaves its old one.  ``prune_column``, such as a game id, bounds
where the batch's keys can be, so Parquet skips the row groups outside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.operators.staging import latest_per_key
from sportlake.sinks.versions import VersionedTable

#: Parts that share the rows without a value to deal them by.
UNDATED_PARTS = 64
#: Parts of a table that is dealt by its first key column; fixed for the life of the table.
KEY_PARTS = 32


def part_of(column: str, keys: Sequence[str]) -> Column:
    """Name of a row's part: the column's value, or a hash of the keys where it is null."""
    spread = F.concat(F.lit("none-"), F.pmod(F.xxhash64(*keys), F.lit(UNDATED_PARTS)).cast("string"))
    return F.coalesce(F.col(column).cast("string"), spread)


def upsert_latest(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column],
                  part_by: str | None = None, prune_column: str | None = None, partition_by: str | None = None) -> None:
    """Merge ``batch`` into the table at ``path``; per key the row first under ``order`` wins.

    ``partition_by`` names a column that the table's folders go by above the parts.
    """
    keys, table = list(keys), VersionedTable(batch.sparkSession, path)
    # Dealt by key before anything is sorted: a batch of few files would keep few tasks busy.
    newest = latest_per_key(batch.repartition(*keys), keys, list(order)).persist()
    try:
        current = table.read()
        part = part_of(part_by, keys) if part_by else F.pmod(F.xxhash64(keys[0]), F.lit(KEY_PARTS)).cast("string")
        # One name per touched part: bounded by the days that a batch reaches, or by the number of parts.
        reached = newest.select(part.alias("part"))
        if part_by and current is not None:
            held = current
            if prune_column is not None:
                low, high = newest.agg(F.min(prune_column), F.max(prune_column)).first()
                held = held.where(F.col(prune_column).between(low, high) | F.col(prune_column).isNull())
            same = [F.col(f"_new.{k}").eqNullSafe(F.col(f"_old.{k}")) for k in keys]
            holding = held.select(*keys, part.alias("part")).alias("_old").join(
                newest.select(*keys).alias("_new"), same, "left_semi")
            reached = reached.union(holding.select("part"))
        touched = [row.part for row in reached.distinct().collect()]
        before = table.read(touched) if touched else None
        # A partition column's type is read from the folders' names, and null alone has none.
        typed = [F.col(field.name).cast(field.dataType) for field in batch.schema]
        rows = newest
        if before is not None:
            rows = latest_per_key(before.select(*typed).unionByName(newest), keys, list(order))
        table.replace(rows.withColumn("part", part), touched, "part", partition_by)
    finally:
        newest.unpersist()
