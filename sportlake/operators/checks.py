"""Data-contract checks that return report frames instead of failing the job.

Each check computes its report with one aggregation per table (no row ever
reaches the driver), so it costs about one scan of the checked table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportlake.functions.conform import is_nan_or_null
from sportlake.functions.lineage import LINEAGE_COLUMNS
from sportlake.operators.joins import bounded_broadcast


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_row_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """``(table, present, rows, ok)`` for each expected table.

    ``tables`` maps each expected name to its frame, or ``None`` when the
    table does not exist.  A missing or empty table is reported, not raised.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, False, None)],
                                               "table string, present boolean, rows bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), F.lit(True).alias("present"), "rows"))
    return _union_all(parts).withColumn(
        "ok", F.coalesce(F.col("present") & (F.col("rows") > 0), F.lit(False)))


def check_lineage(spark: SparkSession, tables: Mapping[str, DataFrame],
                  columns: Iterable[str] = LINEAGE_COLUMNS) -> DataFrame:
    """``(table, column, present, nulls, ok)`` for each table and lineage column."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in columns]
        present = {c: c in df.columns for c in cols}
        aggs = [F.count_if(F.col(c).isNull()).alias(c) if present[c]
                else F.lit(None).cast("bigint").alias(c) for c in cols]
        counts = df.agg(*aggs)
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"),
                     F.lit(present[c]).alias("present"), F.col(c).cast("bigint").alias("nulls"))
            for c in cols])))
        parts.append(stacked)
    return _union_all(parts).withColumn(
        "ok", F.col("present") & F.coalesce(F.col("nulls") == 0, F.lit(False)))


def check_partitions(tables: Mapping[str, DataFrame], partition_column: str = "season") -> DataFrame:
    """``(table, season, rows, files, ok)`` per season partition found in the data files.

    ``ok`` says every file of the partition lies under a ``season=`` folder.
    """
    parts = []
    for name, df in tables.items():
        path = F.col("_metadata.file_path")
        under = path.rlike(f"/{partition_column}=[^/]+/")
        parts.append(df.select(partition_column, path.alias("_file"), under.alias("_under"))
                     .groupBy(partition_column)
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").alias("files"),
                          F.bool_and("_under").alias("ok"))
                     .select(F.lit(name).alias("table"), F.col(partition_column).cast("int").alias("season"),
                             "rows", "files", "ok"))
    return _union_all(parts)


def reconcile_counts(sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame],
                     tolerance: int = 0) -> DataFrame:
    """Row counts per table and season on both sides; ``ok`` within ``tolerance``."""
    parts = []
    for name, src in sources.items():
        s = src.groupBy("season").agg(F.count(F.lit(1)).alias("source_rows"))
        t = targets[name].groupBy("season").agg(F.count(F.lit(1)).alias("target_rows"))
        j = s.join(t, s["season"].eqNullSafe(t["season"]), "full_outer").select(
            F.lit(name).alias("table"), F.coalesce(s["season"], t["season"]).cast("int").alias("season"),
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("target_rows", F.lit(0)).alias("target_rows"))
        parts.append(j)
    out = _union_all(parts).withColumn("diff", F.col("target_rows") - F.col("source_rows"))
    return out.withColumn("ok", F.abs("diff") <= tolerance)


#: Groups that the rows of two copies are dealt to by hash; what a task sends on is bounded by it.
DIGEST_GROUPS = 1 << 13


def _row_hashes(df: DataFrame) -> DataFrame:
    """``(h1, h2)``: each row as 128 bits of hash.

    Hashes skip nulls, so the places of a row's nulls are hashed too.
    """
    nulls = [F.col(c).isNull() for c in df.columns]
    return df.select(F.xxhash64(*df.columns, *nulls).alias("h1"),
                     F.xxhash64(F.lit("second"), *nulls, *df.columns).alias("h2"))


def _compare_copy(first: DataFrame, second: DataFrame) -> tuple[int, int, int, int]:
    """Rows of both copies, and rows that only the first and only the second has.

    Each copy is summed up to one digest per group of row hashes before the
    shuffle.  Groups whose digests agree hold the same rows; only the row
    hashes of the others are shuffled and counted one by one.
    """
    rows = (_row_hashes(first).select("*", F.lit(1).alias("side"))
            .unionByName(_row_hashes(second).select("*", F.lit(-1).alias("side")))
            .withColumn("group", F.pmod("h1", F.lit(DIGEST_GROUPS))))
    # Sums of 32-bit halves cannot overflow, and unlike exclusive or they tell repeated rows apart.
    halves = [half for h in (F.col("h1"), F.col("h2")) for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    differences = [F.sum(F.col("side") * half) != 0 for half in halves] + [F.sum("side") != 0]
    differs = differences[0]
    for difference in differences[1:]:
        differs = differs | difference
    digests = rows.groupBy("group").agg(F.count_if(F.col("side") == 1).alias("first"),
                                        F.count_if(F.col("side") == -1).alias("second"), differs.alias("differs"))
    found = digests.agg(F.sum("first"), F.sum("second"), F.collect_list(F.when(F.col("differs"), F.col("group")))).first()
    n_first, n_second, groups = found[0] or 0, found[1] or 0, found[2]
    if not groups:
        return n_first, n_second, 0, 0
    surplus = rows.where(F.col("group").isin(groups)).groupBy("h1", "h2").agg(F.sum("side").alias("n"))
    only = surplus.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    return n_first, n_second, only[0], only[1]


def compare_copies(spark: SparkSession, first: Mapping[str, DataFrame],
                   second: Mapping[str, DataFrame]) -> DataFrame:
    """Multiset comparison of two copies of each table.

    ``only_first`` counts rows of the first copy not matched in the second
    (a row repeated n times counts n times) and ``only_second`` the reverse.
    Tables are compared as concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda name: _compare_copy(first[name], second[name]), first))
    report = [(name, *row, row[2] == row[3] == 0) for name, row in zip(first, counts, strict=True)]
    return spark.createDataFrame(report, "table string, rows_first bigint, rows_second bigint, only_first bigint, "
                                         "only_second bigint, ok boolean")


def team_list(franchises: DataFrame, expected: int = 30) -> DataFrame:
    """The baseball franchises; raises unless they are ``expected`` distinct three-letter codes."""
    listed = franchises.where(F.col("sport") == "mlb")
    code = F.col("abbreviation")
    stats = listed.agg(F.count_distinct(code).alias("n"), F.count_if(~code.rlike("^[A-Z]{3}$")).alias("bad"),
                       F.count(F.lit(1)).alias("rows")).first()
    if stats["n"] != expected or stats["bad"] or stats["rows"] != expected:
        raise ValueError(f"team list must hold {expected} distinct three-letter codes, "
                         f"found {stats['n']} distinct of {stats['rows']}")
    return listed


def check_team_codes(team_games: DataFrame, franchises: DataFrame, expected: int = 30) -> DataFrame:
    """Schedule team codes missing from the franchise list, and listed teams never used.

    The list is the baseball franchises; it must hold ``expected`` distinct
    three-letter codes or the check raises.
    """
    listed = team_list(franchises, expected).select(F.col("abbreviation").alias("code"))
    used = team_games.select(F.explode(F.array_distinct(F.array("team", "Opp"))).alias("code"),
                             F.col("team").alias("_team"))
    per_code = used.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("_team") == F.col("code")).alias("as_team"))
    codes = bounded_broadcast(listed.withColumn("listed", F.lit(True)))
    j = per_code.join(codes, "code", "full_outer")
    problem = (F.when(F.col("listed").isNull(), "unknown")
                .when(~F.coalesce(F.col("as_team"), F.lit(False)), "missing"))
    return (j.select("code", problem.alias("problem"),
                     F.when(F.col("listed").isNull(), F.col("rows")).otherwise(F.lit(0).cast("bigint"))
                     .alias("rows"))
            .where(F.col("problem").isNotNull()))


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``(column, rows, nulls, ok)``; NaN counts as missing for doubles.

    A named column missing from the table raises.
    """
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_nan_or_null(F.col(c), types[c])).alias(c) for c in cols])
    out = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"), F.col(c).alias("nulls"))
        for c in cols])))
    return out.withColumn("ok", F.col("nulls") == 0)


def check_unique(df: DataFrame, keys: Iterable[str], version: str | None = "landed_at") -> DataFrame:
    """Key values on more than one row: ``occurrences`` and distinct ``landings``."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("occurrences")]
    if version:
        aggs.append(F.count_distinct(version).alias("landings"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, table: str, column: str, accepted: Iterable[str]) -> DataFrame:
    """``(table, column, value, rows)`` for each non-null value outside ``accepted``."""
    values = list(accepted)
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(values)).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "rows"))


def check_freshness(spark: SparkSession, sources: Mapping[str, tuple[DataFrame, str]],
                    as_of: datetime, warn_after: float, error_after: float) -> DataFrame:
    """``(source, newest, age_hours, status)`` grading each source's newest load time."""
    if not warn_after < error_after:
        raise ValueError("warn_after must be below error_after")
    # As text, since a datetime literal would shift with the time zone of the machine that plans the job.
    naive = as_of.astimezone(timezone.utc).replace(tzinfo=None) if as_of.tzinfo else as_of
    clock = F.lit(naive.isoformat(sep=" ")).cast(T.TimestampNTZType())
    parts = []
    for name, (df, column) in sources.items():
        newest = F.max(F.col(column).cast(T.TimestampNTZType()))
        parts.append(df.agg(newest.alias("newest")).select(F.lit(name).alias("source"), "newest"))
    out = _union_all(parts)
    micros = F.expr("timestampdiff(MICROSECOND, newest, as_of_clock)")
    out = out.withColumn("as_of_clock", clock).withColumn("age_hours", micros / F.lit(3_600_000_000.0))
    status = (F.when(F.col("age_hours").isNull(), "error")
               .when(F.col("age_hours") > error_after, "error")
               .when(F.col("age_hours") > warn_after, "warn").otherwise("pass"))
    return out.select("source", "newest", "age_hours", status.alias("status"))


def column_tests(df: DataFrame, not_null: Iterable[str], unique: Iterable[str]) -> int:
    """Number of failing tests: one per not-null column with nulls, one if the key repeats."""
    return model_tests(df, not_null, unique)[1]


def model_tests(df: DataFrame, not_null: Iterable[str], unique: Iterable[str]) -> tuple[int, int]:
    """``(rows, failing tests)`` of a model, from one aggregation over its key.

    Rows are grouped by the key once; the group sizes give the row count and
    whether the key repeats, and the not-null tests ride on the same pass.
    """
    nn, key = list(not_null), list(unique)
    if not key:
        row = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in nn]).first()
        return int(row["_rows"]), sum(1 for c in nn if row[f"n_{c}"] > 0)
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    row = groups.agg(F.sum("_n").alias("_rows"), F.max("_n").alias("_most"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in nn if c in key]).first()
    failed = sum(1 for c in nn if c in key and row[f"n_{c}"] > 0)
    others = [c for c in nn if c not in key]
    if others:
        extra = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in others]).first()
        failed += sum(1 for c in others if extra[f"n_{c}"] > 0)
    failed += 1 if (row["_most"] or 0) > 1 else 0
    return int(row["_rows"] or 0), failed
