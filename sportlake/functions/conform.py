"""Type conforming and missing-value cleanup as column expressions.

Extracts arrive with whatever types their producer chose.  Bronze tables keep a
small set of flat scalar types, so every column is mapped in one ``select``:

* narrow integers widen to ``int``; wide ones stay ``bigint``; nulls stay null
  (integers are never turned into doubles);
* ``float`` and ``double`` stay as they are, but NaN becomes null;
* booleans, strings, dates, timestamps and decimals keep their type;
* arrays, maps and structs become JSON text, intervals and other exotic types
  become their string form.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCALAR_KEEP = (T.StringType, T.BooleanType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType,
                T.DecimalType)
_NESTED = (T.ArrayType, T.MapType, T.StructType)


def conformed_column(name: str, dtype: T.DataType) -> Column:
    """The expression that brings one column into the bronze type set."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        out = c.cast("int")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        out = F.nanvl(c, F.lit(None).cast(dtype))
    elif isinstance(dtype, _SCALAR_KEEP):
        out = c
    elif isinstance(dtype, _NESTED):
        out = F.to_json(c)
    else:
        out = c.cast("string")
    return out.alias(name)


def conform_types(df: DataFrame) -> DataFrame:
    """Map every column to the bronze scalar types, keeping names and order."""
    return df.select([conformed_column(f.name, f.dataType) for f in df.schema.fields])


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns (all of them by default)."""
    wanted = set(columns) if columns is not None else None
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)) and (
                wanted is None or f.name in wanted):
            c = F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name)
        cols.append(c)
    return df.select(cols)


def normalize_missing(df: DataFrame, text_markers: Iterable[str] = ()) -> DataFrame:
    """Unify missing-value markers into null.

    NaN in floating columns always becomes null.  Text columns holding one of
    ``text_markers`` exactly (for example ``"<NA>"`` or ``"NaT"``) become null
    too; that part is opt-in because such text can be real data.
    """
    markers = list(text_markers)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        elif markers and isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(markers), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def flatten_to_text(df: DataFrame) -> DataFrame:
    """Render nested columns as JSON text; scalar columns are left alone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, _NESTED):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def is_nan_or_null(c: Column, dtype: T.DataType) -> Column:
    """True when a value is missing: null, or NaN for floating types."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: whole numbers without a decimal point, NaN as null."""
    if not isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.to_json(c) if isinstance(dtype, _NESTED) else c.cast("string")
    whole = (F.abs(c) < 1e15) & (c == F.floor(c))
    return F.when(whole, c.cast("bigint").cast("string")).when(~F.isnan(c), c.cast("string"))


def _common_type(types: set[T.DataType]) -> T.DataType:
    known = types - {T.NullType()}
    if len(known) < 2:
        return next(iter(known), T.StringType())
    return T.DoubleType() if all(isinstance(t, T.NumericType) for t in known) else T.StringType()


def cast_for_union(frames: list[DataFrame], types: Mapping[str, str] | None = None) -> list[DataFrame]:
    """Give frames that disagree on a column's type one common type.

    Numeric disagreements widen to double; any other disagreement (number
    against text, for example) falls back to string.  A column without any
    value (``void``) agrees with every type.  ``types`` fixes the type of the
    columns it names.  Names are compared without regard to case.  Columns one
    frame lacks are left for ``unionByName(allowMissingColumns=True)``.
    """
    seen: dict[str, set[T.DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            seen.setdefault(f.name.lower(), set()).add(f.dataType)
    target = {name: _common_type(found) for name, found in seen.items()}
    target.update({name.lower(): _parsed_type(dtype) for name, dtype in (types or {}).items()})

    def cast(field: T.StructField) -> Column:
        c, wanted = F.col(f"`{field.name}`"), target[field.name.lower()]
        if field.dataType == wanted:
            return c
        return (_as_text(c, field.dataType) if wanted == T.StringType() else c.cast(wanted)).alias(field.name)

    return [df.select([cast(f) for f in df.schema.fields]) for df in frames]


def _parsed_type(dtype: str) -> T.DataType:
    return T.StructType.fromDDL(f"c {dtype}")["c"].dataType


def stack_extracts(frames: list[DataFrame], types: Mapping[str, str]) -> DataFrame:
    """All rows of separate extracts in one frame, by column name; repeated rows are kept.

    ``types`` names the expected columns with their types, in the order in
    which they are returned; one that no extract has is null.  Further columns
    follow by name, so the order of the extracts changes nothing but the order
    of the rows.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast_for_union(frames, types))
    names = {name.lower(): name for name in stacked.columns}
    expected = [F.col(f"`{names[name.lower()]}`").alias(name) if name.lower() in names
                else F.lit(None).cast(dtype).alias(name) for name, dtype in types.items()]
    further = sorted(names.keys() - {name.lower() for name in types})
    return stacked.select(*expected, *(F.col(f"`{names[name]}`") for name in further))
