"""Column parsers agree with plain-Python versions on generated inputs."""

from __future__ import annotations

import re
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sportlake.functions.parse import height_inches, innings_to_outs, parse_ymd, schedule_date
from sportlake.sources.leaderboard import csv_fields

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _py_ymd(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return datetime.strptime(t, "%Y-%m-%d").date()
    except ValueError:
        return None


dates = st.one_of(
    st.dates(min_value=date(1900, 1, 1), max_value=date(2099, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 2100), st.integers(0, 13),
              st.integers(0, 32)),
    st.sampled_from(["", "TBD", "junk", "0000-00-00", " 2024-03-05", "2024-03-05 ", "2024-3-5"]),
    st.none(),
)


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_parse_ymd(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_ymd("s").alias("d")).collect()]
    assert got == [_py_ymd(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 2)), min_size=1, max_size=40))
def test_innings_to_outs(spark, values):
    df = spark.createDataFrame([(w + t / 10,) for w, t in values], "ip double")
    got = [r.o for r in df.select(innings_to_outs("ip").alias("o")).collect()]
    assert got == [3 * w + t for w, t in values]


def test_the_year_zero_is_no_date(spark):
    df = spark.createDataFrame([("0000-01-01",), ("0001-01-01",)], "s string")
    assert [r.d for r in df.select(parse_ymd("s").alias("d")).collect()] == [None, date(1, 1, 1)]


heights = st.one_of(st.builds(lambda f, i: f"{f}-{i}", st.integers(4, 7), st.integers(0, 11)),
                    st.integers(50, 90).map(str), st.sampled_from(["", "tall", "6'2", None]))


def _py_height(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[0-9]+-[0-9]+", t):
        f, i = t.split("-")
        return int(f) * 12 + int(i)
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


@SETTINGS
@given(st.lists(heights, min_size=1, max_size=40))
def test_height_inches(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "h string")
    got = [r.x for r in df.select(height_inches("h").alias("x")).collect()]
    assert got == [_py_height(v) for v in values]


@SETTINGS
@given(st.lists(st.dates(min_value=date(2018, 1, 1), max_value=date(2024, 12, 31)), min_size=1, max_size=30),
       st.integers(1, 2))
def test_schedule_date(spark, days, game):
    # Schedule date texts made up for the test, in the extract's "Weekday, Mon d (n)" form.
    texts = [(d.strftime("%A, %b ") + str(d.day) + (f" ({game})" if game > 1 else ""), d.year) for d in days]
    df = spark.createDataFrame(texts, "t string, season int")
    got = [r.d for r in df.select(schedule_date("t", "season").alias("d")).collect()]
    assert got == days


field = st.text(alphabet=st.sampled_from(list("abc XYZ019.,-éö")), max_size=8)


@SETTINGS
@given(st.lists(st.lists(field, min_size=1, max_size=14), min_size=1, max_size=20))
def test_csv_fields_split_outside_quotes(spark, lines):
    rendered = [",".join(f'"{v}"' if "," in v else v for v in fields) for fields in lines]
    df = spark.createDataFrame([(r,) for r in rendered], "line string")
    got = [list(r.f) for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == lines
