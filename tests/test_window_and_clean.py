"""Run-day arithmetic, window bounds and text cleaning on hand-made rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightlake.operators import clean, incremental

UTC = dt.timezone.utc


def test_run_day_uses_source_offset():
    assert incremental.run_day(dt.datetime(2026, 2, 14, 16, 59, tzinfo=UTC)) == dt.date(2026, 2, 14)
    assert incremental.run_day(dt.datetime(2026, 2, 14, 17, 0, tzinfo=UTC)) == dt.date(2026, 2, 15)
    assert incremental.run_day(dt.datetime(2026, 3, 1, 20, 30, tzinfo=UTC)) == dt.date(2026, 3, 2)


def test_window_bounds_are_half_open(spark):
    stamps = [
        (1, dt.datetime(2026, 2, 13, 23, 59, 59, 999999)),
        (2, dt.datetime(2026, 2, 14, 0, 0)),
        (3, dt.datetime(2026, 2, 15, 23, 59, 59, 999999)),
        (4, dt.datetime(2026, 2, 16, 0, 0)),
        (5, None),
    ]
    df = spark.createDataFrame(stamps, "id int, changed timestamp_ntz")
    kept = incremental.incremental_window(df, "changed", dt.datetime(2026, 2, 15, 3, 5, tzinfo=UTC))
    assert sorted(r.id for r in kept.collect()) == [2, 3]


def test_window_filter_reaches_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/logins.parquet")
    kept = incremental.incremental_window(df, "update_date", dt.datetime(2026, 2, 15, 3, 5, tzinfo=UTC))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(update_date), GreaterThanOrEqual(update_date" in plan


def test_exclusion_drops_null_ids_like_sql(spark):
    df = spark.createDataFrame([(1,), (7934,), (None,)], "id bigint")
    assert [r.id for r in incremental.exclude_keys(df, "id", [7934]).collect()] == [1]


def test_stamp_is_first_and_fixed(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    loaded_at = dt.datetime(2026, 2, 16, 3, 5, tzinfo=UTC)
    out = incremental.stamp_load_time(df, loaded_at)
    assert out.columns == ["row_loaded_ts", "id"]
    assert {r.row_loaded_ts for r in out.collect()} == {dt.datetime(2026, 2, 16, 3, 5)}


CLEANING = [
    ("None", None), ("NaT", None), ("nan", None), ("None\n", None), ("", None), ("\n", None), (None, None),
    ("none", "none"), ("NaN", "NaN"), (" None", " None"), ("None left", "None left"),
    ("a\nb", "a b"), ("a\r\nb", "a b"), ("a\x1cb", "a b"), ("a b", "a b"), ("a b", "a b"),
    ("a\n\nb", "a  b"), ("a\n", "a"), ("\na", " a"), ("a\n\n", "a "), ("a\r", "a"), ("a\x85b\x0b", "a b"),
]


def test_cleaning_table(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CLEANING)], "i int, v string")
    got = {r.i: r.v for r in clean.clean_text(df).collect()}
    assert [got[i] for i in range(len(CLEANING))] == [want for _, want in CLEANING]


BREAKS = ["\n", "\r", "\r\n", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", " ", " "]
pieces = st.lists(st.sampled_from(BREAKS + ["a", "b", " ", "None", "é", "😀", "\t"]), max_size=8).map("".join)


@settings(max_examples=1, deadline=None)
@given(st.lists(pieces, min_size=200, max_size=200))
def test_flatten_equals_joining_python_lines(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    flat = {r.i: r.v for r in clean.flatten_lines(df).collect()}
    assert [flat[i] for i in range(len(texts))] == [" ".join(t.splitlines()) for t in texts]
    twice = clean.clean_text(clean.clean_text(df))
    once = clean.clean_text(df)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert twice.where(F.col("v").rlike("[\\n\\r\\x0B\\f\\x1C-\\x1E\\x85\\u2028\\u2029]")).count() == 0
