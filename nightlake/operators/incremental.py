"""Which rows a nightly run takes: the two-day change window, exclusions and the load stamp.

A run's logical time T is a UTC instant.  Its run day D is the calendar date of T plus the
source's UTC offset (7 hours), and the run takes the rows whose change time, read as wall
clock, lies in [D-1 00:00, D+1 00:00).  Consecutive runs therefore share one day of rows.
The window is a bare range on the column, so it reaches the Parquet or JDBC scan as a
pushed filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_UTC_OFFSET_HOURS = 7
LOOKBACK_DAYS = 1


def as_utc(ts: dt.datetime) -> dt.datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def run_day(logical_time: dt.datetime, offset_hours: int = SOURCE_UTC_OFFSET_HOURS) -> dt.date:
    """The calendar day a run loads: the date of its logical time shifted to source time."""
    return (as_utc(logical_time) + dt.timedelta(hours=offset_hours)).date()


def window_bounds(day: dt.date, lookback_days: int = LOOKBACK_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """[day - lookback 00:00, day + 1 00:00) as naive wall-clock datetimes."""
    start = dt.datetime.combine(day - dt.timedelta(days=lookback_days), dt.time())
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return start, end


def wall_clock_literal(dtype: T.DataType, value: dt.datetime) -> Column:
    """A literal of the column's own type, so the comparison needs no cast of the column."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"TIMESTAMP_NTZ '{text}'")
    if isinstance(dtype, T.TimestampType):
        return F.expr(f"TIMESTAMP '{text}'")
    if isinstance(dtype, T.DateType):
        return F.expr(f"DATE '{value.date().isoformat()}'")
    raise TypeError(f"change column type {dtype.simpleString()} is not a date or timestamp")


def between_wall_clock(df: DataFrame, date_col: str, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """start <= date_col < end on the column's wall clock; NULL never matches."""
    dtype = df.schema[date_col].dataType
    c = F.col(date_col)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= wall_clock_literal(dtype, start))
    if end is not None:
        cond = cond & (c < wall_clock_literal(dtype, end))
    return cond


def incremental_window(
    df: DataFrame,
    date_col: str,
    logical_time: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
    offset_hours: int = SOURCE_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Rows changed on the run day or the lookback days before it."""
    start, end = window_bounds(run_day(logical_time, offset_hours), lookback_days)
    return df.where(between_wall_clock(df, date_col, start, end))


def since_filter(df: DataFrame, date_col: str, since: dt.datetime) -> DataFrame:
    """Rows changed at or after ``since`` (wall clock), with no upper bound."""
    return df.where(between_wall_clock(df, date_col, since, None))


def exclude_keys(df: DataFrame, key_col: str, values: Iterable | DataFrame) -> DataFrame:
    """Drop known-bad ids.  As with an SQL inequality, a NULL id is dropped too.

    A short list becomes a filter that the scan applies.  A long one comes as a table, whose first
    column holds the ids.
    """
    if isinstance(values, DataFrame):
        bad = values.select(F.col(values.columns[0]).cast(df.schema[key_col].dataType).alias(key_col)).distinct()
        return df.where(F.col(key_col).isNotNull()).join(bad, key_col, "left_anti").select(df.columns)
    values = [F.lit(v).cast(df.schema[key_col].dataType) for v in values]
    if not values:
        return df
    return df.where(~F.col(key_col).isin(values))


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Prepend ``row_loaded_ts``: one fixed load time for the whole batch, never the clock."""
    stamp = F.lit(as_utc(loaded_at)).cast("timestamp").alias("row_loaded_ts")
    return df.select(stamp, *[F.col(c) for c in df.columns])


def window_count(df: DataFrame, date_col: str, logical_time: dt.datetime, exclude=None) -> DataFrame:
    """One-row frame with the number of rows the run would load (0 means the run is skipped)."""
    rows = incremental_window(df, date_col, logical_time)
    if exclude:
        rows = exclude_keys(rows, exclude[0], exclude[1])
    return rows.agg(F.count(F.lit(1)).alias("row_count"))
