"""Text cleaning of a batch: every top-level string column, in one projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake.functions import text


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _apply(df: DataFrame, fn: Callable[[Column], Column], cols: Sequence[str] | None) -> DataFrame:
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(
        *[fn(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def flatten_lines(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Join the lines of every string cell with one space (one trailing break dropped)."""
    return _apply(df, text.flatten_lines, cols)


def scrub_sentinels(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL for string cells that are exactly 'None', 'NaT', 'nan' or ''."""
    return _apply(df, text.scrub_sentinels, cols)


def clean_text(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The load's cleaning: flatten lines, then blank sentinels.  Idempotent.

    Two projections: the sentinel test reads the flattened value twice, and keeping it in
    its own projection lets the optimizer compute it once per cell.
    """
    return scrub_sentinels(flatten_lines(df, cols), cols)
