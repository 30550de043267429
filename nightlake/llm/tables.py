"""Shared pieces of the training-data operators: word splitting and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlake.session import fresh_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def words(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed and return.

    A null, empty or blank text has no words.
    """
    blanks = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE[1:]:
        blanks = F.replace(blanks, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(blanks, " "), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often the expression names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows written as Parquet to the shared work folder and read back.

    Later steps then start from files that outlive any executor.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
