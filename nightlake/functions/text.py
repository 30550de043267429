"""Text cleaning expressions, all JVM-side (regexp and CASE), no Python per cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One line break: CRLF, or any single separator that Python's str.splitlines knows.
LINE_BREAK = r"(?:\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029])"

# The single-character line breaks of LINE_BREAK, for a regex-free presence test.
BREAK_CHARS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029"

# Whole-cell text sentinels a missing value was rendered as; they load as NULL.
SENTINELS = ("None", "NaT", "nan", "")

# Lower-cased, trimmed spellings that look like a sentinel but are not blanked.
LOOKALIKES = ("none", "nan", "nat")

# Characters trimmed from both ends before comparing with the look-alike spellings.
EDGE_SPACE_CHARS = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u2028\u2029"


def has_line_break(c: Column) -> Column:
    """True when the cell holds a line break; a character map, no regular expression."""
    return F.length(F.translate(c, BREAK_CHARS, "")) < F.length(c)


def join_lines(c: Column) -> Column:
    """The cell without one trailing line break and with a space for every other."""
    return F.regexp_replace(F.regexp_replace(c, LINE_BREAK + r"\z", ""), LINE_BREAK, " ")


def flatten_lines(c: Column) -> Column:
    """Join the lines of a cell with one space, as joining str.splitlines() would.

    One trailing break is dropped first; every other break becomes a single space.  Cells
    without a break (most of them) skip the regular expressions.
    """
    return F.when(has_line_break(c), join_lines(c)).otherwise(c)


def scrub_sentinels(c: Column) -> Column:
    """NULL for cells that are exactly a sentinel (case-sensitive, untrimmed)."""
    return F.when(c.isin(*SENTINELS), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column) -> Column:
    """The load's cleaning: flatten lines, then blank sentinels."""
    return scrub_sentinels(flatten_lines(c))


def is_lookalike(c: Column) -> Column:
    """Text that trims and lower-cases to a sentinel word (e.g. ' None', 'NaN')."""
    return F.lower(F.btrim(c, F.lit(EDGE_SPACE_CHARS))).isin(*LOOKALIKES)
