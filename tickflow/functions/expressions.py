"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python code runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern a quote line must contain a match of to be read at all (Java regex
# dialect, as used by ``rlike``): a yyyy-MM-ddT date prefix, six plain
# decimal measures and something after them.
QUOTE_LINE_PATTERN = r"^\d{4}-\d{2}-\d{2}T.*,(\d+(\.\d+)?,){6}.+$"
# The form that is evaluated: the same language with a lazy prefix. A line
# matches one exactly when it matches the other, but the lazy form finds the
# measures scanning from the left instead of backtracking from the end of
# each line (about four times faster on the feed's long lines).
QUOTE_LINE_PATTERN_EVAL = QUOTE_LINE_PATTERN.replace("T.*,", "T.*?,", 1)

# Fields 1-6 of a line are all plain decimals (field 0 is the date).
PLAIN_MEASURES_PATTERN = r"^[^,]*,(?:[0-9]+(?:\.[0-9]+)?,){5}[0-9]+(?:\.[0-9]+)?(?:,|$)"

# Origin of the event-time clock. Days are counted from it; quotes dated
# before it are rejected and no window starts before it.
ORIGIN_DATE = dt.date(1960, 1, 1)
# Days between the origin and 1970-01-01, the shift that keeps event-time
# timestamps non-negative for Spark's watermark.
ORIGIN_SHIFT_DAYS = 3653

# Name given to a symbol whose listed name is null or empty.
NAME_FALLBACK = "Not Found"

# Exact type used to sum prices and volumes, so that sums don't depend on row
# order. Values from LARGE_VALUE on would not fit it and are summed as doubles.
EXACT_SUM_TYPE = "decimal(38,12)"
LARGE_VALUE = 1e15


def exact_part(value: Column) -> Column:
    """A value in the exact type, or null if it is too large for it."""
    return F.when(value < F.lit(LARGE_VALUE), value).cast(EXACT_SUM_TYPE)


def large_part(value: Column) -> Column:
    """A value that is too large for the exact type, else null."""
    return F.when(value >= F.lit(LARGE_VALUE), value)


def total(exact: Column, large: Column) -> Column:
    """The sum of both parts as a double; null if there are no values."""
    both = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))
    return F.when(exact.isNotNull() | large.isNotNull(), both)


def trade_date(line: Column) -> Column:
    """Calendar date in characters 1-10, null if not a real date.

    Meant for lines that passed :data:`QUOTE_LINE_PATTERN`, whose first ten
    characters are ``dddd-dd-dd``; a plain cast then reads them as
    yyyy-MM-dd and gives null for impossible dates such as 2021-02-30.
    """
    return F.substring(line, 1, 10).try_cast("date")


def event_day(date: Column) -> Column:
    """Whole days from the 1960-01-01 origin; independent of the session zone."""
    return (F.unix_date(date).cast("bigint") + F.lit(ORIGIN_SHIFT_DAYS)).cast("bigint")


def swing_ratio(low: Column, high: Column) -> Column:
    """(high - low) / high; null when high is 0, so it never passes a threshold."""
    return F.try_divide(high - low, high)


def name_or_default(name: Column) -> Column:
    """A null or empty name becomes the fallback; blanks-only names are kept."""
    return F.when(name.isNull() | (name == F.lit("")), F.lit(NAME_FALLBACK)).otherwise(name)


def year_text(date: Column) -> Column:
    """Four-digit year of a date as text."""
    return F.lpad(F.year(date).cast("string"), 4, "0")


def month_text(date: Column) -> Column:
    """Two-digit zero-padded month of a date as text ('01'-'12')."""
    return F.lpad(F.month(date).cast("string"), 2, "0")


def document_key(*parts: Column) -> Column:
    """Document key: the parts joined with ';' (never split again)."""
    return F.concat_ws(";", *parts)
