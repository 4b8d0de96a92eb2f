"""Column expressions for the comma-separated landing files and the report text.

The landing files have no quoting: a comma always separates fields.  Numeric
fields are checked with a pattern first and converted with ``try_cast``, so a
malformed value marks its line as unusable instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the landing-file fields.
# Integer: optional minus and digits, leading zeros allowed.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Amount: an integer, optionally a point and one or two decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
# Coordinate: optional sign, digits, optional point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """Split on every comma, keeping empty trailing fields."""
    return F.split(as_col(line), ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line is shorter."""
    return F.get(fields, i)


def trim_field(c: Column) -> Column:
    """Trim spaces, tabs and carriage returns at both ends (not other white space)."""
    return F.regexp_replace(c, r"^[ \t\r]+|[ \t\r]+$", "")


def trim_space(c: Column) -> Column:
    """Trim all ASCII white space at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_integer(c: Column, type_name: str = "bigint") -> Column:
    """The trimmed field as an integer, or null when it is not one (or overflows)."""
    t = trim_field(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_amount(c: Column) -> Column:
    """The trimmed field as DECIMAL(18,2), or null when it is not an amount."""
    t = trim_field(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("decimal(18,2)"))


def parse_vector(line: str | Column) -> Column:
    """All comma-separated fields as finite doubles, or null if any field is not a number."""
    parts = F.transform(split_fields(line), trim_space)
    nums = F.transform(parts, lambda x: x.try_cast("double"))
    ok = F.forall(parts, lambda x: x.rlike(NUMBER_PATTERN)) & F.forall(
        nums, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return F.when(ok, nums)


def text_or_empty(c: str | Column) -> Column:
    """A value as report text: plain decimal, decimals keep their scale, null is empty."""
    return F.coalesce(as_col(c).cast("string"), F.lit(""))


def report_value(*cols: str | Column) -> Column:
    """The value part of a report line: ',  a  ,  b  ,  c' with two spaces around commas."""
    parts = [text_or_empty(c) for c in cols]
    return F.concat(F.lit(",  "), F.concat_ws("  ,  ", *parts))


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_end(day: str | Column) -> Column:
    """The first instant after a UTC calendar date, as a timestamp."""
    return F.timestamp_micros((F.unix_date(as_col(day)).cast("bigint") + 1) * F.lit(MICROS_PER_DAY))
