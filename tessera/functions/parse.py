"""Strict number and date parsing as column expressions.

Spark's own casts trim white space and, outside ANSI mode, turn bad values
into NULL silently; the raw feeds need stricter rules (`` 15`` and ``12.5`` are
not integers), so every numeric field is matched against a pattern first and
only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
UNSIGNED_PATTERN = r"^[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
QUOTED_FIELD = r'"[^"]*"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str, default: int | None = None) -> Column:
    """An optionally signed decimal integer within int range, else ``default``."""
    c = _col(text)
    parsed = F.when(c.rlike(INT_PATTERN), c.try_cast("int"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def clean_int_columns(df, cols: list[str], default: int | None = -1):
    """Cast text columns to int; blank, ``NA`` and malformed values take ``default``."""
    return df.withColumns({c: strict_int(F.col(c), default) for c in cols})


def plain_int(text: Column | str) -> Column:
    """Unsigned decimal digits within int range, else NULL."""
    c = _col(text)
    return F.when(c.rlike(UNSIGNED_PATTERN), c.try_cast("int"))


def strict_double(text: Column | str) -> Column:
    """A decimal number (optional sign, fraction and exponent), else NULL."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_float(text: Column | str) -> Column:
    """A decimal number as float, else NULL."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("float"))


def csv_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    stripped = F.regexp_replace(_col(line), QUOTED_FIELD, "")
    return F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit(""))) + 1


# A month-first date: three digit runs split by non-digits, anything after a further non-digit ignored.
DATE_SHAPE = r"^[0-9]+[^0-9]+[0-9]+[^0-9]+[0-9]+(?:[^0-9].*)?\z"
# A clock time: hour and minute, then optionally a separator and the second.
TIME_SHAPE = r"^[0-9]+[^0-9]+[0-9]+(?:[^0-9]+[0-9]+(?:[^0-9].*)?)?\z"


def _digit_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0)


def month_first_date(text: Column | str) -> Column:
    """``struct<year, month, day>`` from a date whose parts are separated by any non-digits.

    Parts are positional (month, day, year) and not validated, so an ISO date
    gives month 2013. NULL when there are fewer than three parts or a part is
    not an integer. The shape is checked by one pattern; the parts are then
    the first three digit runs.
    """
    c = _col(text)
    runs = _digit_runs(c)
    month, day, year = (F.get(runs, i).try_cast("int") for i in range(3))
    ok = c.rlike(DATE_SHAPE) & month.isNotNull() & day.isNotNull() & year.isNotNull()
    return F.when(ok, F.struct(year.alias("year"), month.alias("month"), day.alias("day")))


def clock_time(text: Column | str) -> Column:
    """``struct<hour, minute, second>`` from ``h:mm`` or ``h:mm:ss``; second defaults to 0."""
    c = _col(text)
    runs = _digit_runs(c)
    hour, minute = F.get(runs, 0).try_cast("int"), F.get(runs, 1).try_cast("int")
    second = F.when(F.size(runs) >= 3, F.get(runs, 2).try_cast("int")).otherwise(F.lit(0))
    ok = c.rlike(TIME_SHAPE) & hour.isNotNull() & minute.isNotNull() & second.isNotNull()
    return F.when(ok, F.struct(hour.alias("hour"), minute.alias("minute"), second.alias("second")))


def month_first_datetime(text: Column | str) -> Column:
    """``struct<ymd, hms>`` from exactly two white-space-separated parts, else NULL."""
    parts = F.split(_col(text), r"\s+", -1)
    ymd, hms = month_first_date(F.get(parts, 0)), clock_time(F.get(parts, 1))
    ok = (F.size(parts) == 2) & ymd.isNotNull() & hms.isNotNull()
    return F.when(ok, F.struct(ymd.alias("ymd"), hms.alias("hms")))
