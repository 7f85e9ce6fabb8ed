"""Text renderings of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, matching a dayOfWeek of 1 to 7.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def padded_int(value: Column, width: int) -> Column:
    """Decimal text with at least ``width`` digits, a minus sign before them when negative."""
    digits = F.abs(value.cast("long")).cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("")), padded)


def weekday_name(day_of_week: Column) -> Column:
    """English weekday name for 1 (Monday) to 7 (Sunday); empty for anything else."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.when(day_of_week.between(1, 7), F.element_at(names, day_of_week)).otherwise(F.lit(""))


def five_decimals(value: Column) -> Column:
    """Exactly five decimals, rounding the shortest decimal form half away from zero."""
    return F.format_string("%.5f", value)


def pair_line(key: Column, value: Column) -> Column:
    """The ``(key,value)`` line format of the text outputs."""
    return F.format_string("(%s,%s)", key.cast("string"), value.cast("string"))


def fixed_width_line(columns: list[Column], widths: list[int]) -> Column:
    """Columns as one line of fixed-width fields: positive widths right-align, negative widths left-align."""
    template = " ".join(f"%{w}s" for w in widths)
    return F.format_string(template, *[c.cast("string") for c in columns])
