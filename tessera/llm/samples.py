"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each class (all rows of smaller ones), the same on every run.

    Rows are picked by a hash of ``key``, so the sample needs no order. Classes
    are assumed to be few; their counts go to the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000))
    picked = F.lit(False)
    for value, n in counts.items():
        picked = picked | (F.col(label).eqNullSafe(F.lit(value)) & (place < F.lit(int(1_000_000 * most / n) + 1)))
    return rows.filter(picked)


def remainder(key: str, divisor: int):
    """CRC-32 of a column as text modulo ``divisor``, for splits that stay the same everywhere."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % divisor
