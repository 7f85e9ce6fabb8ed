"""Array building and folding inside one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_fold(df: DataFrame, key: str, width: int = 6) -> DataFrame:
    """``(i, cells, total)``: for each row's ``i``, the index pairs (i, j) for j in 0..width-1, folded into one total.

    The cells are built with ``sequence``/``transform`` and ``100 i + j`` is
    summed over them with ``aggregate``, all within the row; with width 6 the
    total is ``600 i + 15``.
    """
    i = F.col(key).cast("long").alias("i")
    cells = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.struct(i, j.alias("j")))
    total = F.aggregate("cells", F.lit(0).cast("long"), lambda acc, c: acc + c["i"] * 100 + c["j"])
    return df.select(i, cells.alias("cells")).select("i", "cells", total.alias("total"))
