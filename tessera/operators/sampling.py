"""Exact-size sampling with replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import with_row_number


def sample_with_replacement(spark: SparkSession, df: DataFrame, order: list, n: int = 1000,
                            seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows, each draw an independent uniform pick of a row of ``df``.

    Rows are numbered 0..N-1 in ``order``; draw ``d`` picks row
    ``hash(seed, d) mod N``. The draws are an ``n``-row range joined to the
    numbered rows on that index, so nothing passes through the driver but N.
    """
    numbered = with_row_number(df, order, "__idx").withColumn("__idx", F.col("__idx") - 1)
    total = numbered.count()
    if total == 0:
        return numbered.limit(0).withColumn("draw", F.lit(0)).drop("__idx")
    draws = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("__idx"))
    return draws.join(numbered, "__idx").drop("__idx")
