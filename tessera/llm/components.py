"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir
from tessera.storage import materialize


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    With ``both_ways`` larger neighbours are moved (large star), else smaller
    ones together with the node itself (small star).
    """
    near = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    least = near.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    moved = near.join(least, "high").select("high", "low", "least")
    if both_ways:
        out = moved.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        out = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low")))
    return out.filter("high > low").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that isn't itself the smallest of its component.

    ``links`` has ``a`` and ``b`` of one orderable type. Both stars keep
    components as they are and shorten paths; once a round changes nothing,
    every node is linked to its root alone. Each round is written to the
    shared work folder. Only a row count and a checksum reach the driver.
    """
    spark = links.sparkSession
    current = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        current = materialize(current, new_work_dir(spark, "links"))
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        current = _to_smallest(_to_smallest(current, both_ways=True), both_ways=False)
