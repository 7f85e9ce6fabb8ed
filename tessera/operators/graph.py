"""Importance of the nodes of a weighted, directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(node, score)`` from ``edges`` of ``(src, dst, n)``, one row per pair; scores sum to 1.

    Nodes without departures give their score to all nodes alike. Every step
    is checkpointed and sends two sums to the driver. As errors shrink by at
    least ``damping`` a step, the last change bounds what is still missing; it
    stops once every score is within ``tolerance`` of the solution.
    """
    leaving = edges.groupBy("src").agg(F.sum("n").alias("total"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().checkpoint()
    count = max(nodes.count(), 1)
    # A weightless edge from each node to itself brings its own score along, and keeps nodes without arrivals.
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"), F.lit(1).alias("own"))
    share = (edges.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"), F.lit(0).alias("own"))
             .unionByName(own).checkpoint())
    scores, change = nodes.withColumn("score", F.lit(1.0 / count)), 1.0
    least = (1 - damping) / count  # no score is below this
    while change * damping / (1 - damping) > tolerance * least:
        step = (share.join(scores.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("share") * F.col("score")).alias("flow"),
                     F.sum(F.col("own") * F.col("score")).alias("old")).checkpoint())
        passed_on = step.agg(F.sum("flow")).first()[0] or 0.0
        step = step.withColumn("score", damping * F.col("flow") + F.lit((1 - damping * passed_on) / count))
        change = step.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = step.select("node", "score")
    return scores
