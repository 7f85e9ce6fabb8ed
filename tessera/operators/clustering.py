"""Coordinate scaling, k-means and its cost, and centroid rendering.

Scaling is ``(x - mean) / (max - min)``, which neither ``MinMaxScaler`` nor
``StandardScaler`` computes, so it is written as one aggregate and a cross
join with that one-row result. Centres are few (k), so they travel as literal
arrays inside the expressions that assign points to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.format import five_decimals


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, avg, min, max, span)`` per numeric column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__avg"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__avg").cast("double").alias("avg"),
                     F.col(f"{c}__min").cast("double").alias("min"), F.col(f"{c}__max").cast("double").alias("max"),
                     (F.col(f"{c}__max") - F.col(f"{c}__min")).cast("double").alias("span"))
            for c in cols]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def stats_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with ``<col>_mean`` and ``<col>_span`` per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), (F.max(c) - F.min(c)).alias(f"{c}_span")]
    return df.agg(*aggs)


def scale_features(df: DataFrame, cols: list[str], out: list[str]) -> DataFrame:
    """Add scaled columns ``(x - mean) / span``, 0 where the span is 0."""
    stats = stats_row(df, cols)
    scaled = df.crossJoin(F.broadcast(stats))
    for c, o in zip(cols, out):
        value = F.when(F.col(f"{c}_span") == 0, F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_span"))
        scaled = scaled.withColumn(o, value.cast("double"))
    return scaled.drop(*[f"{c}_{s}" for c in cols for s in ("mean", "span")])


def _centre_array(centres: list[tuple[float, float]]):
    # One SQL text: a stream builds this anew in every micro-batch, and single literals took longer than the points.
    rows = [f"struct({i} AS id, double('{float(x)!r}') AS cx, double('{float(y)!r}') AS cy)" for i, (x, y) in enumerate(centres)]
    return F.expr(f"array({', '.join(rows)})")


def nearest_centre(x, y, centres: list[tuple[float, float]]):
    """``struct<d2, id>`` of the nearest centre; equal distances go to the lowest id."""
    cands = F.transform(_centre_array(centres), lambda c: F.struct(
        ((x - c["cx"]) * (x - c["cx"]) + (y - c["cy"]) * (y - c["cy"])).alias("d2"), c["id"].alias("id")))
    return F.array_min(cands)


def kmeans_cost(points: DataFrame, x: str, y: str, centres: list[tuple[float, float]]) -> DataFrame:
    """``(cost)``: sum of squared distances to the nearest centre."""
    near = nearest_centre(F.col(x), F.col(y), centres)
    return points.agg(F.coalesce(F.sum(near["d2"]), F.lit(0.0)).cast("double").alias("cost"))


def kmeans_fit(points: DataFrame, x: str, y: str, k: int = 10, max_iter: int = 100, seed: int = 1,
               init: str = "k-means||", tol: float = 1e-9) -> list[tuple[float, float]]:
    """Fit ``k`` centres with ``pyspark.ml`` and return them sorted by (x, y).

    Only the k centres come back to the driver. A tight tolerance lets the
    iterations run until each centre sits at the mean of its points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = VectorAssembler(inputCols=[x, y], outputCol="__features").transform(points.select(x, y))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init, tol=tol, featuresCol="__features").fit(features)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    return sorted(centres)


def unscale_centroids(spark, centres: list[tuple[float, float]], stats: DataFrame, cols: list[str]) -> DataFrame:
    """``(cluster, latitude, longitude, text)``: ``span * c + mean`` for each given scaled centre."""
    a, b = cols
    rows = spark.createDataFrame([(i, float(cx), float(cy)) for i, (cx, cy) in enumerate(centres)],
                                 "cluster int, cx double, cy double")
    out = rows.crossJoin(F.broadcast(stats)).select(
        "cluster",
        (F.col(f"{a}_span") * F.col("cx") + F.col(f"{a}_mean")).cast("double").alias("latitude"),
        (F.col(f"{b}_span") * F.col("cy") + F.col(f"{b}_mean")).cast("double").alias("longitude"))
    return out.withColumn("text", F.concat(five_decimals(F.col("latitude")), F.lit(","),
                                           five_decimals(F.col("longitude"))))


def cluster_plot_table(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(kind, latitude, longitude)``: every point and every centre in one long table."""
    p = points.select(F.lit("point").alias("kind"), F.col("latitude").cast("double"),
                      F.col("longitude").cast("double"))
    c = centroids.select(F.lit("center").alias("kind"), "latitude", "longitude")
    return p.unionByName(c)


def coordinates_text(stations: DataFrame) -> DataFrame:
    """``coords``: latitude and longitude with five decimals, comma-joined."""
    return stations.select(F.concat(five_decimals(F.col("latitude")), F.lit(","),
                                    five_decimals(F.col("longitude"))).alias("coords"))
