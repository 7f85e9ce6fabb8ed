"""Events grouped into sessions split at idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.storage import materialize


def sessions(events: DataFrame, user: str, seconds: str, item: str, gap: int, work: str) -> DataFrame:
    """``(user, started, ended, events, items)``: runs of a user's events with no pause over ``gap`` seconds.

    Events of one ``gap``-wide stretch of time always share a session, so they
    are counted first, and only one row per user and stretch is put in order:
    even a user with a third of all events stays small. The counts are written
    to the new folder ``work``. ``items`` counts distinct ``item`` values.
    """
    stretch = F.floor(F.col(seconds) / gap)
    counts = materialize(
        events.groupBy(F.col(user).alias("user"), stretch.alias("stretch"), F.col(item).alias("item"))
        .agg(F.min(seconds).alias("first"), F.max(seconds).alias("last"), F.count(F.lit(1)).alias("n")), work)
    per_stretch = counts.groupBy("user", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user").orderBy("stretch")
    idle = F.col("first") - F.lag("last").over(order)
    opened = per_stretch.withColumn("opened", F.when(idle.isNull() | (idle > gap), F.col("first")))
    started = opened.select("user", "stretch", F.last("opened", ignorenulls=True).over(order).alias("started"))
    return (counts.join(started, ["user", "stretch"]).groupBy("user", "started", "item")
            .agg(F.max("last").alias("last"), F.sum("n").alias("n")).groupBy("user", "started")
            .agg(F.max("last").alias("ended"), F.sum("n").alias("events"), F.count(F.lit(1)).alias("items")))
