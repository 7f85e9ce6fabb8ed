"""Global positions in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across many partitions instead; each row gets
its partition id and a per-partition increasing id, the sorted table is
checkpointed (so the range boundaries cannot change between the passes), and
the rows before each partition are counted in a table with one row per
partition. That table is bounded by the partition count, so broadcasting it
is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _MONO = "__part", "__mono"


def _sorted_checkpoint(df: DataFrame, order: list, *columns: Column) -> DataFrame:
    """``df`` in ``order``; ``columns``, if given, are computed after the sort and kept in place of its own."""
    ordered = (df.orderBy(*order).select(*columns or ["*"])
               .withColumn(_PART, F.spark_partition_id())
               .withColumn(_MONO, F.monotonically_increasing_id()))
    return ordered.checkpoint(eager=True)


def _partition_offsets(ordered: DataFrame, weight: Column) -> DataFrame:
    per_part = ordered.groupBy(_PART).agg(F.sum(weight).alias("__w"), F.min(_MONO).alias("__first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(_PART, "__first", F.coalesce(F.sum("__w").over(before), F.lit(0)).alias("__before"))


def with_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which should be total)."""
    ordered = _sorted_checkpoint(df, order)
    offsets = _partition_offsets(ordered, F.lit(1).cast("long"))
    return (ordered.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("__before") + F.col(_MONO) - F.col("__first") + 1).cast("long"))
            .drop(_PART, _MONO, "__first", "__before"))


def with_running_offset(df: DataFrame, order: list, weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    The in-partition prefix sum runs as a window partitioned by the sorted
    partition id, so each window group is one sorted partition.
    """
    ordered = _sorted_checkpoint(df, order)
    offsets = _partition_offsets(ordered, F.col(weight).cast("long"))
    local = Window.partitionBy(_PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, -1)
    return (ordered
            .withColumn("__local", F.coalesce(F.sum(F.col(weight).cast("long")).over(local), F.lit(0)))
            .join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("__before") + F.col("__local")).cast("long"))
            .drop(_PART, _MONO, "__first", "__before", "__local"))


def with_previous(df: DataFrame, order: list, columns: list[str], name: str) -> DataFrame:
    """Add ``name``: a struct of ``columns`` of the row before in ``order`` (NULL for the first row).

    No key needs to fit one task: a sorted partition looks back within itself,
    and its first row takes the last row of the partition before, from a table
    with one row per partition.
    """
    ordered = _sorted_checkpoint(df, order).withColumn("__row", F.struct(*columns))
    last = ordered.groupBy(_PART).agg(F.max_by("__row", _MONO).alias("__last"))
    before = last.select(_PART, F.lag("__last").over(Window.orderBy(_PART)).alias("__before"))
    local = F.lag("__row").over(Window.partitionBy(_PART).orderBy(_MONO))
    return (ordered.withColumn("__local", local).join(F.broadcast(before), _PART)
            .withColumn(name, F.coalesce("__local", "__before"))
            .drop(_PART, _MONO, "__row", "__local", "__before"))


def with_latest(df: DataFrame, order: list, value: Column, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that isn't NULL up to and with each row in ``order``.

    As in :func:`with_previous`, a sorted partition takes what it lacks at its
    start from a table with one row per partition.
    """
    ordered = _sorted_checkpoint(df, order).withColumn("__value", value)
    last = ordered.groupBy(_PART).agg(F.max_by("__value", F.when(F.col("__value").isNotNull(), F.col(_MONO))).alias("__last"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(_PART, F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    up_to = Window.partitionBy(_PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
    return (ordered.withColumn("__local", F.last("__value", ignorenulls=True).over(up_to))
            .join(F.broadcast(before), _PART)
            .withColumn(name, F.coalesce("__local", "__before"))
            .drop(_PART, _MONO, "__value", "__local", "__before"))


def with_following_tokens(df: DataFrame, order: list, tokens: Column, n: int) -> DataFrame:
    """``(pos, run)``: each token along the rows in ``order``, numbered from 1, with the ``n`` tokens after it.

    Tokens with fewer than ``n`` after them, at the very end, are left out. Rows
    are shuffled once, for their order, and split into ``tokens`` after that. Runs
    within a row are cut from it in place. For those that go on in later rows,
    the first and last tokens of each row meet by the position where a run starts.
    """
    ordered = _sorted_checkpoint(df, order, F.coalesce(tokens, F.array().cast("array<string>")).alias("__tokens"))
    offsets = _partition_offsets(ordered, F.size("__tokens").cast("long")).select(_PART, "__before")
    row_in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the upper bits number the partition
    placed = (ordered.select(_PART, "__tokens", F.size("__tokens").alias("size"), F.posexplode("__tokens").alias("i", "token"))
              .withColumn("__local", row_in_part).join(F.broadcast(offsets), _PART)
              .withColumn("pos", F.col("__before") + F.col("__local") + 1))
    fits = lambda first: (first >= 0) & (first + n < F.col("size"))
    inside = placed.filter(fits(F.col("i"))).select("pos", F.slice("__tokens", F.col("i") + 1, n + 1).alias("run"))
    # A token is the k-th of the run that starts k tokens before it.
    shared = (placed.filter((F.col("i") < n) | ~fits(F.col("i")))
              .select("pos", "i", "size", "token", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("k"))
              .filter(~fits(F.col("i") - F.col("k"))))
    places = [f"t{k}" for k in range(n + 1)]
    across = (shared.groupBy((F.col("pos") - F.col("k")).alias("pos"))
              .agg(*[F.max(F.when(F.col("k") == k, F.col("token"))).alias(place) for k, place in enumerate(places)])
              .dropna().select("pos", F.array(*places).alias("run")))
    return inside.unionByName(across)


def top_k(df: DataFrame, k: int, order: list, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based int ``name``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows, so only k rows per partition move; the final
    numbering sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list, k: int, order: list, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a 1-based int ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
