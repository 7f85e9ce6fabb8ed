"""Mix document sources to target weights by entropy balancing.

Every source gets a token target. Among all ways to repeat or drop documents
that meet the targets, entropy balancing picks the one closest (in relative
entropy over documents) to taking each once. Its convex dual has one multiplier
per source, and the solution tilts the rates exponentially: a document is taken
``exp(multiplier * size)`` times, up to a cap. Rates are then rounded to whole
copies so that each source's tokens land on its target.

The documents per source and size are the only statistics the dual and the
rounding need, so Newton's steps are small distributed jobs over that table;
the documents are read once for it and once more to attach their copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import word_count
from tessera.operators.ordering import with_row_number
from tessera.session import new_work_dir
from tessera.storage import materialize

#: Documents of equal source and size are ranked within hashed parts, one for so many documents of the corpus.
PART_DOCUMENTS = 50_000
#: Newton's steps end when every source is this near its target; rounding mends the rest.
NEAR = 1e-4
NEWTON_STEPS = 40
#: Each pass at least halves what a source still lacks.
FILL_PASSES = 6


def _source_key():
    """A source name that also tells null from every real name."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle`` and again, over sources by code point, null last."""
    ranked = with_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    return ranked.withColumn("weight", ((F.col("place") - 1) % cycle + 1).cast("double")).drop("place")


def token_targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """Add ``target``: a weighted share of all tokens, at most ``max_copies`` times the source's own.

    What a capped source leaves is shared among the others by weight, again
    and again until no target is above its cap. Only the level (tokens per
    unit of weight) reaches the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_copies))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weight or 1.0), None
    while level != before:
        capped = F.col("weight") * F.lit(level) >= cap
        held, free = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        before, level = level, (total - (held or 0.0)) / free if free else level
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def _rate(max_copies: int) -> Column:
    """Copies per document at the multiplier ``m`` (per ``unit`` tokens)."""
    return F.least(F.round(F.exp(F.col("m") * F.col("size") / F.col("unit")), 9), F.lit(float(max_copies)))


def tilted_rates(sizes: DataFrame, sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """``sizes`` (``key, size, n``) with their source's ``source_size`` and ``target``, and ``rate``.

    Each job takes one of Newton's steps on the dual for all sources: the tokens
    taken are its gradient, and their growth is its curvature. Between ``low``
    and ``high``, the multipliers known to be too small and too large, a step
    that leads outside is halved into. Sums are decimal, so reruns agree to the
    last bit.
    """
    spark, rate = sizes.sparkSession, _rate(max_copies)
    exact = lambda value: F.sum(value.cast("decimal(38,9)")).cast("double")
    tokens = F.col("n") * F.col("size")
    unit = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(exact(tokens * F.col("size")), exact(tokens)), F.lit(1.0)))
    full = F.col("target") >= max_copies * F.col("source_size") * (1 - 1e-12)
    top = F.log(F.lit(float(max_copies))) * F.col("unit")  # every document with a token reaches the cap
    state = (sizes.groupBy("key").agg(unit.alias("unit")).join(sources, "key")
             .withColumns({"low": -50 * F.col("unit"), "high": top, "m": F.when(full & (F.col("source_size") > 0), top).otherwise(0.0)}))
    for _ in range(NEWTON_STEPS):
        free = F.when(rate < max_copies, tokens * rate * F.col("size") / F.col("unit"))
        sums = (sizes.join(state.select("key", "unit", "m"), "key").groupBy("key")
                .agg(exact(tokens * rate).alias("taken"), F.coalesce(exact(free), F.lit(0.0)).alias("slope")))
        gap = F.col("taken") - F.col("target")
        step = F.col("m") - F.try_divide(gap, F.col("slope"))
        state = materialize(
            state.drop("gap").join(sums, "key").withColumns({
                "gap": F.try_divide(F.abs(gap), F.col("target")), "low": F.when(gap < 0, F.col("m")).otherwise(F.col("low")),
                "high": F.when(gap > 0, F.col("m")).otherwise(F.col("high"))})
            .withColumn("m", F.when(F.coalesce(F.col("gap"), F.lit(0.0)) <= NEAR, F.col("m"))
                        .when((step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2)).drop("taken", "slope"),
            new_work_dir(spark, "mix-multipliers"))
        if state.filter(F.col("gap") > NEAR).isEmpty():
            break
    return (sizes.join(state.select("key", "source_size", "target", "unit", "m"), "key")
            .withColumn("rate", rate).drop("unit", "m"))


def _extra_copies(sizes: DataFrame) -> DataFrame:
    """How many documents of each source and size get one copy more than the whole part of their rate.

    In falling order of size, one is given whenever the fractions so far add up to another whole.
    What a source then lacks or has too much is mended with the largest
    documents that fit, in passes. The rows are sizes, not documents.
    """
    order = Window.partitionBy("key").orderBy(F.col("size").desc())
    upto, whole = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    shares = (F.col("n") * F.col("fraction")).cast("decimal(38,9)")
    out = (sizes.withColumns({"base": F.floor("rate").cast("long"), "fraction": F.col("rate") - F.floor("rate"),
                              }).withColumn("upto", F.sum(shares).over(upto))
           .withColumn("extra", (F.floor(F.col("upto") + F.lit(0.5)) - F.floor(F.col("upto") - shares + F.lit(0.5))).cast("long")))
    for _ in range(FILL_PASSES):
        taken = (F.col("base") * F.col("n") + F.col("extra")) * F.col("size")
        out = out.withColumn("lack", F.col("target") - F.sum(taken).over(whole))
        fits = (F.col("fraction") > 0) & (F.col("size") > 0) & (F.col("size") <= F.abs("lack"))
        out = out.withColumn("room", F.when(fits, F.when(F.col("lack") > 0, F.col("n") - F.col("extra"))
                                            .otherwise(F.col("extra"))).otherwise(F.lit(0)))
        left = F.abs("lack") - (F.sum(F.col("room") * F.col("size")).over(upto) - F.col("room") * F.col("size"))
        moved = F.when(F.col("room") > 0, F.greatest(F.lit(0), F.least(F.col("room"), F.floor(left / F.col("size")))))
        out = out.withColumn("extra", F.col("extra") + F.signum("lack").cast("long") * F.coalesce(moved, F.lit(0)))
    return out.select("key", "size", "source_size", "target", "rate", "base", "extra")


def mix(docs: DataFrame, weigh=cyclic_weights, max_copies: int = 3) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns pass
    through (a clash with an added name is resolved in favour of the added
    one). ``weigh`` adds ``weight`` to a table of sources. A null source is a
    source of its own, a null text has no tokens, repeated rows count as
    separate documents, and an empty table gives an empty result. ``copies``
    is at most ``max_copies`` and equal on every run over the same rows.
    """
    spark = docs.sparkSession
    parts = 1 + docs.count() // PART_DOCUMENTS
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    added = ["size", "source_size", "target", "rate", "copies", "key", "part", "base", "extra", "turn", "before", "n"]
    sized = docs.drop(*added).withColumns({"key": _source_key(), "size": word_count(F.col("text")), "part": part})
    cells = materialize(sized.groupBy("key", "source", "size", "part").agg(F.count("*").alias("n")),
                        new_work_dir(spark, "mix-sizes"))
    sources = cells.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weighed = materialize(weigh(sources), new_work_dir(spark, "mix-sources"))
    targets = materialize(token_targets(weighed, max_copies).drop("source", "weight"), new_work_dir(spark, "mix-targets"))
    sizes = materialize(cells.groupBy("key", "size").agg(F.sum("n").alias("n")), new_work_dir(spark, "mix-histogram"))
    by_part = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    plan = (cells.drop("source").join(_extra_copies(tilted_rates(sizes, targets, max_copies)), ["key", "size"])
            .withColumn("before", F.sum("n").over(by_part) - F.col("n"))
            .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("n"), F.col("extra") - F.col("before"))))
            .drop("before", "n"))
    plan = materialize(plan, new_work_dir(spark, "mix-plan"))
    turn = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (sized.join(plan, ["key", "size", "part"]).withColumn("turn", turn)
            .withColumn("copies", (F.col("base") + (F.col("turn") <= F.col("extra")).cast("long")).cast("int"))
            .drop("key", "part", "turn", "base", "extra"))
