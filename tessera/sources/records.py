"""Parse each line once, even when later steps filter on the parsed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``columns`` evaluated once per row.

    Spark pushes a filter on computed columns below the projection that
    computes them and substitutes the expressions into the predicate, so a
    reject test on parsed fields would parse every line a second time. Here
    the parsed record is emitted by a generator (a one-element array,
    exploded): the rows are the same, but predicates on the generated fields
    stay above the generator, and the parse runs once, in an ordinary
    projection inside whole-stage code generation. The ``keep`` columns pass
    beside the generator, so columns no later step reads are still pruned
    from the scan. The generator is the outer form: for the inner form Spark
    infers a non-empty-array filter and pushes it below the projection,
    which would bring the second parse back; a one-element array gives the
    same single row either way.
    """
    staged = df.select(*[F.col(c) for c in keep], F.array(F.struct(*columns)).alias("__rec"))
    return staged.select(*keep, F.explode_outer("__rec").alias("__rec")).select(*keep, "__rec.*")
