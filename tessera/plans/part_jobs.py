"""Jobs over the part table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import arrays
from tessera.storage import read_table

# What array_fold returns with six cells a row.
ARRAY_FOLD = """
SELECT p_partkey AS i, list_transform(range(6), lambda j: {'i': p_partkey, 'j': j::INTEGER}) AS cells,
       600 * p_partkey + 15 AS total FROM part"""


def array_fold(spark: SparkSession, base: str, width: int = 6) -> DataFrame:
    """An array of ``width`` index cells for each part, folded into one total."""
    return arrays.array_fold(read_table(spark, base, "part"), "p_partkey", width)
