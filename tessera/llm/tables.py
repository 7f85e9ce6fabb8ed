"""Moving rows between Spark and Python functions as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts are handed on in groups of about this many bytes.
BATCH_BYTES = 8_000_000


def map_columns(df: DataFrame, schema: str | StructType, make: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Apply ``make`` to each partition: it gets and gives batches as dictionaries of columns."""
    out_type = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(out_type)
        columns = ({name: col for name, col in zip(b.schema.names, b.columns)} for b in batches if b.num_rows)
        for out in make(columns):
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in
                 zip((out[f.name] for f in wanted), wanted)], schema=wanted)

    return df.mapInArrow(run, out_type)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; empty for null."""
    return [b or b"" for b in texts.cast(pa.binary()).to_pylist()]


def by_bytes(texts: list, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``limit`` bytes or characters each; a longer text is a slice of its own."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > limit and i > begin:
            yield slice(begin, i)
            begin, held = i, len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


def map_rows(df: DataFrame, schema: str, make: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Apply ``make`` to the rows of each partition, in order; it gives rows of ``schema`` as tuples.

    Rows are handed on once they hold some megabytes, so a partition is never held whole.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        rows = (row for b in batches for row in zip(*(column.to_pylist() for column in b.values())))
        part, held = [], 0
        for row in make(rows):
            part.append(row)
            held += sum(len(x) for x in row if isinstance(x, bytes))
            if held > BATCH_BYTES or len(part) >= 10_000:
                yield dict(zip(names, zip(*part)))
                part, held = [], 0
        if part:
            yield dict(zip(names, zip(*part)))

    return map_columns(df, schema, run)
