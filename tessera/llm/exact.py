"""Exact deduplication by Grace hash partitioning.

Equal texts have equal hashes, so records are dealt to buckets by hash and
each bucket is settled alone, in an open-addressing table (a Python ``dict``)
whose keys are the complete texts. There are as many buckets as the measured
size of the texts needs; a task takes several of them, one after the other, if
there are more buckets than tasks. A bucket whose texts outgrow the table
nonetheless is not settled: all its records are written out and dealt again by
another hash, until every bucket fits. Before the first deal every scan task folds the
copies it sees itself, so a text repeated in a third of the corpus arrives as
one record per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.tables import BATCH_BYTES, map_columns, text_bytes
from tessera.session import new_work_dir
from tessera.storage import materialize

#: Bytes of text that one bucket's table may hold.
TABLE_BYTES = 64_000_000
_RECORD = "content binary, keep_id bigint, keepers bigint, copies bigint, digest binary"
_FIELDS = ("content", "keep_id", "keepers", "copies", "digest")


class _Table:
    """Texts with their largest id, the rows that share that id, and all rows."""

    def __init__(self) -> None:
        self.rows: dict[bytes, tuple] = {}
        self.size = 0

    def add(self, content: bytes, keep_id: int | None, keepers: int = 1, copies: int = 1) -> None:
        if (row := self.rows.get(content)) is None:
            self.rows[content] = keep_id, keepers, copies
            self.size += len(content) + 200
            return
        best, shared, n = row
        if best == keep_id:
            keepers += shared
        elif keep_id is None or best is not None and best > keep_id:
            keep_id, keepers = best, shared
        self.rows[content] = keep_id, keepers, n + copies

    def empty(self, with_content: bool = True) -> Iterator[dict]:
        """Give up the rows in small batches."""
        rows, self.rows, self.size = self.rows, {}, 0
        part, held = [], 0
        for content, row in rows.items():
            part.append((content if with_content else None, *row, hashlib.sha256(content).digest()))
            held += len(content)
            if held > BATCH_BYTES or len(part) >= 10_000:
                yield dict(zip(_FIELDS, zip(*part)))
                part, held = [], 0
        if part:
            yield dict(zip(_FIELDS, zip(*part)))


def _fold(limit: int):
    """Copies within one scan task become one record (more when the table fills up)."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        table = _Table()
        for b in batches:
            for content, doc_id in zip(text_bytes(b["text"]), b["doc_id"].to_pylist()):
                table.add(content.lower(), doc_id)
                if table.size > limit:
                    yield from table.empty()
        yield from table.empty()
    return run


def _settle(limit: int):
    """Buckets in order: the distinct texts of each without content, or all its records with content if they don't fit."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        table, fits, current = _Table(), True, None
        for b in batches:
            for bucket, *row in zip(*(b[name].to_pylist() for name in ("bucket", *_FIELDS[:-1]))):
                if bucket != current:
                    yield from table.empty(with_content=not fits)
                    fits, current = True, bucket
                table.add(*row)
                if table.size > limit and len(table.rows) > 1:
                    fits = False
                    yield from table.empty()
        yield from table.empty(with_content=not fits)
    return run


def buckets_per_task(size: int, tasks: int, table_bytes: int = TABLE_BYTES) -> int:
    """How many buckets each task takes so that ``size`` bytes of records fill their tables to a half at most."""
    return max(1, -(-2 * size // (tasks * table_bytes)))


def duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``keep_id`` (largest ``doc_id``), ``keepers`` (rows with it) and ``copies``.

    Texts are compared whole after lower-casing ASCII letters; null counts as
    empty. ``keep_id`` is null only if every copy has a null ``doc_id``.
    """
    spark = docs.sparkSession
    records = map_columns(docs.select("text", "doc_id"), _RECORD, _fold(table_bytes))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 200)).first()[0] or 0
    settled, seed, tasks = None, 0, int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        share = buckets_per_task(size << 2 * seed, tasks, table_bytes)  # finer every time
        dealt = (records.repartition(tasks, F.xxhash64("digest", F.lit(seed)))
                 .withColumn("bucket", F.pmod(F.xxhash64("digest", F.lit(seed), F.lit(1)), F.lit(share))))
        if share > 1:
            dealt = dealt.sortWithinPartitions("bucket")
        out = materialize(map_columns(dealt, _RECORD, _settle(table_bytes)), new_work_dir(spark, "exact-level"))
        done = out.filter(F.col("content").isNull()).drop("content")
        settled = done if settled is None else settled.unionByName(done)
        records = out.filter(F.col("content").isNotNull())
        size = records.agg(F.sum(F.octet_length("content") + 200)).first()[0]
        if size is None:
            return settled
        seed += 1


def mark_duplicates(docs: DataFrame, columns: list[str] | None = None, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """All rows of ``docs`` with ``digest``, ``keep_id``, ``copies`` and ``kept``.

    ``columns`` are the input columns to return (default: all; one named like
    an added column is replaced). Exactly one row of each group is kept: the
    one with the largest ``doc_id``; null ids are smallest, and of repeated
    rows with the same id any one stays. An empty table gives an empty result.
    """
    added = ["digest", "keep_id", "keepers", "copies", "kept"]
    source = docs.drop(*(set(added) & set(docs.columns)))
    names = [c for c in columns or source.columns if c in source.columns]

    def digests(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            yield b | {"digest": [hashlib.sha256(t.lower()).digest() for t in text_bytes(b["text"])]}

    schema = StructType([source.schema[c] for c in names]).add("digest", "binary")
    groups = duplicate_groups(source, table_bytes)
    marked = (map_columns(source.select(*dict.fromkeys([*names, "text"])), schema, digests).join(groups, "digest")
              .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    if not groups.filter("keepers > 1").isEmpty():
        tied = F.col("kept") & (F.col("keepers") > 1)
        first = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id")) == 1
        marked = marked.filter(~tied).unionByName(marked.filter(tied).withColumn("kept", first))
    return marked.drop("keepers")
