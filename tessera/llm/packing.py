"""Pack tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then packed whole.
Since lengths are whole numbers up to the sequence length, the packing is
worked out on their histogram (see :mod:`tessera.llm.bins`), which has the
same size for any corpus. Each piece finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bins import pack
from tessera.llm.tables import map_columns
from tessera.session import new_work_dir
from tessera.storage import materialize

SEQUENCE = 1024
END_ID = 2
#: Pieces of one length are ranked within hashed parts, one for so many pieces that are shorter than a sequence.
PART_PIECES = 5_000
_LONG_GAP = re.compile(r"\s{50000}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary of ``folder``; special tokens in a text are ordinary text."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def encoder(folder: str) -> Callable[[str], list[int]]:
    """Text to token ids.

    ``tiktoken`` is several times faster but fails on hundreds of thousands of
    spaces in a row; ``tokenizers`` takes such texts, with the same vocabulary.
    """
    fast = tokenizer(folder).encode_ordinary
    steady = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    steady.encode_special_tokens = True
    return lambda text: steady.encode(text, add_special_tokens=False).ids if _LONG_GAP.search(text) else fast(text)


def cut(n: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``n`` tokens; only the first may be shorter than ``size``."""
    first = n % size or size
    return [(0, first), *((i, size) for i in range(first, n, size))]


def tokenized_pieces(docs: DataFrame, folder: str, size: int = SEQUENCE) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and the ids' CRC-32 of every piece, with the end token."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        encode = encoder(folder)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids = np.array([*encode(text or ""), END_ID], "<u4")
                rows += [(doc_id, k, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for k, (start, n) in enumerate(cut(len(ids), size))]
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

    return map_columns(docs.select("doc_id", "text"),
                       "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint", run)


def place_table(histogram: np.ndarray, size: int) -> np.ndarray:
    """Rows of length, first rank, first sequence, items per sequence and offset, sorted by length and rank."""
    rows, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for run in pack(histogram, size):
        offset = 0
        for length, each in run.items:
            rows.append((length, int(used[length]), sequence, each, offset))
            used[length] += run.bins * each
            offset += length * each
        sequence += run.bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, folder: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``folder`` holds the tokenizer files (default: the environment variable
    ``TOKENIZER_DIR``). A null or empty text is one piece with the end token
    alone; repeated rows are packed separately; an empty table gives an empty
    result. Sequences have no gaps. A piece as long as a sequence fills one alone
    and takes its number from its own row; the others are ranked by length. Only
    ``size`` counts reach the driver.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenized_pieces(docs, folder or os.environ["TOKENIZER_DIR"], size), new_work_dir(spark, "pieces"))
    whole, short = pieces.filter(F.col("length") == size), pieces.filter(F.col("length") < size)
    parts = 1 + short.count() // PART_PIECES
    short = short.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counts = short.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    before = counts.select("length", "part", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    shared = spark.sparkContext.broadcast(place_table(histogram, size))
    turn = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = short.join(before, ["length", "part"]).withColumn("rank", F.col("before") + turn - 1).drop("part", "before")

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        places = shared.value
        key = places[:, 0] << 44 | places[:, 1]
        for b in batches:
            length, rank = (b[c].to_numpy().astype(np.int64) for c in ("length", "rank"))
            place = places[np.searchsorted(key, length << 44 | rank, side="right") - 1]
            nth, within = np.divmod(rank - place[:, 1], place[:, 3])
            yield b | {"sequence_id": place[:, 2] + nth, "offset": place[:, 4] + within * length}

    placed = map_columns(ranked, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                 "sequence_id bigint, offset bigint", run)
    alone = whole.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return placed.unionByName(alone)
