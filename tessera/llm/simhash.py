"""Near-duplicate detection by SimHash with bit-sliced comparison.

A fingerprint has one bit per hash bit that is set in over half of a text's
word shingles. Two fingerprints within the radius agree in at least two of
five blocks of bits when the radius is three, so fingerprints are dealt by
every pair of blocks and only compared within a deal. A group of fingerprints
is compared all at once: bit planes hold one bit of 64 fingerprints per
machine word, and carry-save counters add up the differing bits of 64 pairs
per operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import component_roots
from tessera.llm.tables import map_columns, text_bytes
from tessera.session import new_work_dir
from tessera.storage import materialize

SHINGLE_WORDS = 3
RADIUS = 3
#: Groups with more fingerprints are compared in parts, every part with every other, as tasks of their own.
GROUP = 4096
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles (ASCII letters in lower case); 0 for a text without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][:max(1, len(parts) - width + 1)]
    ends = ends[min(width, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (the 64 bits as a long) of each row."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            prints = np.array([fingerprint(t, width) for t in text_bytes(b["text"])], np.uint64)
            yield b | {"fingerprint": prints.view(np.int64)}
    return map_columns(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")),
                       "doc_id bigint, text_key bigint, fingerprint bigint", run)


def within_radius(values: np.ndarray, radius: int = RADIUS, rows: slice = slice(None)) -> np.ndarray:
    """Bit matrix: for each value of ``rows``, which of ``values`` differ from it in at most ``radius`` bits.

    The counters start so high that the carry out of the last one means "over
    the radius". Columns of 64 values that are over it for all rows are
    abandoned, and the rest goes on with fewer planes to add.
    """
    n, width = len(values), -(-len(values) // 64)
    padded = np.zeros(width * 64, np.uint64)
    padded[:n] = values
    planes = np.packbits(np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.copy(),
                         axis=1, bitorder="little").view(np.uint64)
    queries = values[rows]
    size = radius.bit_length() if radius & (radius + 1) == 0 else (radius + 1).bit_length()
    spare = (1 << size) - 1 - radius
    over = np.zeros((len(queries), width), np.uint64)
    if n % 64:
        over[:, -1] = _ALL << np.uint64(n % 64)
    counters = [np.full_like(over, _ALL if spare >> k & 1 else 0) for k in range(size)]
    alive = np.arange(width)
    result = np.zeros_like(over)
    for bit in range(64):
        flip = np.where(queries >> np.uint64(bit) & np.uint64(1), _ALL, np.uint64(0))
        carry = planes[bit, alive][None, :] ^ flip[:, None]
        for c in counters:
            total = c ^ carry
            carry &= c
            c[...] = total
        over |= carry
        if bit % 8 == 7 and bit < 63:
            stay = ~(over == _ALL).all(axis=0)
            if not stay.any():
                return result
            if stay.mean() < 0.7:
                alive, over, counters = alive[stay], over[:, stay], [c[:, stay] for c in counters]
    result[:, alive] = ~over
    return result


def _spanning_links(values: np.ndarray, radius: int) -> tuple[list, list]:
    """One link per value to the first value of its connected group; all links within the radius count."""
    near = np.concatenate([within_radius(values, radius, slice(i, i + 512)) for i in range(0, len(values), 512)])
    members = lambda row: np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))
    linked = np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1)
    seen = np.zeros(near.shape[1], np.uint64)
    a, b = [], []
    for first in linked.tolist():
        if seen[first // 64] >> np.uint64(first % 64) & np.uint64(1):
            continue
        frontier = np.array([first])
        seen[first // 64] |= np.uint64(1) << np.uint64(first % 64)
        while len(frontier):
            new = np.bitwise_or.reduce(near[frontier], axis=0) & ~seen
            seen |= new
            frontier = members(new)
            a += values[frontier].tolist()
            b += [int(values[first])] * len(frontier)
    return a, b


def _deals(radius: int) -> list[tuple[int, int]]:
    """(deal number, mask) for each pair of ``radius + 2`` blocks of bits."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [(k, x | y) for k, (x, y) in enumerate(combinations(blocks, 2))]


def links(prints: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other."""
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    dealt = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("deal"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")).alias("key"))
        for k, mask in _deals(radius)])).alias("d")).select("fingerprint", "d.deal", "d.key")
    sizes = dealt.groupBy("deal", "key").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / F.lit(group)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (dealt.join(sizes, ["deal", "key"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fingerprint", F.xxhash64("deal", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        held, cell = np.empty(0, np.uint64), np.empty(0, np.int64)

        def settle(values: np.ndarray) -> dict:
            a, b = _spanning_links(np.unique(values), radius)
            return {"a": np.array(a, np.uint64).view(np.int64), "b": np.array(b, np.uint64).view(np.int64)}

        for batch in batches:
            held = np.concatenate([held, batch["fingerprint"].to_numpy().view(np.uint64)])
            cell = np.concatenate([cell, batch["cell"].to_numpy()])
            ends = np.flatnonzero(np.diff(cell)) + 1
            done = 0
            while len(ends) and ends[-1] - done >= 1024:
                cut = int(ends[np.searchsorted(ends, done + 1024)])
                yield settle(held[done:cut])
                done = cut
            held, cell = held[done:], cell[done:]
        if len(held):
            yield settle(held)

    return map_columns(cells.repartition("cell").sortWithinPartitions("cell"), "a bigint, b bigint", compare)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint``, ``component`` and ``component_id`` of each row.

    ``component`` is a fingerprint that names the connected group over links
    of at most ``radius`` differing bits, and ``component_id`` the smallest
    ``doc_id`` in it (null only if it has no other). Texts without words share
    fingerprint zero and are linked like any other. Repeated rows get the same
    component. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, width), new_work_dir(docs.sparkSession, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = component_roots(links(distinct, radius))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("component")))
    smallest = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "component").drop("least_id"), "fingerprint")


def representatives(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the smallest ``doc_id``, null last.

    Rows that repeat both id and text of a kept document are kept with it;
    exact deduplication removes them.
    """
    found = near_duplicates(docs, width, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = found.groupBy("component").agg(first).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    return docs.join(kept, (F.xxhash64(docs["text"]) == kept["kept_key"]) & docs["doc_id"].eqNullSafe(kept["kept_id"]),
                     "left_semi")
