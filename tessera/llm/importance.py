"""Draw the documents that look most like a target corpus (importance resampling).

A text is described by how often its words and pairs of words fall into hashed
buckets. A bucket's gain is the log ratio of its shares in the target and in
the corpus; a document's weight is the mean gain of its features. Gumbel noise
added to the weights turns taking the highest scores into drawing without
replacement.

Scores are written once. The lowest score drawn is found by counting jobs over
them that close in on it, and in the same way the largest id drawn among equal
scores, so no sort of the whole corpus is needed; only drawn rows are ranked.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import map_columns, text_bytes
from tessera.operators.ordering import with_row_number
from tessera.session import new_work_dir
from tessera.storage import materialize

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percentage of the other documents that is drawn.
PERCENT = 25
#: A counting job looks at so many thresholds at once, the work of five bisections.
THRESHOLDS = 31
#: Bytes of a text whose words are held at a time.
BLOCK = 1 << 22
SMALLEST = -(1 << 63)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]")


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all words of the lower-cased ``text``, then of all pairs of neighbours, block by block."""
    text, begin, last = text.lower(), 0, None
    while begin < len(text):
        gap = _BETWEEN.search(text, begin + BLOCK)
        end = gap.start() if gap else len(text)
        words = _WORD.findall(text, begin, end)
        single = list(map(zlib.crc32, words))
        before = single if last is None else [last, *single]
        after = [b" " + w for w in (words[1:] if last is None else words)]
        if words:
            yield np.array(single, np.int64) % buckets
            yield np.array(list(map(zlib.crc32, after, before)), np.int64) % buckets
            last = single[-1]
        begin = end


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts per bucket; each task sends one number a bucket at most."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for text in text_bytes(b["text"]):
                for found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield {"bucket": used, "n": total[used]}

    out = np.zeros(buckets, np.int64)
    for bucket, n in map_columns(docs.select("text"), "bucket bigint, n bigint", run).groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, per bucket, rounded down."""
    more, s, t = len(corpus), corpus.tolist(), target.tolist()
    all_s, all_t = sum(s) + more, sum(t) + more
    return np.array([math.floor(1000 * math.log((y + 1) * all_s / ((x + 1) * all_t))) for x, y in zip(s, t)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same on every run."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gain: np.ndarray, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), text_bytes(b["text"])):
                n_words = n = total = 0
                for k, found in enumerate(feature_buckets(text, len(gain))):
                    n_words += 0 if k % 2 else len(found)
                    n += len(found)
                    total += int(shared.value[found].sum())
                weight = total // n if n else 0
                rows.append((doc_id, n_words, n, weight, weight + noise(doc_id, seed)))
            yield dict(zip(("doc_id", "n_words", "n_features", "weight", "score"), zip(*rows)))

    return map_columns(docs.select("doc_id", "text"),
                       "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint", run)


def nth_largest(rows: DataFrame, value: Column, n: int) -> int:
    """The ``n``-th largest of the integers ``value`` (``n`` from 1 to their number), by counts alone."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max(1, -(-(high - low) // (THRESHOLDS + 1)))
        marks = list(range(low + step, high + 1, step))
        passed = F.size(F.filter(F.lit(marks), lambda m: m <= value))
        groups = rows.groupBy(passed.alias("passed")).count().collect()
        counts = [sum(g["count"] for g in groups if g["passed"] > k) for k in range(len(marks))]
        reached = [m for m, c in zip(marks, counts) if c >= n]
        missed = [m for m, c in zip(marks, counts) if c < n]
        low, high = max(reached, default=low), min(missed, default=high + 1) - 1
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; ``rank`` is null if it isn't drawn.

    ``target`` has the texts to resemble. Of the documents with at least
    ``least_words`` words, ``percent`` percent are drawn (rounded down), equal
    scores by smaller ``doc_id``; null ids are smallest, and of repeated rows as
    many are drawn as there is room for. A null or empty text has no features
    and weight 0. An empty table gives an empty result.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = materialize(score(docs, gain, seed), new_work_dir(docs.sparkSession, "importance-scores"))
    able = scored.filter(F.col("n_words") >= least_words)
    wanted = able.count() * percent // 100
    rest = lambda rows: rows.withColumn("rank", F.lit(None).cast("long"))
    if not wanted:
        return rest(scored).drop("n_words")
    least = nth_largest(able, F.col("score"), wanted)
    place = F.bitwise_not(F.coalesce("doc_id", F.lit(SMALLEST)))  # falls as the id grows
    last = nth_largest(able.filter(F.col("score") == least), place,
                       wanted - able.filter(F.col("score") > least).count())
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > least) | (F.col("score") == least) & (place >= F.lit(last)))
    ranked = with_row_number(scored.filter(drawn), [F.col("score").desc(), F.col("doc_id").asc_nulls_first(),
                                                    "n_features", "weight"])
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
            .unionByName(rest(scored.filter(~drawn))).drop("n_words"))
