"""A stored inverted index whose postings lie in blocks.

A word's postings are cut into blocks of bounded size, so those of a word that
every document holds are written, and later read, by many tasks. Blocks are
stored in order of their words: a search reads only those of its own words, as
Parquet's statistics tell the others apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import with_row_number
from tessera.operators.text import term_doc_counts

#: Postings in a block at most.
BLOCK = 4096


def write_index(docs: DataFrame, path: str) -> None:
    """Index ``docs`` (``doc_id``, ``text``) into a new folder: postings in blocks, and the length of every document.

    Postings are ordered by count, highest first, then by id. Equal ids are one
    document; documents without tokens are left out.
    """
    counts = with_row_number(term_doc_counts(docs), [F.col("word"), F.col("n").desc(), F.col("doc_id")], "place")
    block = F.floor(F.col("place") / BLOCK).alias("block")
    ordered = F.sort_array(F.collect_list(F.struct("place", "doc_id", "n")))
    blocks = counts.groupBy("word", block).agg(ordered.alias("rows"), F.sum("n").alias("total"))
    postings = F.transform("rows", lambda r: F.struct(r["doc_id"].alias("doc_id"), r["n"].alias("n")))
    (blocks.select("word", "block", F.size("rows").cast("long").alias("n_docs"), "total", postings.alias("postings"))
     .repartitionByRange("word", "block").sortWithinPartitions("word", "block")
     .write.mode("errorifexists").parquet(f"{path}/blocks"))
    lengths = counts.groupBy("doc_id").agg(F.sum("n").alias("length"))
    lengths.write.mode("errorifexists").parquet(f"{path}/documents")


def blocks_of(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """The blocks of ``words`` (lower-cased tokens) in the index under ``path``."""
    return spark.read.parquet(f"{path}/blocks").filter(F.col("word").isin(words))


def look_up(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``(word, n_docs, total, postings)`` of ``key`` in lower case; no row if no document holds it."""
    whole = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("block", "postings"))), lambda b: b["postings"]))
    return (blocks_of(spark, path, [key.lower()]).groupBy("word")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("total").alias("total"), whole.alias("postings")))


def search(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """``(doc_id, matched, score)`` of the documents that hold one of the distinct ``words``, best first (BM25).

    A rare word weighs more, further occurrences add less and less, and long
    documents need more of them.
    """
    blocks, lengths = blocks_of(spark, path, words), spark.read.parquet(f"{path}/documents")
    corpus = lengths.agg(F.count("*").alias("docs"), F.avg("length").alias("mean"))  # one row
    held = blocks.groupBy("word").agg(F.sum("n_docs").alias("held")).crossJoin(F.broadcast(corpus))  # a row per word
    weights = held.select("word", "mean", F.log((F.col("docs") - F.col("held") + 0.5) / (F.col("held") + 0.5) + 1).alias("weight"))
    damp = 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean"))
    gain = F.col("weight") * 2.2 * F.col("n") / (F.col("n") + damp)
    hits = (blocks.select("word", F.explode("postings").alias("p")).select("word", "p.*")
            .join(F.broadcast(weights), "word").join(lengths, "doc_id").select("doc_id", gain.alias("gain")))
    # Added in a fixed order, so that equal documents get equal scores.
    total = F.aggregate(F.sort_array(F.collect_list("gain")), F.lit(0.0), lambda a, x: a + x)
    return (hits.groupBy("doc_id").agg(F.count("*").cast("int").alias("matched"), total.alias("score"))
            .orderBy(F.col("score").desc(), "doc_id"))
