"""Corpus jobs as functions of ``(spark, base)``: read ``documents`` and return one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (exact, importance, infill, language, licenses, line_dedup, mixing, packing, quality, repeats,
                         samples, secret_scan, simhash, toxicity)


def _documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select(*columns)


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of the sources in the weights 1, 2, 3, ... takes of each document."""
    mixed = mixing.mix(_documents(spark, base, "doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies", "rate")


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the quality rules on each document, with the counts behind it."""
    judged = quality.judge(_documents(spark, base, "doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices of each document."""
    found = licenses.scan(_documents(spark, base, "doc_id", "text"))
    starts = F.col("phrase_starts")
    return found.select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
                        F.array_min(starts).cast("long").alias("first_word"),
                        F.array_max(starts).cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def drop_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    marked = exact.mark_duplicates(_documents(spark, base, "doc_id", "text"), ["doc_id"])
    return marked.select("doc_id", "keep_id", F.col("copies").alias("group_size"), "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def group_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(_documents(spark, base, "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts of the basic kinds and the places of all."""
    secrets = F.col("secrets")
    kinds = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secret_scan.scan(_documents(spark, base, "doc_id", "text")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in kinds),
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(secrets).alias("spans"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document by a model fitted on two thirds of the labelled ones."""
    docs = _documents(spark, base, "doc_id", "text")
    held_out = samples.remainder("doc_id", 3) == 1
    model = toxicity.train(docs, spark.read.parquet(f"{base.rstrip('/')}/labels.parquet").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "worst_sentence", "sentence_score")


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document by a model fitted on three quarters of the labelled ones."""
    held_out = samples.remainder("doc_id", 4) == 2
    model = language.train(_documents(spark, base, "doc_id", "text", "lang").filter(~held_out))
    found = language.identify(_documents(spark, base, "doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of each document piece in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, base, "doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occurred before."""
    cut = repeats.remove_repeats(_documents(spark, base, "doc_id", "text"), digest_only=True)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.lower(F.hex("rest")).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text restored from that."""
    moved = infill.fill_in_middle(_documents(spark, base, "doc_id", "text"), digest_only=True)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.lower(F.hex("output")).alias("output_sha256"), F.lower(F.hex("restored")).alias("restored_sha256"))


def drop_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the long lines that many documents share."""
    left = line_dedup.drop_shared_lines(_documents(spark, base, "doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Importance of each document for the texts of ``benchmark``, and its rank if it is drawn."""
    target = spark.read.parquet(f"{base.rstrip('/')}/benchmark.parquet")
    return importance.resample(_documents(spark, base, "doc_id", "text"), target)
