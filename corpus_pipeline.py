"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near copies; what is left is
mixed to the weights of its sources and packed. Each stage takes
``(spark, docs, sf_dir)`` and returns documents with the same columns, except
for the last one, which returns the pieces and their places. :func:`run`
writes every stage's result to the shared work folder and hands on the table
read back, so a lost executor never costs an earlier stage.

Null ids, texts and sources pass through as the operators define; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact, mixing, packing, simhash, toxicity
from tessera.session import new_work_dir
from tessera.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the table ``labels`` doesn't find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    scored = toxicity.score(docs, model, docs.columns)
    return scored.filter(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.mark_duplicates(docs).filter("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar fingerprints."""
    return simhash.representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources' tokens meet their weights."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixing.mix(docs).withColumn("copy", copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in sequences."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
