"""A two-class naive Bayes text classifier whose model is a table of words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.storage import materialize


@dataclass
class NaiveBayes:
    """``words``: each training word's evidence for the first class; ``prior``: one row, the evidence of no words."""

    words: DataFrame
    prior: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, text: str, label: str, yes: str, no: str, out: str) -> NaiveBayes:
        """Count words per class with add-one smoothing and store the model under the new folder ``out``.

        ``label`` holds ``yes`` or ``no``. Evidence is the logarithm of how much
        likelier a word is in ``yes`` than in ``no``.
        """
        is_yes = F.col(label) == yes
        counts = materialize(
            docs.select(is_yes.alias("yes"), F.explode(word_tokens(text)).alias("word")).groupBy("word")
            .agg(F.count_if("yes").alias("n_yes"), F.count_if(~F.col("yes")).alias("n_no")), f"{out}/counts")
        totals = counts.agg(F.coalesce(F.sum("n_yes"), F.lit(0)).alias("t_yes"),
                            F.coalesce(F.sum("n_no"), F.lit(0)).alias("t_no"), F.count(F.lit(1)).alias("v"))
        evidence = (F.log((F.col("n_yes") + 1) / (F.col("t_yes") + F.col("v")))
                    - F.log((F.col("n_no") + 1) / (F.col("t_no") + F.col("v"))))
        materialize(counts.crossJoin(F.broadcast(totals)).select("word", evidence.alias("evidence")), f"{out}/words")
        prior = F.log((F.count_if(is_yes) + 1) / (F.count_if(F.col(label) == no) + 1))
        materialize(docs.agg(prior.alias("prior")), f"{out}/prior")
        return cls.load(docs.sparkSession, out)

    @classmethod
    def load(cls, spark: SparkSession, out: str) -> NaiveBayes:
        """A stored model."""
        return cls(spark.read.parquet(f"{out}/words"), spark.read.parquet(f"{out}/prior"))

    def score(self, docs: DataFrame, key: str, text: str, keep: list[str]) -> DataFrame:
        """``key``, ``keep`` and ``log_odds`` of each document; words never seen in training don't count.

        ``key`` must be unique. Words are counted per document before they meet
        the model, so a long document sends each word once.
        """
        counts = (docs.select(key, F.explode(word_tokens(text)).alias("word")).groupBy(key, "word")
                  .agg(F.count(F.lit(1)).alias("n")))
        found = counts.join(self.words, "word").groupBy(key).agg(F.sum(F.col("n") * F.col("evidence")).alias("e"))
        return (docs.select(key, *keep).join(found, key, "left").crossJoin(F.broadcast(self.prior))
                .select(key, *keep, (F.col("prior") + F.coalesce("e", F.lit(0.0))).alias("log_odds")))
