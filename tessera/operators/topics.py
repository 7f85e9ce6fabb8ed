"""Topics of a document collection and each document's share of them."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import index_tokens
from tessera.operators.ordering import top_k
from tessera.storage import materialize


def vocabulary(docs: DataFrame, size: int, least: int = 2, most: float = 0.5) -> list[str]:
    """The ``size`` words found in most documents, without numbers.

    Words in fewer than ``least`` documents say nothing about others, and words
    in over the share ``most`` of them say nothing about a topic.
    """
    found = (docs.select(F.explode(F.array_distinct("words")).alias("word")).filter(~F.col("word").rlike(r"^[0-9]+\z"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    told = found.filter((F.col("n") >= least) & (F.col("n") <= most * docs.count()))
    return [r.word for r in top_k(told, size, [F.col("n").desc(), "word"]).select("word").collect()]


def find_topics(docs: DataFrame, out: str, k: int = 10, n_words: int = 10, vocabulary_size: int = 50_000,
                passes: int = 5, seed: int = 7) -> DataFrame:
    """``(doc_id, topic, share, words)``: each document's share of each of ``k`` topics.

    ``words`` are the topic's ``n_words`` most typical words, the first most
    typical. Latent Dirichlet allocation learns the topics from twentieths of
    the documents at a time, which makes ``passes`` passes over all of them.
    The driver holds the topics' weights for ``vocabulary_size`` words, however
    many documents there are. A document without any of these words has a share
    of 0 everywhere; without any such word at all there are no topics and no rows.
    The model is stored as ``model`` under the new folder ``out``, with its
    vocabulary as ``vectorizer``.
    """
    spark = docs.sparkSession
    split = docs.select("doc_id", index_tokens(F.coalesce("text", F.lit(""))).alias("words"))
    known = vocabulary(split, vocabulary_size)
    if not known:
        return spark.createDataFrame([], "doc_id string, topic int, share double, words array<string>")
    vectorizer = CountVectorizerModel.from_vocabulary(known, inputCol="words", outputCol="features")
    vectorizer.save(f"{out}/vectorizer")
    counted = materialize(vectorizer.transform(split).select("doc_id", "features"), f"{out}/features")
    model = LDA(k=k, seed=seed, maxIter=20 * passes, subsamplingRate=0.05, optimizeDocConcentration=True).fit(counted)
    model.save(f"{out}/model")
    typical = spark.createDataFrame(
        [(r.topic, [known[i] for i in r.termIndices]) for r in model.describeTopics(n_words).collect()],
        "topic int, words array<string>")
    shares = model.transform(counted).select("doc_id", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    return shares.join(F.broadcast(typical), "topic").select("doc_id", "topic", "share", "words")
