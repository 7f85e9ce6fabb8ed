"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but usually a few sentences make a document
toxic. Each sentence gets a probability from its words; a document is toxic if
at least one sentence is (noisy-or). Fitting the sentence model through that
combination to document labels teaches it which sentences are to blame, so it
can point them out afterwards. A document has one base probability, however
many sentences without evidence it holds; other sentences add what they have
beyond it. Clean sentences carry a little of that by chance, so what they carry
usually is taken off for every sentence, but never so much that the strongest
sentence wouldn't count. So length alone never makes a document toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import per_class
from tessera.llm.tables import map_columns
from tessera.session import new_work_dir
from tessera.storage import materialize

#: Labelled documents per class that a model is fitted on at most.
SAMPLE = 3000
FEATURES = 4000
THRESHOLD = 0.7
#: Features count from this many standard errors between toxic and clean documents on.
TELLING = 5.0
#: Pull of the weights towards zero.
RIDGE = 1e-4
#: Times the usual evidence of a clean sentence that is taken off for each sentence.
ALLOWANCE = 4.0
_SENTENCE_END = re.compile(r"[.!?\n]+")
_EDGES = "\"'`,;:()[]{}<>*_-–—«»„“”‘’¿¡/\\|#"


def _features(word: str) -> list[str]:
    """The word and its beginnings, so that inflected forms share evidence."""
    word = word.strip(_EDGES)
    return [word, *(word[:n] + "~" for n in (4, 5, 6) if len(word) > n)] if word else []


class SentenceModel(dict):
    """Word -> evidence for toxicity, worked out when a word first comes up.

    ``bias`` is the score of no evidence and ``usual`` what a clean sentence has beyond that on average.
    """

    #: Words remembered at a time.
    MEMORY = 200_000

    def __init__(self, weights: dict[str, float], bias: float, usual: float = 0.0) -> None:
        super().__init__()
        self.weights, self.bias, self.usual = weights, bias, usual

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias, self.usual)

    def __missing__(self, word: str) -> float:
        if len(self) > self.MEMORY:
            self.clear()
        value = self[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
        return value

    def sentence_scores(self, text: str) -> np.ndarray:
        """Log-odds of each sentence of ``text``; the text without sentences has none."""
        known = self.__getitem__
        return np.array([sum(map(known, s.split())) for s in _SENTENCE_END.split(text.lower())]) + self.bias

    def score(self, text: str) -> tuple[float, int, float]:
        """Probability that ``text`` is toxic, and the number and probability of its most suspicious sentence."""
        scores = self.sentence_scores(text)
        worst = int(scores.argmax())
        base = np.logaddexp(0.0, self.bias)
        beyond = np.maximum(np.logaddexp(0.0, scores) - base, 0.0)
        total = max(beyond[worst], beyond.sum() - ALLOWANCE * self.usual * len(scores))
        return float(-np.expm1(-base - total)), worst, float(np.exp(-np.logaddexp(0.0, -scores[worst])))


class Example(NamedTuple):
    """What fitting needs to know of a labelled document: its label, its sentences, and the features of those that have any."""

    toxic: int
    sentences: int
    hits: list[list[int]]


def _spoken(text: str) -> set[str]:
    return {f for w in set(text.split()) for f in _features(w)}


def telling_features(rows: DataFrame, most: int = FEATURES) -> list[str]:
    """The features of ``rows`` (``text``, ``toxic``) that tell toxic documents best, at most ``most``.

    Only features clearly more frequent in toxic documents take part.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            seen: Counter = Counter()
            for text, label in zip(b["text"].to_pylist(), b["toxic"].to_pylist()):
                seen.update((f, label) for f in _spoken(_SENTENCE_END.sub(" ", text.lower())))
            yield {"feature": [f for f, _ in seen], "toxic": [y for _, y in seen], "n": list(seen.values())}

    sizes = dict(rows.groupBy("toxic").count().collect())
    n1, n0 = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    of = lambda label: F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0))
    seen = map_columns(rows.select("text", "toxic"), "feature string, toxic int, n bigint", run).groupBy("feature").agg(
        of(1).alias("bad"), of(0).alias("good"))
    both = (F.col("bad") + F.col("good") + 1) / (n1 + n0)
    spread = F.sqrt(both * F.greatest(1 - both, F.lit(0.01)) * (1 / n1 + 1 / n0))
    errors = ((F.col("bad") + 0.5) / n1 - (F.col("good") + 0.5) / n0) / spread
    best = seen.filter("bad > 1").withColumn("errors", errors).filter(F.col("errors") > TELLING)
    return [r["feature"] for r in best.orderBy(F.col("errors").desc(), "feature").limit(most).collect()]


def examples(rows: DataFrame, features: list[str]) -> list[Example]:
    """The documents of ``rows`` as examples; texts stay on the executors."""
    number = {f: i for i, f in enumerate(features)}

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            found = defaultdict(list)
            for text in b["text"].to_pylist():
                sentences = _SENTENCE_END.split(text.lower())
                found["sentences"].append(len(sentences))
                found["hits"].append([h for s in sentences if (h := sorted(number[f] for f in _spoken(s) if f in number))])
            yield {"toxic": b["toxic"], **found}

    out = map_columns(rows.select("text", "toxic"), "toxic int, sentences bigint, hits array<array<int>>", run)
    return sorted(Example(*r) for r in out.collect())


def fit(documents: list[Example], features: list[str], rounds: int = 400) -> SentenceModel:
    """Fit the sentence model to document labels by gradient ascent on the noisy-or likelihood.

    All sentences without any feature count once together.
    """
    toxic = np.array([d.toxic for d in documents], float)
    sentences = [(d, hits) for d, document in enumerate(documents) for hits in document.hits]
    owner = np.array([d for d, _ in sentences], np.int64)
    row = np.repeat(np.arange(len(sentences)), [len(hits) for _, hits in sentences])
    column = np.array([f for _, hits in sentences for f in hits], np.int64)
    weights, bias = np.full(len(features), 0.5), -6.0
    moment, speed = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, rounds + 1 if documents else 1):
        z = bias + np.bincount(row, weights[column], len(owner))
        base = np.logaddexp(0, bias)
        total = base + np.bincount(owner, np.maximum(np.logaddexp(0, z) - base, 0), len(documents))
        slope = np.where(toxic == 1, 1 / np.expm1(np.clip(total, 1e-6, 50)), -1.0) / len(documents)
        beyond = slope[owner] * (z > bias)
        pull = beyond * sigmoid(z)
        gradient = np.append(np.bincount(column, pull[row], len(features)) - RIDGE * weights,
                             pull.sum() + (slope.sum() - beyond.sum()) * sigmoid(bias))
        moment, speed = 0.9 * moment + 0.1 * gradient, 0.99 * speed + 0.01 * gradient ** 2
        change = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights + change[:-1], bias + change[-1]
    z = bias + np.bincount(row, weights[column], len(owner))
    chance = np.maximum(np.logaddexp(0, z) - np.logaddexp(0, bias), 0)[toxic[owner] == 0].sum()
    usual = chance / max(1, sum(d.sentences for d in documents if not d.toxic))
    return SentenceModel({f: float(w) for f, w in zip(features, weights) if w}, float(bias), float(usual))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Fit on at most about ``sample`` documents of each class of ``labels`` (``doc_id``, ``toxic``).

    Rows with a null label, id or text are left out. Without any toxic or any
    clean document the model finds nothing toxic.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = per_class(known, "toxic", "doc_id", sample)
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL")
                       .select("text", F.col("toxic").cast("int")), new_work_dir(docs.sparkSession, "toxicity-sample"))
    features = telling_features(rows)
    return fit(examples(rows, features), features)


def score(docs: DataFrame, model: SentenceModel, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (default: ``doc_id``) with ``score``, ``worst_sentence`` and ``sentence_score``.

    ``worst_sentence`` is the text of the most suspicious sentence (null for a
    score under a half) and ``sentence_score`` that sentence's own probability. Null texts count as empty, and an
    empty text has the score of one sentence without evidence.
    """
    names = columns or ["doc_id"]
    schema = docs.select(*names).schema
    for name, kind in (("score", "double"), ("worst_sentence", "string"), ("sentence_score", "double")):
        schema = schema.add(name, kind)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        judge = shared.value
        for b in batches:
            found = defaultdict(list)
            for text in b["text"].to_pylist():
                text = text or ""
                value, worst, worst_value = judge.score(text)
                found["score"].append(value)
                found["worst_sentence"].append(_SENTENCE_END.split(text)[worst] if value >= 0.5 else None)
                found["sentence_score"].append(worst_value)
            yield b | found

    return map_columns(docs.select(*dict.fromkeys([*names, "text"])), schema, run)
