"""Language identification with string kernels.

Two texts are alike if the same character n-grams occur in them: the blended
spectrum kernel counts the shared n-grams of two to four bytes, normalised by
how many each text has. A few training texts serve as landmarks (Nyström
approximation), and kernel ridge regression separates each language from the
rest. The score of a text is linear in its n-gram presences, so landmarks and
regression weights fold into one matrix, and a batch of texts is scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import per_class
from tessera.llm.tables import by_bytes, map_columns

#: Labelled documents per language that a model is fitted on at most.
SAMPLE = 400
LANDMARKS = 256
#: N-grams are told apart by hashes of this many bits.
HASH_BITS = 15
LENGTHS = (2, 3, 4)
UNKNOWN = "und"


def occurrence(texts: list[str]) -> np.ndarray:
    """One row per text: 1 for each n-gram that occurs, else 0."""
    out = np.zeros((len(texts), 1 << HASH_BITS), np.uint8)
    for row, text in zip(out, texts):
        codes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
        gram = codes
        for n in range(2, max(LENGTHS) + 1):
            gram = gram[:-1] * np.uint32(0x01000193) + codes[n - 1:]
            if n in LENGTHS:
                row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)] = 1
    return out


def presence(occurs: np.ndarray) -> np.ndarray:
    """Rows of :func:`occurrence`, each divided by the root of its number of n-grams."""
    return (occurs / np.sqrt(np.maximum(1, occurs.sum(axis=1, dtype=np.int64)))[:, None]).astype(np.float32)


class LanguageModel(NamedTuple):
    """``languages`` and their columns of n-gram weights."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and confidence of each text; ``und`` and 0 for a text without letters."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        margins = 4 * (presence(occurrence(texts)) @ self.weights)
        shares = np.exp(margins - margins.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        return [(self.languages[k], float(p)) if any(map(str.isalpha, t)) else (UNKNOWN, 0.0)
                for t, k, p in zip(texts, shares.argmax(axis=1), shares.max(axis=1))]


def fit(occurs: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = 0.1) -> LanguageModel:
    """Nyström features over ``landmarks`` of the texts' n-grams, then one ridge regression per language."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), np.float32))
    marks = presence(occurs[np.unique(np.linspace(0, len(occurs) - 1, landmarks).astype(int))])
    kernel = np.concatenate([presence(occurs[i:i + 128]) @ marks.T for i in range(0, len(occurs), 128)]).astype(float)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    use = values > 1e-6 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    mapped = kernel @ root
    wanted = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most about ``sample`` documents of each ``lang``; rows with a null text or language are left out.

    Texts stay on the executors; the driver gets a few kilobytes of n-gram bits for each.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            bits = [np.packbits(occurrence([t])).tobytes() for t in b["text"].to_pylist()]
            yield {"doc_id": b["doc_id"], "lang": b["lang"], "bits": bits}

    known = docs.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    rows = map_columns(per_class(known, "lang", "doc_id", sample), "doc_id bigint, lang string, bits binary", run).toPandas()
    rows = rows.assign(bits=rows["bits"].map(bytes)).sort_values(["doc_id", "bits", "lang"])
    spread = rows.assign(turn=rows.groupby("lang").cumcount()).sort_values(["turn", "lang"])
    occurs = np.unpackbits(np.frombuffer(b"".join(spread["bits"]), np.uint8)).reshape(-1, 1 << HASH_BITS)
    return fit(occurs, spread["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row.

    Null texts and texts without a letter are ``und`` with score 0. Repeated
    rows get equal results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            texts = [t or "" for t in b["text"].to_pylist()]
            found = [x for part in by_bytes(texts) for i in range(part.start, part.stop, 128)
                     for x in shared.value.predict(texts[i:min(i + 128, part.stop)])]
            yield {"doc_id": b["doc_id"], "lang_pred": [x for x, _ in found], "score": [p for _, p in found]}

    return map_columns(docs.select("doc_id", "text"), "doc_id bigint, lang_pred string, score double", run)
