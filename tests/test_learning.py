"""Trained models against exact or planted answers, on small tables made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml import PipelineModel

from tessera.operators.lateness import score_lateness, train_lateness
from tessera.operators.topics import find_topics

FLIGHTS = "file_name string, line_no int, year int, depDelay double, uniqueCarrier string, origin string, dest string, late boolean"


def some_flights(n: int, seed: int) -> list[tuple]:
    """Invented flights, some of them alike; ``ZZ`` is always late and the empty carrier is rare."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        carrier = draw.choice(["AA", "AA", "AA", "UA", "UA", "ZZ"]) if i % 40 else ""
        origin, dest, delay = draw.choice("ABCD"), draw.choice("ABCD"), draw.choice([-1, 0, 0, 5, 12, 30, 200])
        rows.append(("f", i, 2008, float(delay), carrier, origin, dest, carrier == "ZZ" or draw.random() < (0.8 if delay > 10 else 0.2)))
    return rows


def exact_risks(past: list[tuple], later: list[tuple]) -> list[float]:
    """Newton's method on the same penalised loss; the intercept is the last weight."""
    seen = {key: i + 1 for i, key in enumerate(sorted({(c, r[c]) for r in past for c in (4, 5, 6)}))}

    def matrix(rows):
        x = np.zeros((len(rows), len(seen) + 2))
        x[:, 0], x[:, -1] = [r[3] for r in rows], 1
        for i, r in enumerate(rows):
            for c in (4, 5, 6):
                if (c, r[c]) in seen:
                    x[i, seen[c, r[c]]] = 1
        return x

    x, y = matrix(past), np.array([r[7] for r in past], float)
    w, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return list(1 / (1 + np.exp(-matrix(later) @ w)))


def test_lateness_is_the_exact_solution_and_is_stored(spark, tmp_path):
    past = some_flights(1500, 1)
    later = some_flights(200, 2) + [("f", 900, 2009, 3.0, "new", "A", "new", False)]
    train_lateness(spark.createDataFrame(past, FLIGHTS), str(tmp_path / "model"))
    scored = score_lateness(PipelineModel.load(str(tmp_path / "model")), spark.createDataFrame(later, FLIGHTS))
    risks = [r.risk for r in scored.orderBy("line_no", "year").collect()]
    exact = exact_risks(past, sorted(later, key=lambda r: (r[1], r[2])))
    assert np.allclose(risks, exact, rtol=2e-3)


def test_no_lateness_to_learn(spark, tmp_path):
    flights = spark.createDataFrame([r[:7] + (False,) for r in some_flights(5, 1)], FLIGHTS)
    for i, past in enumerate([flights, flights.limit(0)]):
        model = train_lateness(past, str(tmp_path / f"m{i}"))
        assert [r.risk for r in score_lateness(model, flights).collect()] == [None] * 5


def test_topics_find_planted_themes(spark, tmp_path):
    draw = random.Random(3)
    themes = ["boat sail wind harbour anchor".split(), "bread oven flour yeast crust".split()]
    docs = [(f"{i:03}", " ".join(draw.choices(themes[i % 2], k=30)) + " the") for i in range(200)] + [("none", "12 34"), ("null", None)]
    found = find_topics(spark.createDataFrame(docs, "doc_id string, text string"), str(tmp_path / "t"), k=2, n_words=5)
    rows = found.collect()
    assert len(rows) == 2 * len(docs)
    words = {r.topic: set(r.words) for r in rows}
    assert sorted(map(sorted, words.values())) == sorted(map(sorted, themes))
    share = {(r.doc_id, r.topic): r.share for r in rows}
    for doc_id, _ in docs[:-2]:
        theme = next(t for t in words if words[t] == set(themes[int(doc_id) % 2]))
        assert share[doc_id, theme] > 0.8
    assert share["none", 0] == share["null", 1] == 0


def test_topics_of_nothing(spark, tmp_path):
    nothing = spark.createDataFrame([("a", "once"), ("b", None)], "doc_id string, text string")
    assert find_topics(nothing, str(tmp_path / "t")).collect() == []
