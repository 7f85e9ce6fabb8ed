"""Rearranging for filling in the middle, shared lines and drawing by importance, against their plain Python versions."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm import importance, infill, line_dedup
from tests.llm import brute
from tests.llm.conftest import ODD, TEXTS


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: long lines in a few or in hundreds of documents, also in other case and twice in one."""
    rng = random.Random(8)
    common = [f"Line number {k} that stands in many of the made-up documents, é" for k in range(8)]
    out = [(i, t) for i, t, *_ in ODD]
    for i in range(100, 700):
        lines = [" ".join(rng.choices("lorem ipsum dolor sit amet Straße été x1".split(), k=rng.randint(0, 12))) for _ in range(rng.randint(1, 9))]
        lines += rng.sample(common[:rng.randint(1, 8)], 1) * rng.randint(0, 2) + [common[0].upper().replace("É", "é")] * (i % 3 == 0)
        rng.shuffle(lines)
        out.append((i, rng.choice(["\n", "\n", "\n ", "\t\n"]).join(lines) + rng.choice(["", "", "\n", " <M> "])))
    return out


@pytest.mark.parametrize("chunk", [infill.CHUNK, 7])
def test_rearranged_texts_and_their_restoration(spark, rows, chunk, monkeypatch):
    monkeypatch.setattr(infill, "CHUNK", chunk)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    texts = dict(rows)
    got = {r.doc_id: r for r in infill.fill_in_middle(docs).collect()}
    assert {i: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode()) for i, r in got.items()} == {
        i: brute.moved(i, t) for i, t in rows}
    assert all(r.restored.decode() == (texts[i] or "") for i, r in got.items())
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for r in infill.fill_in_middle(docs, digest_only=True).collect():
        assert r.output == hashlib.sha256(got[r.doc_id].output).digest() and r.restored == hashlib.sha256(got[r.doc_id].restored).digest()


@pytest.mark.parametrize("busy", [line_dedup.SLICE, 3])
def test_shared_lines_stay_in_one_document(spark, rows, busy, monkeypatch):
    """With small slices, every common line is settled in parts."""
    monkeypatch.setattr(line_dedup, "SLICE", busy)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert got == brute.shared_lines(rows) and sum(x[1] for x in got.values()) > 300


@pytest.mark.parametrize("block", [importance.BLOCK, 5])
def test_drawn_documents_and_their_ranks(spark, rows, block, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", block)
    target = ["Ipsum dolor, sit amet", "many of the documents", None]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    drawn = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in drawn.collect()} == brute.resampled(rows, target)


def test_thresholds_by_counts(spark):
    rng = random.Random(2)
    values = [rng.choice([-(1 << 63), (1 << 63) - 1, 0, 0, 0, rng.randint(-10**6, 10**6)]) for _ in range(300)]
    table = spark.createDataFrame([(v,) for v in values], "v bigint")
    ordered = sorted(values, reverse=True)
    for n in (1, 2, 77, 150, 299, 300):
        assert importance.nth_largest(table, table.v, n) == ordered[n - 1]


def test_repeated_rows_null_ids_and_empty_tables(spark, odder, empty):
    target = odder.select("text").limit(3)
    runs = {"moved": infill.fill_in_middle, "lines": line_dedup.drop_shared_lines, "drawn": lambda d: importance.resample(d, target)}
    for run in runs.values():
        assert run(odder).count() == odder.count() and run(empty).count() == 0
        assert run(odder).filter("doc_id IS NULL").count() == 2
    five = spark.createDataFrame([(None, "x" * 50 + f"\n{i}") for i in range(5)] * 2 + [(7, "X" * 50)], "doc_id bigint, text string")
    left = line_dedup.drop_shared_lines(five).collect()
    assert sorted(r.n_dropped for r in left) == [0] + [1] * 10
    same = spark.createDataFrame([(3, "word " * 30)] * 9, "doc_id bigint, text string")
    assert sorted(r["rank"] or 0 for r in importance.resample(same, same).collect()) == [0] * 7 + [1, 2]
