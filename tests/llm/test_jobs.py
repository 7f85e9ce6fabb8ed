"""The columns that the corpus jobs return, on a folder of tables with odd rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tessera.llm import jobs
from tests.llm import brute
from tests.llm.conftest import ODD, TEXTS

KINDS = ["assign", "access", "hex"]


@pytest.fixture(scope="module")
def folder(odd, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    odd.write.parquet(f"{path}/documents.parquet")
    odd.selectExpr("doc_id", "int(doc_id % 2) toxic").write.parquet(f"{path}/labels.parquet")
    odd.select("text").limit(4).write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_columns(spark, folder):
    got = {r.doc_id: r for r in jobs.find_secrets(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        found = brute.secrets(text)
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(k == n for _, k, _ in found) for n in range(3)]
        assert got[i].base_sha256 == digest(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found))


def test_copy_columns(spark, folder):
    exact = {r.doc_id: tuple(r)[1:] for r in jobs.drop_exact_copies(spark, folder).collect()}
    assert exact == brute.exact_groups([(i, t) for i, t, *_ in ODD])
    prints = [brute.fingerprint(t) for t in TEXTS]
    groups = brute.components(list(range(len(TEXTS))), prints)
    near = {r.doc_id: tuple(r)[1:] for r in jobs.group_near_copies(spark, folder).collect()}
    assert near == {i: (f"{p:016x}", groups[i]) for i, p in enumerate(prints)}
    cut = {r.doc_id: tuple(r)[1:] for r in jobs.remove_repeated_passages(spark, folder).collect()}
    assert cut == brute.repeats([(i, t) for i, t, *_ in ODD])


def test_held_out_rows_and_digests(spark, folder):
    crc = lambda i: zlib.crc32(str(i).encode())
    toxic = jobs.score_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in toxic} == {i: crc(i) % 3 == 1 for i in range(len(TEXTS))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in toxic)
    languages = jobs.identify_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in languages} == {i: crc(i) % 4 == 2 for i in range(len(TEXTS))}
    assert {r.lang_pred for r in languages} == {"en", "und"}
    moved = {r.doc_id: tuple(r)[1:] for r in jobs.fill_in_middle(spark, folder).collect()}
    assert moved == {i: (*brute.moved(i, t)[:4], digest(brute.moved(i, t)[4]), digest(t or "")) for i, t in enumerate(TEXTS)}
    lines = {r.doc_id: tuple(r)[1:] for r in jobs.drop_shared_lines(spark, folder).collect()}
    assert lines == {i: (*x[:2], digest(x[2])) for i, x in brute.shared_lines([(i, t) for i, t, *_ in ODD]).items()}
    mixed = jobs.mix_sources(spark, folder).collect()
    assert all(r.taken == r.size * r.copies <= 3 * r.size for r in mixed) and len(mixed) == len(TEXTS)
