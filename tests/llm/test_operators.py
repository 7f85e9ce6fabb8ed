"""Each corpus operator against its plain Python version, a round trip or held-out accuracy, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import (automaton, bins, exact, language, licenses, mixing, packing, quality, repeats, secret_scan,
                         simhash, toxicity)
from tests.llm import brute
from tests.llm.conftest import ODD, PASSAGE, TEXTS

OPERATORS = {
    "mix": mixing.mix, "judge": quality.judge, "licenses": licenses.scan, "exact": exact.mark_duplicates,
    "near": simhash.near_duplicates, "representatives": simhash.representatives, "secrets": secret_scan.scan,
    "repeats": repeats.remove_repeats, "language": lambda d: language.identify(d, language.train(d)),
    "toxicity": lambda d: toxicity.score(d, toxicity.SentenceModel({"scum": 9.0}, -4.0)),
}


def trained(spark, texts: list[str], toxic: list[int]) -> toxicity.SentenceModel:
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, toxic)), "doc_id bigint, text string, toxic int")
    return toxicity.train(docs, docs)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odder, empty, name):
    n = OPERATORS[name](odder).count()
    assert n == odder.count() if name != "representatives" else 0 < n < odder.count()
    assert OPERATORS[name](empty).count() == 0


def test_mix_meets_targets(spark, odd):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "b", "c", "d", None, "hot", "hot", "hot"]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs).collect()
    expected = brute.token_targets([(s, len(brute.words(t))) for _, t, s in rows])
    taken = Counter()
    for r in mixed:
        assert (r.source_size, pytest.approx(r.target)) == expected[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - target) <= 0.005 * target for s, (_, target) in expected.items())
    rates = {s: {r.size: r.rate for r in mixed if r.source == s and r.size} for s in expected}
    for s, (size, target) in expected.items():  # exp(m * size): the logarithm is in proportion to the size
        slopes = [math.log(rate) / n for n, rate in rates[s].items() if 1e-4 < rate < 3]
        assert target == 3 * size or len(set(rates[s].values())) > 50 and max(slopes) - min(slopes) < 1e-3 * abs(slopes[0]) + 1e-6
    assert {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).collect()} == {r.doc_id: r.copies for r in mixed}


def test_quality_counts(odd):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality.judge(odd).collect()}
    assert got == {i: brute.quality(t) for i, t in enumerate(TEXTS)}


def test_license_phrases_and_notices(odd):
    got = {r.doc_id: r for r in licenses.scan(odd).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        starts = r.phrase_starts
        assert (r.n_words, len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(r.phrase_labels)) == brute.licenses(text)
    assert {"gpl-3.0", "cc-by-nc", "mit"} <= set(got[17].labels) and got[3].score == 0


def test_licenses_without_their_names(spark):
    """Texts of licenses as files carry them, some words changed, and made-up texts that only resemble them."""
    mit = ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
           "documentation files (the \"Software\"), to deal\n# in the Software without restriction, including without limitation "
           "the rights\n# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n# copies of the Software")
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that "
           "the following conditions\n * are met:")
    gnu = ("Tool is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published "
           "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    cases = [
        (mit, "mit"), ("some code " * 500 + mit.replace("merge", "fuse"), "mit"), (mit.replace("restriction", "fear"), ""),
        (bsd, "bsd"), (bsd.upper(), "bsd"), ("binary forms of the following conditions", ""),
        (gnu.format("General Public"), "gpl,gpl-3.0"), (gnu.format("Lesser General Public"), "lgpl"),
        ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", "gpl-2.0,mit"),
        ("SPDX-License-Identifier: none", ""), ("free software, copy, permission, source", ""), (None, "")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert [",".join(got[i].labels) for i in range(len(cases))] == [labels for _, labels in cases]
    assert got[0].score == pytest.approx(1) and licenses.NEAR <= got[1].score < 1 and not got[0].phrase_labels


@pytest.mark.parametrize("table_bytes", [exact.TABLE_BYTES, 2000])
def test_exact_groups(odd, table_bytes):
    """With a small table, buckets have to be dealt again until they fit."""
    got = {r.doc_id: (r.keep_id, r["copies"], r.kept, r.digest.hex())
           for r in exact.mark_duplicates(odd, ["doc_id"], table_bytes).collect()}
    assert got == brute.exact_groups([(i, t) for i, t, *_ in ODD])


def test_buckets_grow_with_the_texts():
    assert [exact.buckets_per_task(10 ** n, 1000) for n in (9, 12, 13, 14)] == [1, 32, 313, 3125]


def test_exactly_one_of_repeated_rows_stays(odder):
    kept = exact.mark_duplicates(odder).filter("kept").collect()
    assert len(kept) == len({r.digest for r in kept}) == len({(t or "").translate(brute.LOWER) for t in TEXTS})


def test_fingerprints_and_components(spark, odd):
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(odd).collect()}
    prints = [brute.fingerprint(t) for t in TEXTS]
    groups = brute.components(list(range(len(TEXTS))), prints)
    assert got == {i: (p, groups[i]) for i, p in enumerate(prints)}


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40] * 3:
        for b in rng.sample(range(64), rng.randint(1, 4)):
            v ^= 1 << b
        values.append(v)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for group in (simhash.GROUP, 5):  # the second compares every group in parts
        roots = {r.node: r.root for r in simhash.component_roots(simhash.links(prints, group=group)).collect()}
        expected = brute.components(signed, values)
        assert {v: roots.get(v, v) for v in signed} == {v: min(w for w in signed if expected[w] == expected[v]) for v in signed}
    for radius in (0, 1, 2, 5, 7):
        bits = np.unpackbits(simhash.within_radius(np.array(values, np.uint64), radius).view(np.uint8), axis=1, bitorder="little")
        assert [[bool(b) for b in row[:len(values)]] for row in bits] == [[(a ^ b).bit_count() <= radius for b in values] for a in values]


def test_secrets_match_plain_patterns():
    """Random strings of made-up fragments of credentials, against Python's own regular expressions."""
    rng = random.Random(1)
    bits = ["password", "Token", "secret", "api_key", "APIKEY", " ", " ", '"', "'", ":", "=", "AKIA", "ABCD1234", "deadbeef0123",
            "a", "-", "\n", "ü", "ſecret", "xoxb-", "eyJ", ".", "K", "ghp_", "AIza", "x1" * 18, "-----BEGIN ", "RSA ", "PRIVATE KEY-----",
            "eyJ" + "h7" * 9 + "."]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(6000)]
    finder = secret_scan.scanner()
    found = [[(s["kind"], s["start"], s["end"]) for s in x] for x in finder.find(texts)]
    base = [(i, {"assign": 0, "access": 1, "hex": 2}[k], j) for x in found for k, i, j in x if k in ("assign", "access", "hex")]
    assert base == [s for t in texts for s in brute.secrets(t)]
    for rule in secret_scan.RULES[3:]:
        pattern = re.compile(rule.pattern)
        expected = [[m.span() for m in pattern.finditer(t) if len(m[0]) >= rule.least] for t in texts]
        assert [[(i, j) for k, i, j in x if k == rule.kind] for x in found] == expected and any(expected), rule.kind


def test_secrets_in_one_long_line():
    """Ten megabytes without a line feed: made-up words, and one unbroken run of letters."""
    secret = "token = Zx81Zx81 "
    words, run = "some plain words (and more) " * 360_000, "Qz" * 1_000_000
    begun = time.process_time()
    found = secret_scan.scanner().find([words + secret + words[:99], run + " " + secret])
    assert [[(s["start"], s["end"]) for s in x] for x in found] == [[(len(words), len(words) + 16)], [(len(run) + 1, len(run) + 17)]]
    assert time.process_time() - begun < 60


def test_automaton_agrees_with_regular_expressions():
    patterns = ["a(b|cd)*e", "[a-c]{3}", "x+y?z", "d{2,}", "ab?c|e"]
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdexyz\n", k=rng.randint(0, 30))) for _ in range(2000)]
    for lanes in (1, 64):
        bits = [0] * len(texts)
        for number, _, new in zip(*automaton.Automaton([(p, False) for p in patterns]).scan([t.encode() for t in texts], lanes)):
            bits[number] |= int(new)
        assert bits == [sum(1 << k for k, p in enumerate(patterns) if re.search(p, t)) for t in texts]


def test_repeats_match_brute_force(odd):
    for width in (100, 40):
        got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.rest)) for r in repeats.remove_repeats(odd, width).collect()}
        expected = brute.repeats([(i, t) for i, t, *_ in ODD], width)
        import hashlib
        assert {i: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in got.items()} == expected


@pytest.mark.parametrize("limit", ["CROWD", "CROWD_IN_TASK"])
def test_crowded_passages_are_compared_by_window(odd, monkeypatch, limit):
    monkeypatch.setattr(repeats, limit, 0)
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(odd).collect()}
    assert got == {i: x[1] for i, x in brute.repeats([(i, t) for i, t, *_ in ODD]).items()}


def test_a_passage_in_every_document_sends_few_rows_to_one_task(spark):
    texts = [(i, f"{i * 7919} opens number {i}, {PASSAGE[:150]} and {i * 104729} closes it") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3).cache()
    placed = docs.selectExpr("doc_id AS doc", "xxhash64(text) AS text_key", "text")
    largest = repeats._leaders(placed, 100).groupBy("cell").count().agg({"count": "max"}).first()[0]
    assert largest <= 3 * (repeats.CROWD_IN_TASK + 2)
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans)) for r in repeats.remove_repeats(docs).collect()}
    assert got == {i: x[:3] for i, x in brute.repeats(texts).items()}


def test_packing_round_trip(odd):
    rows = packing.pack_documents(odd).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE and len(ends) <= sum(ends.values()) / packing.SEQUENCE * 1.1 + 1
    for i, text in enumerate(TEXTS):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(k, s, n, zlib.crc32(ids[s:s + n].tobytes())) for k, (s, n) in enumerate(packing.cut(len(ids)))]


def test_end_marker_in_a_text_is_ordinary_text():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rng = random.Random(5)
    parts = ["<|endoftext|>", "<|", "|>", " ", "\n", "a", "word", "é", "7", "'s"]
    for text in ["a <|endoftext|> b", *("".join(rng.choices(parts, k=12)) for _ in range(500))]:
        ids = packing.tokenizer(folder).encode_ordinary(text)
        assert ids == reference.encode(text, add_special_tokens=False).ids and 50256 not in ids


def test_very_long_white_space_is_packed(spark):
    text = "a" + " " * 10_000_000 + "b"
    rows = packing.pack_documents(spark.createDataFrame([(1, text), (2, "x " * 5000)], "doc_id bigint, text string")).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.array([*reference.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
    assert sorted((r.piece, r.ids_crc32) for r in rows if r.doc_id == 1) == [
        (k, zlib.crc32(ids[s:s + n].tobytes())) for k, (s, n) in enumerate(packing.cut(len(ids)))]
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_bins_hold_every_item_and_are_few():
    rng = np.random.default_rng(1)
    for n in (0, 1, 40, 100_000):
        histogram = np.bincount(rng.integers(1, 1025, n), minlength=1025)
        runs, packed = bins.pack(histogram, 1024), np.zeros(1025, int)
        for run in runs:
            assert sum(x * k for x, k in run.items) <= 1024
            for x, k in run.items:
                packed[x] += run.bins * k
        least = max(-(-int(histogram @ np.arange(1025)) // 1024), int(histogram[513:].sum()))
        assert (packed == histogram).all() and sum(r.bins for r in runs) <= 1.05 * least + 1


def test_toxicity_finds_the_offending_sentence(spark):
    """Made-up insults in made-up sentences; every other document holds one."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("lo", "mi", "ra", "tu", "se") for b in ("ban", "dor", "lek", "mus", "pit", "vor")]
    sentence = lambda: " ".join(rng.choices(words, k=9))
    documents, labels = [], []
    for i in range(600):
        parts = [sentence() for _ in range(rng.randint(2, 12))]
        if i % 2:
            parts[rng.randrange(len(parts))] += " " + rng.choice(["scumbag", "nitwit", "lowlife"])
        documents.append(". ".join(parts))
        labels.append(i % 2)
    model = trained(spark, documents[:400], labels[:400])
    results = [model.score(d) for d in documents[400:]]
    assert np.mean([(p >= toxicity.THRESHOLD) == y for (p, *_), y in zip(results, labels[400:])]) > 0.97
    for (p, worst, _), d, y in zip(results, documents[400:], labels[400:]):
        if y and p >= toxicity.THRESHOLD:
            assert any(w in d.split(".")[worst] for w in ("scumbag", "nitwit", "lowlife"))


def test_long_clean_texts_are_not_toxic(spark):
    """Made-up insults; some toxic documents hold none, so the base probability stays above zero."""
    documents = [f"plain words here. {'you scumbag' if i % 2 and i % 20 > 1 else 'more of them'}. the end" for i in range(400)]
    model = trained(spark, documents, [i % 2 for i in range(400)])
    clean = "plain words here. " * 100_000
    assert model.score(clean)[0] == pytest.approx(model.score("plain words here")[0]) and model.score(clean)[0] < 0.5
    assert model.score(clean + "you scumbag")[0] >= toxicity.THRESHOLD


def test_toxicity_of_held_out_documents(spark):
    """A few toxic documents hold no telling word; clean ones stay clean even when they are strung together."""
    read = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet"))
    known = read("documents").join(read("labels"), "doc_id").filter("text IS NOT NULL")
    held_out = known.filter("crc32(string(doc_id)) % 3 = 1").select("text", "toxic").collect()
    model = toxicity.train(known, known.filter("crc32(string(doc_id)) % 3 <> 1"))
    found = [(model.score(r.text)[0] >= toxicity.THRESHOLD, r.toxic) for r in held_out]
    assert np.mean([f for f, toxic in found if toxic]) > 0.85 and np.mean([f for f, toxic in found if not toxic]) < 0.005
    sentences = ". ".join(r.text for r in held_out if not r.toxic).split(".")
    for n in (1000, 10_000, 100_000):
        assert model.score(".".join((sentences * 4)[:n]))[0] < toxicity.THRESHOLD


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(docs.filter("doc_id % 4 > 0"))
    held_out = docs.filter("doc_id % 4 = 0")
    found = language.identify(held_out, model).join(held_out, "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.95 * found.count()
    assert model.predict(["", "123 !?", "½ ² Ⅷ_"]) == [("und", 0.0)] * 3
