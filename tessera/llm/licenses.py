"""License scans by a positional index of rare license words.

License notices are short word sequences. The rarest word of each notice
over the whole corpus (highest inverse document frequency) is its key. A file
is looked up by the keys it contains; a key found at position ``p`` says where
the notice would start, and the neighbouring license words must stand at the
notice's relative positions.

Passages of license headers and bodies are found in the same way, though not
every word has to be there: most of their weight must stand in place, and then
the key phrases that tell the license from similar ones must be complete.
Identifier lines (``SPDX-License-Identifier``) are read as they are.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir
from tessera.storage import materialize

#: Words are runs of ASCII letters and digits and of anything outside ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a license, with its label.
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit")]

#: Fuller notices, with a label that names the version or variant.
NOTICES = [("gnu general public license version 2", "gpl-2.0"), ("gnu general public license version 3", "gpl-3.0"),
           ("gnu lesser general public license", "lgpl"), ("gnu affero general public license", "agpl"),
           ("apache license version 2 0", "apache-2.0"), ("cc by 4 0", "cc-by-4.0"), ("cc by sa", "cc-by-sa"),
           ("cc by nc", "cc-by-nc"), ("cc by nd", "cc-by-nd"), ("mozilla public license", "mpl"),
           ("eclipse public license", "epl"), ("bsd 3 clause", "bsd-3-clause"), ("bsd 2 clause", "bsd-2-clause"),
           ("isc license", "isc"), ("unlicense", "unlicense"),
           *((f"creativecommons org licenses {kind}", label) for kind, label in (
               ("by 4 0", "cc-by-4.0"), ("by sa", "cc-by-sa"), ("by nc", "cc-by-nc"), ("by nd", "cc-by-nd")))]


class Passage(NamedTuple):
    """Words of a license's header or body; those of ``key_phrases`` must all be in place."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


_GNU = ("free software you can redistribute it and or modify it under the terms of the gnu {} license as published by "
        "the free software foundation either version {} of the license or at your option any later version")

PASSAGES = [
    Passage("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including without "
            "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
            "software", ("hereby granted free", "associated documentation files", "without restriction")),
    Passage("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", ("redistribution", "binary forms", "following conditions")),
    Passage("isc", "distribute this software for any purpose with or without fee is hereby granted provided that the "
            "above copyright notice and this permission notice appear in all copies",
            ("without fee", "permission notice appear")),
    Passage("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in "
            "compliance with the license you may obtain a copy of the license at", ("apache license version 2 0",)),
    Passage("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty "
            "free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly "
            "perform sublicense and distribute the work and such derivative works in source or object form",
            ("irrevocable copyright license", "prepare derivative works")),
    Passage("gpl-2.0", _GNU.format("general public", 2), ("gnu general public license", "version 2")),
    Passage("gpl-3.0", _GNU.format("general public", 3), ("gnu general public license", "version 3")),
    Passage("gpl-2.0", "you must cause any work that you distribute or publish that in whole or in part contains or is "
            "derived from the program or any part thereof to be licensed as a whole at no charge to all third parties "
            "under the terms of this license", ("no charge", "third parties")),
    Passage("lgpl", _GNU.format("lesser general public", 3), ("gnu lesser general public license",)),
    Passage("agpl", _GNU.format("affero general public", 3), ("gnu affero general public license",)),
    Passage("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the "
            "mpl was not distributed with this file you can obtain one at", ("source code form", "mozilla public license")),
    Passage("epl", "the accompanying materials are made available under the terms of the eclipse public license",
            ("eclipse public license",)),
    Passage("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy "
            "modify publish use compile sell or distribute this software", ("unencumbered software released", "public domain")),
    Passage("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license",
            ("creative commons attribution 4 0 international",)),
]

#: Words too common to tell anything about a passage; they keep their place but carry no weight.
COMMON = frozenset("a all an and any are as at be by can for from if in is it may not of on or such that the this to was "
                   "with you your".split())
#: Share of a passage's weight that has to be in place.
NEAR = 0.8

_IDENTIFIER_LINE = r"(?i)SPDX-License-Identifier:([A-Za-z0-9.+() \t-]*)"
_IDENTIFIERS = {
    "mit": "mit", "apache-2.0": "apache-2.0", "isc": "isc", "unlicense": "unlicense", "mpl-2.0": "mpl", "mpl-1.1": "mpl",
    "epl-1.0": "epl", "epl-2.0": "epl", "bsd-2-clause": "bsd-2-clause", "bsd-3-clause": "bsd-3-clause",
    "cc-by-4.0": "cc-by-4.0", **{f"cc-by-{kind}-{v}": f"cc-by-{kind[:2]}" for v in ("3.0", "4.0")
                                 for kind in ("sa", "nc", "nd", "nc-sa", "nc-nd")},
    **{f"{name}{more}": label for more in ("", "+", "-only", "-or-later") for name, label in (
        ("gpl-2.0", "gpl-2.0"), ("gpl-3.0", "gpl-3.0"), ("lgpl-2.0", "lgpl"), ("lgpl-2.1", "lgpl"), ("lgpl-3.0", "lgpl"),
        ("agpl-3.0", "agpl"))},
}


def license_hits(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``n_words`` and ``hits``: the words of ``vocabulary`` with their word positions, in order."""
    found = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(LICENSE_WORD), F.lit(0))
    longest = max(map(len, vocabulary))
    return (docs.withColumn("found", found).withColumn("n_words", F.size("found").cast("long"))
            .withColumn("hits", F.filter(F.transform("found", lambda w, i: F.when(
                (F.length(w) <= longest) & F.lower(w).isin(vocabulary) & w.rlike("^[A-Za-z0-9]+$"),
                F.struct(i.alias("at"), F.lower(w).alias("word")))), lambda h: h.isNotNull()))
            .drop("found"))


def identifier_labels(text: Column) -> Column:
    """Labels of the licenses that the identifier lines of ``text`` list, joined by ``AND`` or ``OR``."""
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_IDENTIFIER_LINE), F.lit(1))
    names = F.create_map(*[F.lit(x) for pair in _IDENTIFIERS.items() for x in pair])

    def listed(line: Column) -> Column:
        words = F.filter(F.split(F.lower(line), r"[() \t]+"), lambda w: w != "")
        return F.filter(words, lambda w, i: (i == 0) | F.get(words, i - 1).isin("and", "or"))

    return F.array_compact(F.transform(F.flatten(F.transform(lines, listed)), lambda w: names[w]))


def inverse_document_frequency(hits: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Smoothed inverse document frequency of every word of ``vocabulary`` over all documents."""
    total = hits.count()
    seen = (hits.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
            .groupBy("word").count().collect())
    counts = {r["word"]: r["count"] for r in seen}
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _places(hits: Column, notices: list[tuple[str, str]], idf: dict[str, float]) -> Column:
    """For every key word found: the notices tried there, their start and the share of their weight in place."""
    tries = []
    for text, label in notices:
        parts = text.split()
        key = max(range(len(parts)), key=lambda k: (idf[parts[k]], -k))
        weight = sum(idf[p] for p in parts)

        def attempt(h: Column, j: Column, parts=parts, key=key, weight=weight, label=label) -> Column:
            in_place = [F.when((F.get(hits, j + (k - key))["word"] == p)
                               & (F.get(hits, j + (k - key))["at"] == h["at"] + (k - key)), F.lit(idf[p] / weight))
                        .otherwise(F.lit(0.0)) for k, p in enumerate(parts)]
            return F.when(h["word"] == parts[key], F.struct(
                (h["at"] - key).alias("start"), F.lit(label).alias("label"),
                reduce(lambda a, b: a + b, in_place).alias("share")))
        tries.append(attempt)
    keys = sorted({max(t.split(), key=lambda p: idf[p]) for t, _ in notices})
    return F.flatten(F.transform(hits, lambda h, j: F.when(
        h["word"].isin(keys), F.array_compact(F.array(*[t(h, j) for t in tries]))).otherwise(F.array())))


def _passage_places(hits: Column, passages: list[Passage], idf: dict[str, float]) -> Column:
    """Start, label and share of every passage that is near enough and has its key phrases.

    The rarest words of a passage that together weigh more than what may be
    missing are its keys: wherever it is near enough, one of them is in place.
    """
    forms, tries = [], []
    for n, (label, text, key_phrases) in enumerate(passages):
        parts, needed = text.split(), set()
        for phrase in map(str.split, key_phrases):
            at = next(k for k in range(len(parts)) if parts[k:k + len(phrase)] == phrase)
            needed |= set(range(at, at + len(phrase)))
        told = [k for k, p in enumerate(parts) if p not in COMMON]
        total = sum(idf[parts[k]] for k in told)
        forms.append(F.struct(
            F.lit(label).alias("label"), F.array(*[F.lit(p if k in told else "") for k, p in enumerate(parts)]).alias("words"),
            F.array(*[F.lit(idf[p] / total if k in told else 0.0) for k, p in enumerate(parts)]).alias("weights"),
            F.array(*[F.lit(k in needed) for k in range(len(parts))]).alias("needed"), F.lit(len(needed)).alias("n_needed")))
        missing = 0.0
        for k in sorted(told, key=lambda k: (-idf[parts[k]], k)):
            tries.append((parts[k], k, n))
            missing += idf[parts[k]] / total
            if missing > 1 - NEAR + 1e-9:
                break
    known = F.array(*forms)
    keys = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(k).alias("at"), F.lit(n).alias("form")) for w, k, n in tries])

    def attempt(h: Column, j: Column, key: Column) -> Column:
        start, form = h["at"] - key["at"], F.get(known, key["form"])
        in_place = F.filter(F.slice(hits, F.greatest(F.lit(1), j + 1 - key["at"]), F.size(form["words"])),
                            lambda x: F.get(form["words"], x["at"] - start) == x["word"])
        share = F.aggregate(in_place, F.lit(0.0), lambda total, x: total + F.get(form["weights"], x["at"] - start))
        complete = F.size(F.filter(in_place, lambda x: F.get(form["needed"], x["at"] - start))) == form["n_needed"]
        return F.when(complete, F.struct(start.alias("start"), form["label"].alias("label"), share.alias("share")))

    return F.filter(F.flatten(F.transform(hits, lambda h, j: F.when(
        h["word"].isin(sorted({w for w, *_ in tries})),
        F.transform(F.filter(keys, lambda key: key["word"] == h["word"]), lambda key: attempt(h, j, key)))
        .otherwise(F.array()))), lambda p: p["share"] >= NEAR)


def scan(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
         passages: list[Passage] = PASSAGES) -> DataFrame:
    """Documents (without ``text``) with the licenses they mention.

    Adds ``n_words``, ``phrase_starts`` (word positions of every phrase),
    ``phrase_labels``, ``labels`` (notices, passages and identifier lines too;
    both distinct and sorted) and ``score``, the largest weighted share of a
    phrase, notice or accepted passage found in place, 1 for an identifier
    line. A null or empty text has no words, no labels and score 0; repeated
    rows are scanned separately. The license words and their positions are
    written once and serve the corpus statistics and the lookup.
    """
    vocabulary = sorted({w for text, _ in [*phrases, *notices] for w in text.split()}
                        | {w for p in passages for w in p.text.split() if w not in COMMON})
    clash = ["n_words", "hits", "found", "phrase_places", "notice_places", "passage_places", "identified",
             "phrase_starts", "phrase_labels", "labels", "score"]
    hits = materialize(license_hits(docs.drop(*clash), vocabulary)
                       .withColumn("identified", identifier_labels(F.col("text"))).drop("text"),
                       new_work_dir(docs.sparkSession, "license-words"))
    idf = inverse_document_frequency(hits, vocabulary)
    whole = lambda p: p["share"] > 1 - 1e-9
    labels = lambda name: F.transform(F.filter(name, whole), lambda p: p["label"])
    placed = hits.withColumns({"phrase_places": _places(F.col("hits"), phrases, idf),
                               "notice_places": _places(F.col("hits"), notices, idf),
                               "passage_places": _passage_places(F.col("hits"), passages, idf)})
    return placed.withColumns({
        "phrase_starts": F.sort_array(F.transform(F.filter("phrase_places", whole), lambda p: p["start"])),
        "phrase_labels": F.sort_array(F.array_distinct(labels("phrase_places"))),
        "labels": F.sort_array(F.array_distinct(F.concat(
            labels("phrase_places"), labels("notice_places"), F.transform("passage_places", lambda p: p["label"]),
            "identified"))),
        "score": F.when(F.size("identified") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(
            F.concat("phrase_places", "notice_places", "passage_places"), lambda p: p["share"])), F.lit(0.0)))),
    }).drop("hits", "phrase_places", "notice_places", "passage_places", "identified")
