"""Rearrange documents so that a model learns to fill in the middle.

A text is cut behind two of its words into prefix, middle and suffix, which are
put out in another order behind the marks ``<P>``, ``<M>`` and ``<S>``. Segments
travel as chunks of whole words keyed by document and place in the output.
Spark partitions the chunks by document and sorts them within partitions, so
each text is put together as a stream, one chunk at a time. The same stream
tells every chunk's place in the original from the marks before it; sorted
again within the partition, the chunks restore the text, as a check.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import map_rows

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: Marks and segments (prefix 0, middle 1, suffix 2) in the order of each form.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
#: Bytes of a chunk; a longer word is a chunk of its own.
CHUNK = 1 << 16
_RECORD = ("doc_id bigint, text_key binary, place bigint, content binary, copies bigint, n bigint, form string, "
           "prefix_chars bigint, middle_chars bigint, output binary, restored binary")
_RESULT = ("doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary, "
           "restored binary")


class _Whole:
    """Collects a text with the interface of a digest."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.update = self.parts.append

    def digest(self) -> bytes:
        return b"".join(self.parts)


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text end: a word with the white space before it; white space at the end is a unit too."""
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    return np.append(np.flatnonzero(~blank[:-1] & blank[1:]) + 1, len(codes)) if len(codes) else np.zeros(0, int)


def plan(doc_id: int | None, text: bytes, n: int, seed: int, share: int, spm_share: int) -> tuple[str, int, int]:
    """Form, units before the middle and units before the suffix, drawn from the id alone."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or h[2] % 100 >= share or any(mark in text for mark in (PREFIX, MIDDLE, SUFFIX)):
        return "plain", 0, 0
    return ("spm" if h[3] % 100 < spm_share else "psm"), *sorted((h[0] % (n + 1), h[1] % (n + 1)))


def _characters(text: bytes) -> int:
    return len(text.decode())


def _chunks(text: bytes, ends: np.ndarray, begin: int, end: int) -> Iterator[bytes]:
    """``text[begin:end]``, cut behind units into chunks of about ``CHUNK`` bytes."""
    marks = ends[np.searchsorted(ends, np.arange(begin + CHUNK, end, CHUNK))]
    edges = np.unique(np.minimum([begin, *marks, end], end)).tolist()
    yield from (text[i:j] for i, j in zip(edges, edges[1:]))


def _take_apart(new_text, seed: int, share: int, spm_share: int):
    """A head record per document at place 0, then its marks and chunks in output order; plain texts are done at once."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, key), same in groupby(rows, key=itemgetter(0, 1)):
            (*_, text), copies = next(same), 1 + sum(1 for _ in same)
            text = (text or "").encode()
            ends = unit_ends(text)
            form, *cuts = plan(doc_id, text, len(ends), seed, share, spm_share)
            if form == "plain":
                whole = new_text()
                whole.update(text)
                yield doc_id, key, 0, None, copies, len(ends), form, None, None, whole.digest(), whole.digest()
                continue
            edges = [0, *(int(ends[c - 1]) if c else 0 for c in cuts), len(text)]
            yield (doc_id, key, 0, None, copies, len(ends), form, _characters(text[:edges[1]]),
                   _characters(text[edges[1]:edges[2]]), None, None)
            place = 0
            for mark, segment in FORMS[form]:
                for content in (mark, *_chunks(text, ends, edges[segment], edges[segment + 1])):
                    place += 1
                    yield doc_id, key, place, content, *[None] * 7
    return run


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int, Iterator[tuple[int, bytes]]]]:
    """Head record, number of equal rows, and places and chunks of each document; chunks of equal rows come once."""
    for _, group in groupby(rows, key=itemgetter(0, 1)):
        heads: Counter = Counter()
        pending = None
        for row in group:
            if row[2]:
                pending = row
                break
            heads[(*row[:4], None, *row[5:])] += row[4]
        (head, copies), = heads.items()

        def chunks(pending=pending, group=group) -> Iterator[tuple[int, bytes]]:
            last = None
            for row in chain([pending], group) if pending else ():
                if row[2] != last:
                    last = row[2]
                    yield last, row[3]

        yield head, copies, chunks()


def _put_together(new_text):
    """Documents in output order: their outputs, and their chunks with their places in the original."""
    segments = {mark: segment for mark, segment in FORMS["psm"]}

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, copies, chunks in _documents(rows):
            output, segment = new_text(), None
            for place, content in chunks:
                output.update(content)
                if content in segments:
                    segment = segments[content]
                else:
                    yield *head[:2], (segment + 1) << 40 | place, content, *[None] * 7
            done = head[-2:] if head[6] == "plain" else (output.digest(), None)
            yield *head[:4], copies, *head[5:9], *done
    return run


def _restore(new_text):
    """Documents in original order: their results, once for each equal row."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, copies, chunks in _documents(rows):
            restored = new_text()
            for _, content in chunks:
                restored.update(content)
            done = head[-2:] if head[6] == "plain" else (head[-2], restored.digest())
            for _ in range(copies):
                yield head[0], *head[5:9], *done
    return run


def fill_in_middle(docs: DataFrame, share: int = 50, spm_share: int = 80, seed: int = 42,
                   digest_only: bool = False) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output, restored`` of every row.

    ``n`` counts the units of a text. ``share`` percent of the texts are
    rearranged, ``spm_share`` percent of these with the suffix first
    (``spm``), the others with the prefix first (``psm``). All others stay as
    they are (``plain``): null and empty texts too, and texts that hold a
    mark. ``output`` is the UTF-8 result and ``restored`` the text rebuilt from
    it; with ``digest_only`` both are SHA-256 digests, and no text is held
    whole after it was cut. Null ids draw as an empty id; repeated rows get
    equal results; other columns are ignored.
    """
    new_text = hashlib.sha256 if digest_only else _Whole
    source = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_key"), "text")
    order = ["doc_id", "text_key", "place"]
    cut = map_rows(source, _RECORD, _take_apart(new_text, seed, share, spm_share))
    sorted_out = cut.repartition("doc_id", "text_key").sortWithinPartitions(*order)
    placed = map_rows(sorted_out, _RECORD, _put_together(new_text)).sortWithinPartitions(*order)
    return map_rows(placed, _RESULT, _restore(new_text))
