"""Removal of repeated passages, by matching windows through their leaders.

A byte goes if a string of ``width`` bytes around it also starts earlier in
the corpus. Comparing every such window would move many times the corpus. But
each window has a leader, its 32-gram with the smallest hash, which depends on
the window's content alone. Equal windows therefore have equal leaders at equal
distances, neighbouring windows mostly share theirs, and about one leader in 36
bytes stands for all windows. Equal content is told by two 64-bit hashes.

1. Leaders are dealt by their 32-gram, together with a fingerprint of the
   stretch of windows they lead. A stretch that occurred before in whole goes.
2. Stretches whose leader has company in other surroundings are compared
   window by window; only these take their bytes along.
3. The stretches to remove are brought to their documents.

A passage that very many documents quote has a leader that would send a row per
document to one task. Each task therefore counts the leaders it has met; from
some number on it sends a leader once, marked as crowded, and the windows of
all its stretches are dealt one by one.

Spark's shuffles and sorts are the external memory of all three steps: a task
holds one batch of rows and the group that it ends in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import by_bytes, map_columns, text_bytes
from tessera.session import new_work_dir
from tessera.storage import materialize

WIDTH = 100
GRAM = 32
#: Leaders with more surroundings than this have their windows dealt one by one.
CROWD = 500
#: So have leaders that one task meets more often than this, beyond what chance brings to a counter.
CROWD_IN_TASK = 16
_COUNTERS = 1 << 20
#: What is known of a stretch: it goes, is open, is in a crowd, or is open and tells that its leader is crowded.
GONE, OPEN, CROWDED, HERALD = range(4)
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_MIX = _RANDOM.integers(0, 1 << 64, 16, dtype=np.uint64) | np.uint64(1)

_PLACE = "doc bigint, text_key bigint, first bigint, n bigint"


def _window_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-byte window and of every 32-gram of ``data``."""
    level, size, n = _BYTE[data], 1, len(data) - width + 1
    window, at = np.zeros(n, np.uint64), 0
    gram = level
    for k in range(width.bit_length()):
        if width & size:
            window = window * _MIX[k] + level[at:at + n]
            at += size
        if size == GRAM:
            gram = level
        if 2 * size <= width:
            level = level[:-size] * _MIX[8 + k] + level[size:]
        size *= 2
    gram = (gram ^ (gram >> np.uint64(29))) * _MIX[7]
    return window ^ (window >> np.uint64(31)), gram ^ (gram >> np.uint64(32))


def _gram_sums(gram: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of the 32-gram hashes from ``begin`` to before ``end``: a second fingerprint of the same bytes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(gram, dtype=np.uint64)])
    return (total[end] - total[begin]).view(np.int64)


def _stretches(texts: list[bytes], width: int) -> dict[str, np.ndarray]:
    """Leader, two fingerprints, text number, first window and number of windows of every stretch of the texts.

    A stretch ends where its leader leaves the window, so it is shorter than a
    window, and its first and last window together cover all of its bytes.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - width + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("leader", "surroundings", "check", "text", "first", "n")}
    window, gram = _window_hashes(data, width)
    least, reach, span = gram, 1, width - GRAM + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[span - reach:span - reach + n])
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    whole = np.arange(n) + width <= (begins + sizes)[owner]
    left_behind = gram[:n - 1] == least[:-1]  # the next window has a new leader, if perhaps an equal one
    first = np.flatnonzero(np.concatenate([[True], left_behind | (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
                                           | (owner[1:] != owner[:-1])]))
    count = np.diff(np.append(first, n))
    first, count = first[whole[first]], count[whole[first]]
    mark = (window[first] * _MIX[5] + window[first + count - 1]) * _MIX[6] + count.astype(np.uint64)
    text = owner[first]
    return {"leader": least[first].view(np.int64), "surroundings": mark.view(np.int64),
            "check": _gram_sums(gram, first, first + count - 1 + span), "text": text, "first": first - begins[text], "n": count}


def _later(*keys: np.ndarray, place: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which rows have the same ``keys`` as a row of an earlier ``place`` (doc, text key, position)."""
    if not len(keys[0]):
        return np.zeros(0, bool)
    order = np.lexsort((*place[::-1], *keys[::-1]))
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    same = np.ones(len(order), bool)
    for part in place:
        same &= part[order] == part[order[head]]
    out = np.empty(len(order), bool)
    out[order] = ~same
    return out


def _leaders(docs: DataFrame, width: int) -> DataFrame:
    """One row per stretch, dealt by ``cell``: the leader, or anything for rows that need not meet others."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        met, announced = np.zeros(_COUNTERS, np.int64), set()
        for b in batches:
            texts, doc, key = text_bytes(b["text"]), b["doc"].to_numpy(), b["text_key"].to_numpy()
            for part in by_bytes(texts):
                s = _stretches(texts[part], width)
                number, leader = s.pop("text") + part.start, s.pop("leader")
                s |= {"doc": doc[number], "text_key": key[number]}
                gone = _later(leader, s["surroundings"], s["check"], place=(s["doc"], s["text_key"], s["first"]))
                counter = leader & (_COUNTERS - 1)
                met += np.bincount(counter[~gone], minlength=_COUNTERS)
                crowded = np.flatnonzero(~gone & (met[counter] > CROWD_IN_TASK + 4 * met.mean()))
                state = np.where(gone, GONE, OPEN)
                state[crowded] = CROWDED
                for one, at in zip(*(x.tolist() for x in np.unique(leader[crowded], return_index=True))):
                    if one not in announced:
                        announced.add(one)
                        state[crowded[at]] = HERALD
                alone = (state == GONE) | (state == CROWDED)
                yield s | {"state": state.astype(np.int8), "cell": np.where(alone, s["surroundings"] ^ s["first"], leader)}

    return map_columns(docs, _PLACE + ", cell bigint, surroundings bigint, check bigint, state tinyint", run)


def _whole_groups(batches: Iterator[dict]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of a partition sorted by ``cell``, in parts that never split a cell."""
    held: list[dict[str, np.ndarray]] = []
    join = lambda parts: {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    for b in batches:
        rows = {k: v.to_numpy(zero_copy_only=False) for k, v in b.items()}
        cell = rows["cell"]
        last = int(np.searchsorted(cell, cell[-1]))
        if held and (last or held[0]["cell"][0] != cell[0]):
            yield join([*held, {k: v[:last] for k, v in rows.items()}])
            held = []
        elif last:
            yield {k: v[:last] for k, v in rows.items()}
        held.append({k: v[last:] for k, v in rows.items()})
    if held:
        yield join(held)


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def _settle_stretches(batches: Iterator[dict]) -> Iterator[dict]:
    """Stretches to remove, to compare by window and to compare in a crowd; those without company are left out."""
    for rows in _whole_groups(batches):
        state, live = rows["state"], np.flatnonzero((rows["state"] == OPEN) | (rows["state"] == HERALD))
        cell, surroundings, check, *place = (rows[k][live] for k in ("cell", "surroundings", "check", "doc", "text_key", "first"))
        gone = _later(cell, surroundings, check, place=tuple(place))
        _, group = np.unique(cell, return_inverse=True)
        size = len(group) and group.max() + 1
        company = np.bincount(group[~gone], minlength=size)[group]
        told = np.bincount(group[state[live] == HERALD], minlength=size)[group] > 0
        state = state.copy()
        state[live] = np.where(gone, GONE, np.where(told | (company > CROWD), CROWDED, OPEN))
        use = np.ones(len(state), bool)
        use[live] = gone | told | (company > 1)
        yield {k: rows[k][use] for k in ("doc", "text_key", "first", "n", "cell")} | {"state": state[use]}


def _windows(rows: dict[str, np.ndarray], width: int) -> dict[str, np.ndarray]:
    """Both hashes (``cell`` and ``check``) and the place of every window of stretches with their ``content``."""
    n = rows["n"]
    window, gram = _window_hashes(np.frombuffer(b"".join(rows["content"]), np.uint8), width)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    size = n + width - 1
    at = np.repeat(np.cumsum(size) - size, n) + nth
    return {"cell": window[at].view(np.int64), "check": _gram_sums(gram, at, at + width - GRAM + 1),
            "doc": np.repeat(rows["doc"], n), "text_key": np.repeat(rows["text_key"], n), "first": np.repeat(rows["first"], n) + nth}


def _runs(doc: np.ndarray, text_key: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Neighbouring windows as stretches."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]) | (first[1:] != first[:-1] + 1)
    at = np.flatnonzero(new)
    return {"doc": doc[at], "text_key": text_key[at], "first": first[at], "n": np.diff(np.append(at, len(doc)))}


def _open_windows(width: int):
    """Stretches to compare with their bytes, and single windows of crowds, dealt by their own hash.

    Windows that the same batch has at an earlier place are settled here; they have a null ``content``.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows: dict[int, list] = {OPEN: [], CROWDED: []}
            for doc, key, text, stretches in zip(b["doc"].to_pylist(), b["text_key"].to_pylist(),
                                                 text_bytes(b["text"]), b["stretches"].to_pylist()):
                for s in stretches:
                    content = text[s["first"]:s["first"] + s["n"] - 1 + width]
                    rows[s["state"]].append((doc, key, s["first"], s["n"], s["cell"], content))
            names = "doc", "text_key", "first", "n", "cell", "content"
            if rows[OPEN]:
                yield dict(zip(names, zip(*rows[OPEN]))) | {"check": np.zeros(len(rows[OPEN]), np.int64)}
            for part in by_bytes([r[-1] for r in rows[CROWDED]]):
                *numbers, content = zip(*rows[CROWDED][part])
                w = _windows(dict(zip(names, map(np.array, numbers))) | {"content": content}, width)
                gone = _later(w["cell"], w["check"], place=(w["doc"], w["text_key"], w["first"]))
                settled = _runs(*(w[k][gone] for k in ("doc", "text_key", "first")))
                left = {k: v[~gone] for k, v in w.items()}
                yield settled | {"cell": settled["doc"] ^ settled["first"], "check": settled["n"],
                                 "content": [None] * len(settled["n"])}
                yield left | {"n": np.ones(len(left["doc"]), np.int64), "content": [b""] * len(left["doc"])}

    return run


def _settle_windows(width: int):
    """Windows that occurred before, as stretches."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for rows in _whole_groups(batches):
            settled = np.array([c is None for c in rows["content"]], bool)
            yield {k: rows[k][settled] for k in ("doc", "text_key", "first", "n")}
            whole = np.array([bool(c) for c in rows["content"]], bool)
            single = ~settled & ~whole
            found = {k: rows[k][single] for k in ("cell", "check", "doc", "text_key", "first")}
            if whole.any():
                opened = _windows({k: v[whole] for k, v in rows.items()}, width)
                found = {k: np.concatenate([v, opened[k]]) for k, v in found.items()}
            gone = _later(found["cell"], found["check"], place=(found["doc"], found["text_key"], found["first"]))
            yield _runs(*(found[k][gone] for k in ("doc", "text_key", "first")))

    return run


def _cut(width: int):
    """Bytes, removed bytes, removed runs and the rest of each text."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = []
            for text, stretches in zip(text_bytes(b["text"]), b["stretches"].to_pylist()):
                edge, kept, spans, at = 0, [], [], 0
                for s in sorted(stretches or [], key=lambda s: s["first"]):
                    end = s["first"] + s["n"] - 1 + width
                    if spans and s["first"] <= edge:
                        spans[-1][1] = edge = max(edge, end)
                    else:
                        spans.append([s["first"], end])
                        edge = end
                for begin, end in spans:
                    kept.append(text[at:begin])
                    at = end
                rest = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(rest), [{"start": i, "end": j} for i, j in spans], rest))
            yield b | dict(zip(("n_bytes", "n_removed", "spans", "rest"), zip(*rows)))

    return run


def remove_repeats(docs: DataFrame, width: int = WIDTH, digest_only: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``rest`` of each row.

    ``spans`` are the removed byte runs of the UTF-8 text, as start and end;
    ``rest`` are the remaining bytes joined (their SHA-256 with
    ``digest_only``). Earlier means a smaller ``doc_id`` (null is smallest),
    then an earlier start. Rows with equal id and text count as one document
    and get equal results; rows with equal id and other texts have a fixed
    order. Null counts as empty; texts shorter than ``width`` stay whole.
    """
    spark = docs.sparkSession
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("text_key"))
    source = placed.select("doc", "text_key", "text")
    state = _PLACE + ", cell bigint, state tinyint"
    stretches = materialize(map_columns(_dealt(_leaders(source, width)), state, _settle_stretches),
                            new_work_dir(spark, "repeat-stretches"))
    listed = lambda rows, *names: rows.groupBy("doc", "text_key").agg(F.collect_list(F.struct(*names)).alias("stretches"))
    waiting = listed(stretches.filter(F.col("state") != GONE), "first", "n", "cell", "state")
    windows = map_columns(source.join(waiting, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"]),
                          _PLACE + ", cell bigint, check bigint, content binary", _open_windows(width))
    more = map_columns(_dealt(windows), _PLACE, _settle_windows(width))
    gone = materialize(stretches.filter(F.col("state") == GONE).select("doc", "text_key", "first", "n").unionByName(more),
                       new_work_dir(spark, "repeat-removals"))
    joined = placed.join(listed(gone, "first", "n"), ["doc", "text_key"], "left").select("doc_id", "text", "stretches")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, rest binary"
    cut = _cut(width)

    def finish(batches: Iterator[dict]) -> Iterator[dict]:
        for out in cut(batches):
            yield out | {"rest": [hashlib.sha256(r).digest() for r in out["rest"]]} if digest_only else out

    return map_columns(joined, schema, finish)
