"""Plain Python versions of the corpus operators, for small tables only."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit")]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def token_targets(rows: list[tuple[str | None, int]]) -> dict:
    """Source -> (tokens, target) for weights 1, 2, 3, ... and a cap of three times the source's tokens."""
    sizes: Counter = Counter()
    for source, n in rows:
        sizes[source] += n
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped: set = set()
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = left / (sum(weight[s] for s in free) or 1)
        more = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not more:
            return {s: (sizes[s], 3.0 * sizes[s] if s in capped else level * weight[s]) for s in order}
        capped |= more


def quality(text: str | None) -> tuple:
    """(words, characters in words, symbols, repeated lines, words in repeated windows, fails the base rule)."""
    w = words(text)
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(w) < 10 or 100 * len(covered) > 20 * len(w))


def licenses(text: str | None) -> tuple:
    """(words, phrase places, first and last start, labels of the phrases)."""
    w = LICENSE_WORD.findall((text or "").translate(LOWER))
    at = [(i, label) for i in range(len(w)) for p, label in PHRASES if w[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return (len(w), len(at), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in at})))


def secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and long hexadecimal runs, in that order of kinds."""
    text, found = text or "", []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def fingerprint(text: str | None) -> int:
    w = words((text or "").translate(LOWER))
    if not w:
        return 0
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], prints: list[int], radius: int = 3) -> dict[int, int]:
    """Smallest id reachable over links of at most ``radius`` differing bits."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, p in zip(ids, prints):
        for j, q in zip(ids, prints):
            if (p ^ q).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def exact_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """Id -> (id that stays, group size, stays, digest of the normalised text)."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


def repeats(rows: list[tuple[int, str | None]], width: int = 100) -> dict[int, tuple]:
    """Id -> (bytes, removed bytes, removed runs, digest of the rest); a string's first place stays."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - width + 1):
            s = data[p:p + width]
            if s in seen:
                gone[p:p + width] = b"\1" * width
            seen.add(s)
        runs = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out

def moved(doc_id, text: str | None) -> tuple:
    """(units, form, characters of prefix and middle, output) of a text rearranged for filling in the middle."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def shared_lines(rows: list[tuple[int, str | None]], least: int = 5) -> dict[int, tuple]:
    """Id -> (lines, dropped lines, the rest) without long lines of ``least`` documents, the largest id apart."""
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < least or max(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def resampled(rows: list[tuple[int, str | None]], target: list[str], percent: int = 25) -> dict[int, tuple]:
    """Id -> (features, weight, score, rank) of documents drawn for their likeness to ``target``."""
    def features(text):
        w = LICENSE_WORD.findall((text or "").translate(LOWER))
        return [zlib.crc32(f.encode()) % 10_000 for f in [*w, *(f"{a} {b}" for a, b in zip(w, w[1:]))]], len(w)

    found = {i: features(text) for i, text in rows}
    s, t = Counter(b for f, _ in found.values() for b in f), Counter(b for x in target for b in features(x)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 10_000) / ((s[b] + 1) * (sum(t.values()) + 10_000))))
    gains = {b: gain(b) for b in s}
    out = {}
    for i, (f, _) in found.items():
        weight = sum(gains[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i, (_, n) in found.items() if n >= 20), key=lambda i: (-out[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(able[:percent * len(able) // 100])}
    return {i: (*x, rank.get(i)) for i, x in out.items()}
