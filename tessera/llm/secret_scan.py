"""Scans for passwords, keys and tokens in texts.

The patterns of all rules are one automaton, which reads all texts in one pass
over their bytes and reports where matches begin to end. From there a rule's
own small automata walk back to the start of the match and on to its end; only
then are lengths checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from tessera.llm.automaton import Automaton
from tessera.llm.tables import by_bytes, map_columns


class Rule(NamedTuple):
    """A place of ``pattern`` counts if at least ``least`` characters follow its longest beginning that fits ``head``."""

    kind: str
    pattern: str
    least: int = 0
    head: str = ""
    any_case: bool = False


_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\ *[:=]\ *["']?"""

#: Long runs of hexadecimal digits are counted in the pattern, as nearly every word has a short one.
RULES = [
    Rule("assign", _NAMED + r"[A-Za-z0-9+/_.=-]+", 6, _NAMED, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]


class Matcher:
    """One rule's automata: for searching, from a match's end to its start, from its start to its end, and for its head."""

    def __init__(self, rule: Rule) -> None:
        one = [(rule.pattern, rule.any_case)]
        self.rule, self.search = rule, Automaton(one)
        self.back, self.on = Automaton(one, search=False, backwards=True), Automaton(one, search=False)
        self.head = Automaton([(rule.head, rule.any_case)], search=False) if rule.head else None

    def places(self, text: bytes, ends: list[int]) -> Iterator[tuple[int, int]]:
        """Leftmost matches that don't overlap, given where matches begin to end.

        A match can lie within, or start in, the one before. So from the start
        of each find the search begins anew behind the last match, as long as the
        find goes on.
        """
        rows, first_end, done, read = self.search.by_byte, self.search.first_end, 0, 0
        for end in ends:
            if end < read:
                continue
            i = self.back.furthest(text, end + 1, 0)
            whole = fresh = 0
            while i < len(text):
                whole = rows[whole][text[i]]
                if i >= done:
                    fresh = rows[fresh][text[i]]
                    if fresh >= first_end:
                        start = self.back.furthest(text, i + 1, done)
                        done, fresh = self.on.furthest(text, start, len(text)), 0
                        head = self.head.furthest(text, start, done) if self.head else start
                        if done - head >= self.rule.least:
                            yield start, done
                i += 1
                if i > end and whole < first_end:
                    break
            read = i


class Scanner:
    """All rules together."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.all, self.each = Automaton([(r.pattern, r.any_case) for r in rules]), [Matcher(r) for r in rules]

    def find(self, texts: list[str]) -> list[list[dict]]:
        """For each text its secrets as ``kind``, ``start`` and ``end`` (characters), by start and then order of rules."""
        out: list[list[dict]] = [[] for _ in texts]
        for part in by_bytes(texts):
            data = [t.encode() for t in texts[part]]
            ends: dict[tuple[int, int], list[int]] = {}
            for number, place, bits in zip(*(x.tolist() for x in self.all.scan(data))):
                for k in range(len(self.each)):
                    if bits >> k & 1:
                        ends.setdefault((number, k), []).append(place)
            found: dict[int, list] = {}
            for (number, k), places in ends.items():
                found.setdefault(number, []).extend((i, k, j) for i, j in self.each[k].places(data[number], places))
            for number, spans in found.items():
                text, at, chars, characters = data[number], 0, 0, {}
                for edge in sorted({x for i, _, j in spans for x in (i, j)}):
                    chars += len(text[at:edge].decode())
                    at, characters[edge] = edge, chars
                out[part.start + number] = [{"kind": self.each[k].rule.kind, "start": characters[i], "end": characters[j]}
                                            for i, k, j in sorted(spans)]
        return out


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = tuple(RULES)) -> Scanner:
    """The compiled rules; all eight take some seconds, so they are compiled once and sent to the executors."""
    return Scanner(rules)


def scan(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start and end, for each row.

    Null and empty texts have no secrets; repeated rows are scanned
    separately; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scanner(tuple(rules)))

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            yield {"doc_id": b["doc_id"], "secrets": shared.value.find([t or "" for t in b["text"].to_pylist()])}

    return map_columns(docs.select("doc_id", "text"),
                       "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>", run)
