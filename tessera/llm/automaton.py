"""Many patterns as one deterministic automaton over bytes.

Patterns know literals, ``\\`` escapes, classes, groups, ``|`` and the repeats
``? * + {n} {n,}``, and never match a line feed. Their common automaton comes
from subset construction and is minimised by refining state classes. It reads
all texts in one pass and tells where matches begin to end. Automata of single
patterns, read forwards or backwards, then give a match its bounds.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: With fewer parts left to read, they are read one after the other.
FEW = 16


class _Builder:
    """Thompson construction; fragments are ``(first state, last state)``."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def one_of(self, allowed: frozenset) -> tuple[int, int]:
        a, b = self.state(), self.state()
        self.moves[a] = allowed, b
        return a, b

    def build(self, node: tuple) -> tuple[int, int]:
        kind, *args = node
        if kind == "set":
            return self.one_of(args[0])
        a, b = self.state(), self.state()
        if kind == "or":
            for x in args[0]:
                first, last = self.build(x)
                self.free[a].append(first)
                self.free[last].append(b)
        elif kind == "and":
            at = a
            for x in args[0]:
                first, last = self.build(x)
                self.free[at].append(first)
                at = last
            self.free[at].append(b)
        else:
            item, least, most = args
            at = a
            for _ in range(least):
                first, last = self.build(item)
                self.free[at].append(first)
                at = last
            if most is None:
                first, last = self.build(item)
                self.free[at].append(first)
                self.free[last].append(at)
            elif most > least:
                first, last = self.build(item)
                self.free[at].append(first)
                self.free[last].append(b)
            self.free[at].append(b)
        return a, b


def _parse(pattern: str, any_case: bool) -> tuple:
    at = 0

    def folded(codes: set[int]) -> frozenset:
        both = {c ^ 32 for c in codes if chr(c).isalpha()} if any_case else set()
        return frozenset(codes | both)

    def character() -> int:
        nonlocal at
        at += pattern[at] == "\\"
        at += 1
        return ord(pattern[at - 1])

    def bracket() -> frozenset:
        nonlocal at
        codes: set[int] = set()
        while pattern[at] != "]":
            low = high = character()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = character()
            codes |= set(range(low, high + 1))
        at += 1
        return folded(codes)

    def item() -> tuple:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            node = choice()
            at += 1
        elif pattern[at] == "[":
            at += 1
            node = "set", bracket()
        else:
            node = "set", folded({character()})
        while at < len(pattern) and pattern[at] in "?*+{":
            if pattern[at] == "{":
                end = pattern.index("}", at)
                least, _, most = pattern[at + 1:end].partition(",")
                bounds = int(least), None if "," in pattern[at:end] and not most else int(most or least)
                at = end
            else:
                bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}[pattern[at]]
            at += 1
            node = "repeat", node, *bounds
        return node

    def choice() -> tuple:
        nonlocal at
        options: list[list] = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append([])
            else:
                options[-1].append(item())
        return "or", [("and", x) for x in options]

    return choice()


def _turned(node: tuple) -> tuple:
    """The pattern that matches the same strings read backwards."""
    kind, *args = node
    if kind == "set":
        return node
    if kind == "repeat":
        return kind, _turned(args[0]), *args[1:]
    parts = [_turned(x) for x in args[0]]
    return kind, parts[::-1] if kind == "and" else parts


class Automaton:
    """Automaton of ``patterns``, given as ``(pattern, any_case)``.

    With ``search`` matches may start anywhere, otherwise only where reading
    starts; with ``backwards`` it reads from the end of a match to its start.
    ``byte_class`` maps bytes to columns of ``table``; ``ends[state]`` has a
    bit for each pattern that ends there. The start is state 0; states with
    ends come last, from ``first_end`` on.
    """

    def __init__(self, patterns: list[tuple[str, bool]], search: bool = True, backwards: bool = False) -> None:
        nfa = _Builder()
        parts = [nfa.build(_turned(node) if backwards else node) for node in (_parse(*p) for p in patterns)]
        final = {last: k for k, (_, last) in enumerate(parts)}
        signature: dict[tuple, int] = {}
        distinct = list(dict.fromkeys(m[0] for m in nfa.moves if m))
        self.byte_class = np.array([signature.setdefault(tuple(b in m for m in distinct), len(signature))
                                    for b in range(256)], np.uint8)
        sample = [int(np.argmax(self.byte_class == c)) for c in range(len(signature))]

        def closed(state: int) -> int:
            """Bits of the states reached without reading, as far as they matter."""
            todo, seen = [state], {state}
            while todo:
                for s in nfa.free[todo.pop()]:
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return sum(1 << s for s in seen if nfa.moves[s] or s in final)

        start = 0
        for first, _ in parts:
            start |= closed(first)
        readers = [sum(1 << s for s, m in enumerate(nfa.moves) if m and byte in m[0]) for byte in sample]
        after = {s: closed(m[1]) for s, m in enumerate(nfa.moves) if m}
        known: list[dict[int, int]] = [{} for _ in sample]
        number, rows, todo = {start: 0}, [], [start]
        for states in todo:
            row = []
            for c, readable in enumerate(readers):
                moving = states & readable
                if (target := known[c].get(moving)) is None:
                    target, left = start if search else 0, moving
                    while left:
                        lowest = left & -left
                        target |= after[lowest.bit_length() - 1]
                        left ^= lowest
                    known[c][moving] = target
                if target not in number:
                    number[target] = len(number)
                    todo.append(target)
                row.append(number[target])
            rows.append(row)
        ends = np.array([sum(1 << k for s, k in final.items() if states >> s & 1) for states in todo], np.int64)
        self.table, self.ends = self._minimised(np.array(rows), ends)
        self.backwards = backwards
        self.first_end = int(np.searchsorted(self.ends > 0, True))

    @staticmethod
    def _minimised(table: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge states that no continuation tells apart; the start comes first and states with ends last."""
        group = np.unique(ends, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        first = np.unique(group, return_index=True)[1]
        order = first[np.lexsort((first, first != first[group[0]], ends[first] > 0))]
        place = np.empty(len(first), np.int64)
        place[group[order]] = np.arange(len(first))
        return place[group[table[order]]], ends[order]

    @cached_property
    def settles(self) -> np.ndarray:
        """Whether two bytes, by their classes, lead from every state to the start, so that text can be cut behind them."""
        return np.array([[(self.table[row, c] == 0).all() for c in range(self.table.shape[1])] for row in self.table.T])

    @cached_property
    def by_class(self) -> list[list[int]]:
        """Next states by byte class, as lists."""
        return self.table.tolist()

    @cached_property
    def by_byte(self) -> list[list[int]]:
        """Next states by byte, as lists; for small automata."""
        return self.table[:, self.byte_class].tolist()

    @cached_property
    def dead(self) -> int:
        """The state that no match leaves, or -1."""
        stuck = np.flatnonzero((self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (self.ends == 0))
        return int(stuck[0]) if len(stuck) else -1

    def furthest(self, text: bytes, at: int, limit: int) -> int | None:
        """Where the longest match ends that starts at ``at`` and stays before (backwards: behind) ``limit``."""
        state, found, rows, dead = 0, None, self.by_byte, self.dead
        steps = range(at - 1, limit - 1, -1) if self.backwards else range(at, limit)
        for i in steps:
            state = rows[state][text[i]]
            if state >= self.first_end:
                found = i if self.backwards else i + 1
            elif state == dead:
                break
        return found

    def scan(self, texts: list[bytes], lanes: int = 8192) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text numbers, positions and pattern bits wherever patterns begin to end (again), in order.

        A position is that of the last byte read. All texts are read in one pass:
        they are cut where the automaton is at its start anyway into parts of
        similar length, and all parts advance by one byte at a time.
        """
        joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if not len(joined):
            return (np.zeros(0, np.int64),) * 3
        classes, width = self.byte_class[joined], self.table.shape[1]
        cuts = np.append(np.flatnonzero(self.settles[classes[:-1], classes[1:]]) + 2, len(joined))
        wanted = np.arange(0, len(joined), max(64, len(joined) // lanes))
        begin = np.unique(np.concatenate([[0], cuts[np.searchsorted(cuts, wanted)]]))
        begin = begin[begin < len(joined)]
        length = np.diff(np.append(begin, len(joined)))
        order = np.argsort(-length, kind="stable")
        at, length = begin[order], length[order]
        moves = (self.table * width).astype(np.int32).ravel()
        state, last = np.zeros(len(at), np.int32), self.first_end * width
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        together = int(np.searchsorted(-active, -FEW, side="left"))
        places, bits = [], []
        for step, n in enumerate(active[:together].tolist()):
            before, state = state[:n], moves[state[:n] + classes[at[:n] + step]]
            if state.max() >= last:
                new = self.ends[state // width] & ~self.ends[before // width]
                hit = np.flatnonzero(new)
                places.append(at[hit] + step)
                bits.append(new[hit])
        for lane in range(int(active[together]) if together < len(active) else 0):
            now, begin, end = int(state[lane]) // width, int(at[lane]) + together, int(at[lane] + length[lane])
            for i, c in enumerate(classes[begin:end].tobytes(), begin):
                before, now = now, self.by_class[now][c]
                if now >= self.first_end and (new := int(self.ends[now] & ~self.ends[before])):
                    places.append(np.array([i]))
                    bits.append(np.array([new]))
        if not places:
            return (np.zeros(0, np.int64),) * 3
        place, bit = np.concatenate(places), np.concatenate(bits)
        order = np.argsort(place)
        text_end = np.cumsum([len(t) + 1 for t in texts])
        text = np.searchsorted(text_end, place[order], side="right")
        return text, place[order] - np.append(0, text_end)[text], bit[order]
