"""Bin packing of item lengths known only as counts per length.

However many items there are, a histogram over a small range of whole lengths
describes them, and a packing is a list of *runs*: how many bins hold the same
lengths. The scheme is linear grouping: large items are sorted and cut into
groups of equally many items, each counted with its group's largest length;
with so few sizes, column generation finds the best mix of bin configurations.
The real items then take their group's places, which frees some room, and all
other items go where they fit best.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """``bins`` equal bins, each holding ``(length, how many)`` in this order."""

    bins: int
    items: tuple[tuple[int, int], ...]


def _best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations of ``sizes`` and how often to use each, for the fewest bins (fractions allowed).

    Simplex steps on the covering program; the next configuration is the
    knapsack of highest price.
    """
    n = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    most = int(capacity // sizes.min())
    for _ in range(50 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        worth, picks = np.zeros(capacity + 1), []
        for _ in range(most):
            options = np.full((n, capacity + 1), -np.inf)
            for i, size in enumerate(sizes):
                options[i, size:] = worth[:capacity + 1 - size] + price[i]
            best = options.argmax(axis=0)
            better = options.max(axis=0) > worth + 1e-12
            picks.append(np.where(better, best, -1))
            worth = np.where(better, options.max(axis=0), worth)
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        step, level = np.linalg.solve(basis, column), np.linalg.solve(basis, counts)
        ratio = np.where(step > 1e-9, level / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    level = np.linalg.solve(basis, counts)
    return [(basis[:, i].astype(int), float(x)) for i, x in enumerate(level) if x > 0]


class _Queue:
    """Items in falling order of length, as ``[length, count]``."""

    def __init__(self, parts: list[list[int]]) -> None:
        self.parts = parts[::-1]

    def take(self, count: int) -> list[tuple[int, int]]:
        out = []
        while count and self.parts:
            length, there = self.parts[-1]
            used = min(count, there)
            out.append((length, used))
            self.parts[-1][1] -= used
            if used == there:
                self.parts.pop()
            count -= used
        return out


def _large_runs(histogram: np.ndarray, capacity: int, large: int, groups: int) -> list[Run]:
    """Bins of large items only; what rounding leaves over stays in ``histogram``."""
    lengths = np.flatnonzero(histogram)[::-1]
    lengths = lengths[lengths >= large]
    total = int(histogram[lengths].sum())
    if not total:
        return []
    share, queues, room = -(-total // groups), [], 0
    for length in lengths.tolist():
        left = int(histogram[length])
        while left:
            if not room:
                queues.append([])
                room = share
            used = min(left, room)
            queues[-1].append([length, used])
            left, room = left - used, room - used
    merged: dict[int, list] = {}
    for parts in queues:
        merged.setdefault(parts[0][0], []).extend(parts)
    sizes = np.array(list(merged))
    counts = np.array([sum(n for _, n in parts) for parts in merged.values()], float)
    waiting, runs = [_Queue(parts) for parts in merged.values()], []
    for configuration, often in _best_configurations(sizes, counts, capacity):
        bins = int(often + 1e-9)
        places = [waiting[g].take(bins) for g in np.repeat(np.arange(len(sizes)), configuration)]
        bins = min([bins, *(sum(n for _, n in p) for p in places)])
        ends = sorted({int(e) for p in places for e in np.cumsum([n for _, n in p]) if e <= bins})
        for begin, end in zip([0, *ends], ends):
            items = [p[int(np.searchsorted(np.cumsum([n for _, n in p]), begin, side="right"))][0] for p in places]
            runs.append(Run(end - begin, tuple((x, items.count(x)) for x in dict.fromkeys(items))))
            for x in items:
                histogram[x] -= end - begin
    return runs


def pack(histogram: np.ndarray, capacity: int, groups: int = 48) -> list[Run]:
    """Pack ``histogram[length]`` items of every length up to ``capacity`` into few bins.

    Rounding wastes room only where too few small items are left to fill it,
    so several bounds between large and small are tried and the best packing
    stays. The number of runs depends on the capacity alone.
    """
    tried = [_packed(np.array(histogram, np.int64), capacity, int(share * capacity) + 1, groups)
             for share in (0.5, 0.4, 0.33)]
    return min(tried, key=lambda runs: sum(run.bins for run in runs))


def _packed(left: np.ndarray, capacity: int, large: int, groups: int) -> list[Run]:
    """Large items by configurations, the rest by best fit in falling order of length."""
    open_runs: dict[int, list[Run]] = {}
    for run in _large_runs(left, capacity, large, groups):
        open_runs.setdefault(capacity - sum(x * n for x, n in run.items), []).append(run)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = min((r for r, runs in open_runs.items() if r >= length and runs), default=None)
            run = open_runs[room].pop() if room is not None else Run(count, ())
            room = capacity if room is None else room
            each = min(room // length, count)
            used = min(run.bins, count // each)
            if used < run.bins and run.items:
                open_runs[room].append(Run(run.bins - used, run.items))
            open_runs.setdefault(room - each * length, []).append(Run(used, (*run.items, (length, each))))
            count -= used * each
    return [run for runs in open_runs.values() for run in runs if run.bins]
