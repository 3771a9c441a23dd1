"""Plan the packing of many lengths into few sequences from their histogram alone.

The work depends on the number of different lengths, not on the number of
documents: lengths are placed in runs of equal ones, over runs of equally
filled sequences.
"""

from __future__ import annotations

import numpy as np

#: Groups of equal cardinality into which the large lengths are divided.
GROUPS = 96
#: Lengths above this share of a sequence are large.
LARGE = 0.45


def group_lengths(counts: np.ndarray, least: int, groups: int = GROUPS) -> list[list[list[int]]]:
    """Lengths from ``least`` up, longest first, in groups of (nearly) equal cardinality: lists of [length, count]."""
    size = max(1, -(-int(counts[least:].sum()) // groups))
    made: list[list[list[int]]] = [[]]
    room = size
    for length in range(len(counts) - 1, least - 1, -1):
        left = int(counts[length])
        while left:
            if not room:
                made.append([])
                room = size
            take = min(left, room)
            made[-1].append([length, take])
            left -= take
            room -= take
    return [g for g in made if g]


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size goes into one sequence so that the total worth is largest."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        best[room], last[room] = best[room - 1], last[room - 1] if last[room - 1] < 0 else -2
        fit = np.flatnonzero(sizes <= room)
        value = best[room - sizes[fit]] + worth[fit]
        if value.max() > best[room] + 1e-12:
            best[room], last[room] = value.max(), fit[value.argmax()]
    chosen, room = np.zeros(len(sizes)), capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            chosen[last[room]] += 1
            room -= int(sizes[last[room]])
    return chosen


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (one a column) and how many sequences use each, for the fewest sequences in all.

    Solves the linear relaxation: starts with one size per configuration and
    brings in the configuration that the current prices make most worthwhile.
    """
    table = np.diag((capacity // sizes).astype(float))
    for _ in range(40 * len(sizes)):
        amount = np.linalg.solve(table, demand)
        new = best_configuration(sizes, np.linalg.solve(table.T, np.ones(len(sizes))), capacity)
        if np.linalg.solve(table.T, np.ones(len(sizes))) @ new <= 1 + 1e-9:
            break
        change = np.linalg.solve(table, new)
        ratio = np.where(change > 1e-9, np.maximum(amount, 0) / np.where(change > 1e-9, change, 1), np.inf)
        table[:, ratio.argmin()] = new
    return table, np.maximum(np.linalg.solve(table, demand), 0)


def plan(counts: np.ndarray, large: float = LARGE, groups: int = GROUPS) -> np.ndarray:
    """Where documents go: rows (length, first rank, count, first sequence, offset).

    ``counts[n]`` is the number of documents of length n; the last index is
    the capacity. The documents of a length are ranked from 0, and rank
    ``first rank + i`` goes to sequence ``first sequence + i`` at ``offset``.

    Large lengths are rounded up to the longest of their group, and the best
    configurations of these few sizes are filled with the actual documents,
    longest first. What whole numbers leave over and the small lengths go, in
    descending order, where they leave the least room.
    """
    capacity = len(counts) - 1
    waiting = counts.astype(np.int64).copy()
    rank = np.zeros(capacity + 1, np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    used = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        rows.append((length, int(rank[length]), count, sequence, offset))
        rank[length] += count
        waiting[length] -= count

    grouped = group_lengths(counts, int(capacity * large) + 1, groups)
    if grouped:
        merged: dict[int, list[list[int]]] = {}
        for group in grouped:
            merged.setdefault(group[0][0], []).extend(group)
        sizes = np.array(list(merged))
        demand = np.array([sum(n for _, n in g) for g in merged.values()], float)
        table, amounts = configurations(sizes, demand, capacity)
        for chosen, amount in zip(table.T, np.floor(amounts + 1e-6).astype(int), strict=True):
            open_ = [(used, int(amount), 0)] if amount else []
            used += int(amount)
            for size in np.repeat(sizes, chosen.astype(int)):
                left, stock = [], merged[int(size)]
                for start, many, filled in open_:
                    while many and stock:
                        take = min(many, stock[0][1])
                        put(stock[0][0], take, start, filled)
                        left.append((start, take, filled + stock[0][0]))
                        stock[0][1] -= take
                        if not stock[0][1]:
                            stock.pop(0)
                        start, many = start + take, many - take
                    if many:
                        left.append((start, many, filled))
                open_ = left
            for start, many, filled in open_:
                free[capacity - filled].append((start, many))

    for length in range(capacity, 0, -1):
        while waiting[length]:
            room = next((r for r in range(length, capacity + 1) if free[r]), 0)
            if not room:
                many = -(-int(waiting[length]) // (capacity // length))
                free[capacity].append((used, many))
                used, room = used + many, capacity
            start, many = free[room].pop()
            take = min(many, int(waiting[length]))
            put(length, take, start, capacity - room)
            free[room - length].append((start, take))
            if take < many:
                free[room].append((start + take, many - take))
    return np.array(rows, np.int64).reshape(-1, 5)
