"""Cut stock of one length into pieces of demanded sizes: a linear program solved by column generation."""

from __future__ import annotations

import numpy as np


def fillings(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity``, the most valuable filling (an unbounded knapsack) and a size in it.

    The second array holds the index of one size of that filling, or -1 where a unit stays empty.
    """
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(int(sizes[0]), capacity + 1):
        k = fitting[room]
        values = value[room - sizes[:k]] + worth[:k]
        j = int(values.argmax())
        if values[j] > value[room - 1]:
            value[room], choice[room] = values[j], j
        else:
            value[room] = value[room - 1]
    return value, choice


def greedy_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first plan: fill from the largest size down and use each pattern until one of its sizes is spent.

    Every pattern spends one size, so there are as many patterns as sizes, and they are independent.
    """
    patterns, times, left = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), demand.copy()
    open_sizes = list(range(len(sizes)))[::-1]
    for k in range(len(sizes)):
        room = capacity
        for j in open_sizes:
            if sizes[j] <= room:
                # No more of a size than the plan still has, unless it is the first.
                n = min(room // sizes[j], max(int(left[j]), room == capacity))
                patterns[j, k] = n
                room -= n * sizes[j]
                if not room:
                    break
        used = np.flatnonzero(patterns[:, k])
        uses = left[used] / patterns[used, k]
        spent, times[k] = used[uses.argmin()], uses.min()
        left = np.maximum(left - times[k] * patterns[:, k], 0)
        open_sizes.remove(spent)
    return patterns, times


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3,
          most_rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, fractions included, to meet ``demand`` exactly.

    Each round prices all patterns by the worth that the current plan gives to each size.  For
    every size, the best pattern with it may replace one of the plan.  The rounds end when no
    pattern is worth more than one stock by ``gap``, or after ``most_rounds``; any plan on the way
    meets the demand, later ones with less waste.
    """
    patterns, times = greedy_patterns(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns)
    for _ in range(most_rounds):
        worth = inverse.sum(0)
        value, choice = fillings(sizes, worth, capacity)
        if value[capacity] <= 1 + gap:
            break
        with_size = worth + value[capacity - sizes]
        for first in np.argsort(-with_size, kind="stable")[:(with_size > 1 + gap).sum()]:
            pattern, room = np.zeros(len(sizes)), capacity - int(sizes[first])
            pattern[first] = 1
            while room > 0:
                j = choice[room]
                pattern[j] += j >= 0
                room -= int(sizes[j]) if j >= 0 else 1
            if inverse.sum(0) @ pattern <= 1 + gap:
                continue
            change = inverse @ pattern
            grows = change > 1e-9
            ratios = np.where(grows, times / np.where(grows, change, 1), np.inf)
            out = int(ratios.argmin())
            step = ratios[out]
            times = np.maximum(times - step * change, 0)
            times[out] = step
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            patterns[:, out] = pattern
    return patterns, times


def rounded_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                 least_fill: float = 0.99) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """Whole numbers of uses for the patterns that fill at least ``least_fill``, and the demand they leave."""
    if not len(sizes):
        return [], demand
    patterns, times = solve(sizes, demand.astype(float), capacity)
    patterns, left, plan = patterns.astype(np.int64).T, demand.astype(np.int64).copy(), []
    for k in np.argsort(-(times % 1), kind="stable"):
        pattern = patterns[k]
        used = pattern > 0
        if pattern @ sizes < least_fill * capacity:
            continue
        uses = min(int(np.ceil(times[k] - 1e-6)), int((left[used] // pattern[used]).min()))
        if uses > 0:
            plan.append((pattern, uses))
            left -= uses * pattern
    return plan, left
