"""How many sequences to fill with which lengths: the configuration program of bin packing.

A configuration is a set of lengths that fits one sequence.  The linear program
asks for amounts of configurations that cover the histogram of lengths with
the fewest sequences.  Multiplicative weights solve it: every length has a
price that falls as it gets covered, and a knapsack over the prices finds the
best configurations for the next step.  Whole copies are taken of the
solution, the program is solved again for what is left, and the last
pieces go where they fit best.
"""

from __future__ import annotations

import numpy as np

STEPS = 60
# How fast prices fall, how near to the best price a configuration must be to be used, how many are
# used in a step, and which part of the scarcest length they cover.
RATE, NEAR_BEST, AT_ONCE, STEP = 0.05, 0.99, 200, 0.4
# Times that the program is solved, each time for what rounding left.
SOLVED = 4

Configuration = tuple[int, ...]  # lengths, longest first


def _best_fillings(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room from 0 to ``capacity``: the highest total price, and the length to put in first (0: none)."""
    value, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(lengths[0], capacity + 1):
        k = fitting[room]
        totals = prices[:k] + value[room - lengths[:k]]
        best = totals.argmax()
        value[room], first[room] = totals[best], lengths[best]
    return value, first


def _filling(first: np.ndarray, room: int) -> list[int]:
    chosen = []
    while first[room]:
        chosen.append(int(first[room]))
        room -= first[room]
    return chosen


def _solve(counts: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """Amounts of configurations that cover ``counts`` (by length), by multiplicative weights."""
    lengths = np.flatnonzero(counts)
    needed = counts[lengths].astype(float)
    covered, amounts = np.zeros(len(lengths)), {}
    for _ in range(STEPS):
        # A length's fair price is its share of a sequence.
        prices = lengths * np.exp(-RATE * (covered - covered.min()))
        value, first = _best_fillings(prices, lengths, capacity)
        with_each = prices + value[capacity - lengths]
        good = np.flatnonzero(with_each >= NEAR_BEST * with_each.max())
        for k in good[np.argsort(covered[good], kind="stable")][:AT_ONCE]:
            chosen = tuple(sorted([int(lengths[k]), *_filling(first, capacity - lengths[k])], reverse=True))
            of, times = np.unique(np.searchsorted(lengths, chosen), return_counts=True)
            amount = STEP * (needed[of] / times).min()
            amounts[chosen] = amounts.get(chosen, 0.0) + amount
            covered[of] += amount * times / needed[of]
    return {c: a / covered.mean() for c, a in amounts.items()}


def best_fit(counts: np.ndarray, capacity: int) -> dict[Configuration, int]:
    """Longest pieces first, each into the fullest sequence that has room.

    Sequences that are filled alike are handled together, so the work depends on the
    number of lengths.  A sequence takes all pieces of one length that fit, as it is then the fullest.
    """
    by_room: dict[int, list[tuple[Configuration, int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in [*sorted(r for r in by_room if r >= length), capacity]:
            alike = by_room.pop(room, []) if room < capacity else [((), left)]
            while alike and left:
                held, copies = alike.pop()
                most = room // length
                whole = min(copies, left // most)
                rest = left - whole * most if whole < copies and left - whole * most < most else 0
                for times, these in ((most, whole), (rest, int(rest > 0))):
                    if these:
                        by_room.setdefault(room - times * length, []).append((held + (length,) * times, these))
                        copies -= these
                        left -= times * these
                if copies and room < capacity:
                    alike.append((held, copies))
            if alike:
                by_room.setdefault(room, []).extend(alike)
            if not left:
                break
    packed: dict[Configuration, int] = {}
    for held, copies in (group for alike in by_room.values() for group in alike):
        packed[held] = packed.get(held, 0) + copies
    return packed


def configurations(counts: np.ndarray, capacity: int) -> dict[Configuration, int]:
    """Whole numbers of sequences for each configuration; together they hold every piece once.

    ``counts[i]`` is the number of pieces of length i, up to ``capacity``.  The
    program's amounts are rounded down and what they leave goes where it fits
    best.  If fitting best from the start needs fewer sequences, as with some
    histograms of many short pieces, that is taken.  The work depends on the
    capacity, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    if not left.any():
        return {}
    packed: dict[Configuration, int] = {}
    for _ in range(SOLVED):
        before = left.sum()
        for chosen, amount in sorted(_solve(left, capacity).items(), key=lambda x: (-x[1], x[0])):
            of, times = np.unique(chosen, return_counts=True)
            copies = int(min(np.floor(amount), (left[of] // times).min()))
            if copies:
                packed[chosen] = packed.get(chosen, 0) + copies
                left[of] -= copies * times
        if left.sum() in (0, before):
            break
    for chosen, copies in best_fit(left, capacity).items():
        packed[chosen] = packed.get(chosen, 0) + copies
    return min(packed, best_fit(counts, capacity), key=lambda found: sum(found.values()))
