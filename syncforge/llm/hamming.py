"""Links between 64-bit fingerprints that differ in few bits, by a generalised pigeonhole.

The bits are dealt to parts, and part i gets a threshold t_i such that the
thresholds sum to ``distance - parts + 1``.  Two fingerprints within
``distance`` then differ in at most t_i bits in at least one part.  Parts of
unequal selectivity get unequal thresholds: a dynamic program picks those with
the least estimated work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
# Fingerprints whose distances serve to estimate the work.  They affect speed, never results.
SAMPLE = 4096
# Estimated cost of a row under a key, and of comparing two fingerprints, in seconds.
ROW_COST, PAIR_COST = 2e-6, 2e-9
# Fingerprints of one key that a task compares at once; more are dealt to blocks.
MOST_AT_ONCE = 1 << 18


def bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """64 x 64 counts over all fingerprints: how often two bits are both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            rows = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            for at in range(0, len(bits), 1 << 16):
                total += bits[at:at + (1 << 16)].T @ bits[at:at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    rows = fingerprints.select("fp").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    counts = np.zeros(BITS * BITS)
    for cell, n in rows:
        counts[cell] = n
    return counts.reshape(BITS, BITS)


def grouped_bits(counts: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of near equal size, correlated bits together."""
    share = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: tied[b, left].sum())]
        left.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: tied[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def thresholds(groups: list[list[int]], sample: np.ndarray, n: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds for these groups, and their estimated cost; -1 leaves a group out."""
    some, n = sample[: 1 << 11], max(n, 1)  # an empty table must not make any plan look free
    pairs = max(len(some) * (len(some) - 1) / 2, 1)
    target = distance - len(groups) + 1
    best = {0: (0.0, [])}  # by the sum so far, each threshold raised by one
    for bits in groups:
        part = some & np.uint64(_mask(bits))
        apart = np.bincount(np.bitwise_count(part[:, None] ^ part).ravel(), minlength=BITS + 1)
        apart[0] -= len(some)
        costs, keys, chance = [0.0], 1, 0.0
        for t in range(distance + 1):
            if t:
                keys = keys * (len(bits) - t + 1) // t
            chance += keys / 2.0 ** len(bits)
            near = max(apart[: t + 1].sum() / 2 / pairs, chance)
            costs.append(n * keys * ROW_COST + near * n * n / 2 * PAIR_COST)
        new: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(costs):
                if total + t <= target + len(groups) and cost + more < new.get(total + t, (np.inf,))[0]:
                    new[total + t] = (cost + more, [*chosen, t - 1])
        best = new
    return best[target + len(groups)]


def probe_masks(fingerprints: DataFrame, n: int, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under one of them at least."""
    counts = bit_counts(fingerprints)
    sample = np.array([r.fp for r in fingerprints.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).collect()], np.int64)
    plans = []
    for parts in range(2, distance + 2):
        groups = grouped_bits(counts, n, parts)
        cost, chosen = thresholds(groups, sample.view(np.uint64), n, distance)
        plans.append((cost, groups, chosen))
    _, groups, chosen = min(plans, key=lambda p: p[0])
    # Leaving out any t bits of a part finds those that differ in up to t of them.
    return [_mask([b for b in bits if b not in out])
            for bits, t in zip(groups, chosen) if t >= 0 for out in combinations(bits, t)]


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever chains of links within ``distance`` connect, fewer than fingerprints.

    What has been reached is not compared again with what is reached, so a
    large group of near copies takes little more than one pass.
    """
    left, reached = prints, []
    while len(left):
        if reached:
            x = reached.pop()
        else:
            x, left = left[0], left[1:]
        near = np.bitwise_count(left ^ x) <= distance
        if near.any():
            yield x, left[near]
            reached.extend(left[near])
            left = left[~near]


def _compare(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads fingerprints in order of their key; a key's rows may go on in the next batch."""
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
            pairs = [(np.full(len(near), x), near)
                     for at in np.flatnonzero(np.diff(edges) > 1)
                     for x, near in spanning_links(prints[edges[at]:edges[at + 1]], distance)]
            if pairs:
                a, b = map(np.concatenate, zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held = []
        for batch in batches:
            more, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(more):
                continue
            held.append((more, values))
            if more[-1] == held[0][0][0]:
                continue  # one key so far
            keys, prints = (np.concatenate(x) for x in zip(*held))
            cut = np.searchsorted(keys, keys[-1])
            yield from links(keys[:cut], prints[:cut])
            held = [(keys[cut:], prints[cut:])]
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return compare


def near_links(fingerprints: DataFrame, distance: int, most_at_once: int = MOST_AT_ONCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, directly or over others.

    ``fingerprints`` has distinct longs in column ``fp``.
    """
    n = fingerprints.count()
    masks = probe_masks(fingerprints, n, distance)
    keyed = fingerprints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])).alias("mask", "part"))
    block, other = F.lit(0), F.lit(0)
    if n > most_at_once:  # else no key can have more
        # Hot keys: every two blocks of their fingerprints meet in a task of their own.
        hot = (keyed.groupBy("mask", "part").count().where(F.col("count") > most_at_once)
               .withColumn("blocks", F.ceil(F.col("count") * 2 / most_at_once).cast("int")).drop("count"))
        own = F.pmod(F.xxhash64("fp", F.lit(1)), F.coalesce("blocks", F.lit(1))).cast("int")
        keyed = (keyed.join(hot, ["mask", "part"], "left").withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))))
        block, other = F.least("own", "other"), F.greatest("own", "other")
    # Two keys with one hash are compared together, which costs time but changes nothing.
    keyed = keyed.select(F.xxhash64("mask", "part", block, other).alias("key"), "fp")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(distance), "a long, b long")
