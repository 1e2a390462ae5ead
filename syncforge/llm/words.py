"""Words of UTF-8 texts as numpy arrays: one pass over the bytes, no Python object per word.

A word's hash is a polynomial in its bytes, taken as the difference of two
prefix sums.  All arithmetic is modulo 2^64, where an odd base has an inverse,
so a difference can be shifted back and equal words hash alike anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1

# Bytes of a word: all but ASCII white space; or ASCII letters and digits and all of non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[np.r_[48:58, 65:91, 97:123, 128:256]] = True


class Words(NamedTuple):
    hashes: np.ndarray  # uint64
    starts: np.ndarray  # first byte
    chars: np.ndarray  # code points


def mix(x: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits, one to one."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the powers 0 to n, and those of its inverse."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n + 1, b, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK
    while size < n:
        size *= 2
    up, down = _powers(base, size)
    return up[: n + 1], down[: n + 1]


def split_words(data: bytes, in_word: np.ndarray) -> Words:
    """Words of ``data``, read in blocks that end between words."""
    text = np.frombuffer(data, np.uint8)
    parts, at = [], 0
    while at < len(text):
        size = BLOCK
        while True:
            block = text[at:at + size]
            inside = in_word[block]
            if at + size >= len(text):
                break
            gaps = np.flatnonzero(~inside)
            if len(gaps):
                block, inside = block[: gaps[-1] + 1], inside[: gaps[-1] + 1]
                break
            size *= 2
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(_BASE, len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up[:-1], out=sums[1:])
        points = np.zeros(len(block) + 1, np.int64)
        np.cumsum((block & 0xC0) != 0x80, out=points[1:])
        parts.append(Words((sums[ends] - sums[starts]) * down[starts], starts + at, points[ends] - points[starts]))
        at += len(block)
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(*map(np.concatenate, zip(*parts)))


def ngram_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which :func:`ngrams` takes the hash of any run of words."""
    up, down = powers(_WORD_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return sums, down


def ngrams(rolled: tuple[np.ndarray, np.ndarray], at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each position in ``at``."""
    sums, down = rolled
    return (sums[at + n] - sums[at]) * down[at]


def in_slices(texts: pa.Array, size: int = 4 * BLOCK) -> Iterator[list[bytes]]:
    """The texts as bytes (null: empty), in lists of about ``size`` bytes or one longer text."""
    held, total = [], 0
    for value in texts.cast(pa.large_binary()):
        value = value.as_py() or b""
        if held and total + len(value) > size:
            yield held
            held, total = [], 0
        held.append(value)
        total += len(value)
    if held:
        yield held
