"""Buckets of words and word pairs, found by one automaton over the distinct words of many texts.

A feature's bucket is the CRC-32 of its bytes modulo the number of buckets.
Every distinct word enters the automaton once, between two delimiters, and
carries the CRC and length of its bytes.  Scanning the texts gives each word's
payload in order.  The CRC of a pair follows from those of its two words, so no
pair is ever put together or hashed as text.
"""

from __future__ import annotations

import zlib
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from syncforge.llm.words import BLOCK, LETTER_OR_DIGIT, in_slices

# What a text's bytes become: small letters, digits and non-ASCII bytes stay, others are delimiters.
_READ = bytes(ord(chr(b).lower()) if LETTER_OR_DIGIT[b] and b < 128 else b if LETTER_OR_DIGIT[b] else 32 for b in range(256))
# Stands between two texts; no text has it after translation.
_BREAK = "\n"


def _zero_bytes() -> np.ndarray:
    """Tables that tell how a CRC changes when 1, 2, 4, ... zero bytes follow, for each of its four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0xEDB88320), one >> 1)
    values = np.arange(256, dtype=np.uint32)
    steps = [np.stack([one, values, values << np.uint32(8), values << np.uint32(16)])]
    while len(steps) < 32:
        steps.append(_applied(steps[-1], _applied(steps[-1], np.stack([values << np.uint32(8 * k) for k in range(4)]))))
    return np.stack(steps)


def _applied(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


_ZERO_BYTES = _zero_bytes()


def appended(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of two texts put together, from those of both and the second one's length in bytes."""
    left = left.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> k & 1)
        left[longer] = _applied(_ZERO_BYTES[k], left[longer])
    return left ^ right


def crcs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRCs of all words and then all pairs, the text that each belongs to, and each text's number of words."""
    joined = f" {_BREAK} ".join(t.translate(_READ).decode("latin-1") for t in texts)  # one character a byte
    joined = f" {joined} {_BREAK} "
    words = sorted(set(joined.split(" ")) - {"", _BREAK})
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, word in enumerate([*words, _BREAK]):
        automaton.add_word(f" {word} ", k)
    automaton.make_automaton()
    raw = [w.encode("latin-1") for w in words]
    crc = np.array([*map(zlib.crc32, raw), 0], np.uint32)
    followed = np.array([*(zlib.crc32(b" ", int(c)) for c in crc[:-1]), 0], np.uint32)
    length = np.array([*map(len, raw), 0], np.int64)

    found = np.fromiter(map(itemgetter(1), automaton.iter(joined)), np.int64)
    text = np.cumsum(found == len(words)) - (found == len(words))
    first = np.flatnonzero((found[:-1] < len(words)) & (found[1:] < len(words)))
    pairs = appended(followed[found[first]], crc[found[first + 1]], length[found[first + 1]])
    one = np.flatnonzero(found < len(words))
    return (np.concatenate([crc[found[one]], pairs]), np.concatenate([text[one], text[first]]),
            np.bincount(text[one], minlength=len(texts)))


def word_buckets(text: Column | str, buckets: int) -> Column:
    """Struct of ``n_words`` and ``buckets``, one for each word and each pair of neighbours; a null text has none."""
    @F.arrow_udf("n_words long, buckets array<int>")
    def found(texts: pa.Array) -> pa.Array:
        counts, sizes, flat = [], [], []
        for held in in_slices(texts, BLOCK * 4):
            crcs, text_of, words = crcs_of(held)
            flat.append((crcs % np.uint32(buckets)).astype(np.int32)[np.argsort(text_of, kind="stable")])
            sizes.append(np.bincount(text_of, minlength=len(held)))
            counts.append(words)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(join(sizes, np.int64)))).astype(np.int32)),
                                         pa.array(join(flat, np.int32)))
        return pa.StructArray.from_arrays([pa.array(join(counts, np.int64)), lists], ["n_words", "buckets"])

    return found(text)
