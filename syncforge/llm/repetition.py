"""Quality rules on repetition within a text.

Rolling hashes find the n-grams that occur more than once, for several n.
What counts is how many characters of the text they cover, so one long copied
passage weighs as much as many short ones.

The longer a text, the more of its short n-grams occur again by chance.  They
are therefore looked for within parts of a bounded number of words, and their
share is the average over the whole text.  Long n-grams hardly recur by chance
and are looked for in the whole text at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from syncforge.llm.words import NOT_SPACE, in_slices, mix, ngram_hashes, ngrams, split_words

# Largest share of a text's word characters that repeated n-grams may cover, by n.
MAX_REPEATED_SHARE = {3: 0.50, 5: 0.35, 8: 0.30, 10: 0.30}
# The same for lines that equal an earlier line, and for symbols per word.
MAX_LINE_SHARE = 0.30
MAX_SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 20
WINDOW = 8
# Most words of a part in which n-grams shorter than ``WINDOW`` are looked for; parts of a text are equally long.
PART_WORDS = 10_000
MAX_WINDOW_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "line_share double, repeated_share double, base_failed boolean, kept boolean")


def _repeated(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.searchsorted(twice, values)
    return twice[np.minimum(at, len(twice) - 1)] == values


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the words that lie in one of the runs of ``n`` words from ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the bytes of their words."""
    if b"\n" not in text:
        return 0, 0
    seen, count, size = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            count += 1
            size += len(b"".join(line.split()).decode())
        elif line.strip():
            seen.add(line)
    return count, size


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each text, as arrays."""
    k = len(texts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = split_words(b"\n".join(texts), NOT_SPACE)
    text_of = np.searchsorted(ends, words.starts, side="right")

    def per_text(x: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, weights=x, minlength=k).astype(np.int64)

    n_words, word_chars = np.bincount(text_of, minlength=k), per_text(words.chars)
    last = np.cumsum(n_words)[text_of]  # the end of each word's text

    rolled, salt = ngram_hashes(words.hashes), mix(text_of)
    n_parts = -(-n_words // PART_WORDS)
    in_parts = n_parts.max(initial=0) > 1
    if in_parts:
        place = np.arange(len(text_of)) - (last - n_words[text_of])
        part_salt = mix((np.cumsum(n_parts) - n_parts)[text_of] + place * n_parts[text_of] // n_words[text_of])
    at, share, in_windows = np.arange(len(text_of)), np.zeros(k), np.zeros(k, np.int64)
    failed = np.zeros(k, bool)
    for n, most in MAX_REPEATED_SHARE.items():
        # A run repeats only if the shorter run at its start repeats: ever fewer places are left.
        at = at[at + n <= last[at]]
        at = at[_repeated(ngrams(rolled, at, n) + salt[at])]
        counted = at[_repeated(ngrams(rolled, at, n) + part_salt[at])] if in_parts and n < WINDOW else at
        covered = _covered(counted, n, len(text_of))
        covered_share = per_text(words.chars * covered) / np.maximum(word_chars, 1)
        share = np.maximum(share, covered_share)
        failed |= covered_share > most
        if n == WINDOW:
            in_windows = per_text(covered)

    lines = np.array([_lines(t) for t in texts], np.int64).reshape(k, 2)
    line_share = lines[:, 1] / np.maximum(word_chars, 1)
    symbols = np.array([sum(t.count(s) for s in SYMBOLS) for t in texts], np.int64)
    base_failed = (n_words < MIN_WORDS) | (100 * in_windows > MAX_WINDOW_PERCENT * n_words)
    failed |= base_failed | (line_share > MAX_LINE_SHARE) | (symbols > MAX_SYMBOLS_PER_WORD * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": lines[:, 0],
            "n_repeat_words": in_windows, "line_share": line_share, "repeated_share": share,
            "base_failed": base_failed, "kept": ~failed}


def repetition(text: Column | str) -> Column:
    """Struct with the measures of a text and the verdict ``kept``.

    A null text counts as an empty one: no words, not kept.  Words are runs of
    anything but ASCII white space.  ``n_repeat_words`` counts the words in
    8-word windows that the text holds twice or more, the first one included;
    ``repeated_share`` is the largest share of characters in repeated n-grams,
    short ones counted within parts of the text.
    """
    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        parts = [measure(held) for held in in_slices(texts)]
        columns = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]} if parts else {}
        kinds = pa.struct([(c.split()[0], {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[c.split()[1]])
                           for c in MEASURES.split(", ")])
        return pa.StructArray.from_arrays([pa.array(columns.get(f.name, []), f.type) for f in kinds], fields=list(kinds))

    return measures(text)
