"""BPE encoding and decoding of whole texts, however long they are and however long they go without a split.

A byte-level BPE vocabulary splits a text into words and merges the bytes of
each word.  A word of a million letters is merged as a tree: its halves are
encoded on their own and then joined.  At a join only the ids near it can be
wrong, so a window around it is encoded anew and grows until its first and
last ids are those that the halves had there.

Texts longer than ``SPREAD`` are cut into parts that Spark spreads over its
tasks, and the parts' ids are put together again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.llm.storage import free_name
from syncforge.llm.tokens import Encoder, encoder

# Characters above which a text is spread over tasks, and above which a word is encoded in halves.
SPREAD, HALVED = 1 << 20, 1 << 13
_PARTS = "array<struct<kind: int, text: string>>"
_PART_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())]))

# What a part is: text that is split into words, the start of one long word, or more of that word.
TEXT, WORD, MORE = 0, 1, 2


class Part(NamedTuple):
    kind: int
    text: str


@lru_cache(maxsize=8)
def _long_runs(size: int) -> regex.Pattern:
    """``size`` or more letters, digits, other signs or white spaces in a row: what a word can consist of."""
    space = r"\p{White_Space}"
    return regex.compile(rf"(?P<letters>\p{{L}}{{{size},}})|\p{{N}}{{{size},}}|(?P<space>{space}{{{size},}})|"
                         rf"[^{space}\p{{L}}\p{{N}}]{{{size},}}")


# A short ending such as 's is a word of its own unless a space or sign before it takes the apostrophe.
_ENDING = regex.compile(r"(?<![ ]|[^\p{White_Space}\p{L}\p{N}])'(?:s|t|re|ve|m|ll|d)")
_SPACE = regex.compile(r"\p{White_Space}")
# Between these two characters a text can always be cut, since no word has white space after another character.
_GAP = regex.compile(r"(?<=[!-~])(?=[ \n])")


def _long_words(text: str, size: int) -> list[tuple[int, int]]:
    """Where the words that have at least about ``size`` characters start and end."""
    found = []
    for run in _long_runs(size).finditer(text):
        start, end = run.span()
        if run["space"]:
            end -= end < len(text)  # the last white space belongs to what follows
        elif start and text[start - 1] == " ":
            start -= 1
        elif run["letters"] and start and (ending := _ENDING.match(text, start - 1)):
            start = ending.end()
        found.append((start, end))
    return found


def _halves(text: str, size: int) -> list[str]:
    if len(text) <= size:
        return [text]
    middle = len(text) // 2
    return _halves(text[:middle], size) + _halves(text[middle:], size)


def _stretches(text: str, size: int) -> list[str]:
    """The text, cut at the first gap after every ``size`` characters."""
    parts, start = [], 0
    while len(text) - start > size and (gap := _GAP.search(text, start + size)):
        parts.append(text[start:gap.start()])
        start = gap.start()
    return [*parts, text[start:]]


def parts_of(text: str, special: list[str], halved: int = HALVED, spread: int = SPREAD) -> list[Part]:
    """Parts that can be encoded independently and then joined to the ids of the whole text."""
    if len(text) <= halved:
        return [Part(TEXT, text)]
    if any(s in text for s in special):
        segments = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
    else:
        segments = [text]
    parts: list[Part] = []
    for k, segment in enumerate(segments):
        done = 0
        for start, end in _long_words(segment, halved) if k % 2 == 0 else ():  # every other one is a special token
            # One white space that the word doesn't take stands alone, unlike white space at the end of a text.
            alone = start - (start > done and segment[start] != " " and bool(_SPACE.match(segment, start - 1)))
            parts += [Part(TEXT, t) for t in [*_stretches(segment[done:alone], spread), segment[alone:start]]]
            first, *more = _halves(segment[start:end], halved)
            parts += [Part(WORD, first), *(Part(MORE, t) for t in more)]
            done = end
        parts += [Part(TEXT, t) for t in _stretches(segment[done:], spread)]
    return [p for p in parts if p.text]


def part_ids(part: Part, used: Encoder) -> list[int]:
    return used.encode(part.text) if part.kind == TEXT else used.merge(part.text)


def _starts_character(token: bytes) -> bool:
    return token[0] & 0xC0 != 0x80


def joined(left: list[int], right: list[int], used: Encoder) -> list[int]:
    """The ids of one word from those of its two halves."""
    size, tokens = 1, used.tokens
    while True:
        size *= 2
        a, b = max(len(left) - size, 0), min(size, len(right))
        while a and not _starts_character(tokens[left[a]]):
            a -= 1
        while b < len(right) and not _starts_character(tokens[right[b]]):
            b += 1
        window = used.merge(b"".join(tokens[i] for i in left[a:] + right[:b]).decode())
        if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
            return left[:a] + window + right[b:]


def whole_ids(parts: list[tuple[int, list[int]]], used: Encoder) -> list[int]:
    """The ids of a text from the kinds and ids of its parts; words come together in pairs of neighbours."""
    ids: list[int] = []
    word: list[list[int]] = []

    def end_word() -> None:
        nonlocal word
        while len(word) > 1:
            pairs = [joined(a, b, used) for a, b in zip(word[::2], word[1::2])]
            word = pairs + word[len(pairs) * 2:]
        for all_ids in word:
            ids.extend(all_ids)
        word = []

    for kind, some in parts:
        if kind != MORE:
            end_word()
        if kind == TEXT:
            ids.extend(some)
        else:
            word.append(some)
    end_word()
    return ids


def _lists(rows: Iterable[list[int]]) -> pa.Array:
    packed = [np.array(ids, np.int32) for ids in rows]
    flat = np.concatenate([np.zeros(0, np.int32), *packed])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, packed)]), pa.int32()), pa.array(flat))


def encoded(docs: DataFrame, text: str = "text", folder: str | None = None, spread: int = SPREAD, halved: int = HALVED
            ) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: the token ids of every whole text.

    The ids are those of the ``tokenizers`` library with the vocabulary in
    ``folder``; a special token's text gets its id.  A null text has no ids.
    Rows may repeat, and all other columns stay (``ids`` gets a longer name if
    they have one).  Only texts of more than ``spread`` characters are shuffled.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    ids = free_name(docs, "ids")

    @F.arrow_udf("array<int>")
    def at_once(texts: pa.Array) -> pa.Array:
        used = encoder(folder)
        return _lists(whole_ids([(p.kind, part_ids(p, used)) for p in parts_of(t.as_py() or "", used.special, halved)], used)
                      for t in texts)

    @F.arrow_udf(_PARTS)
    def cut(texts: pa.Array) -> pa.Array:
        special = encoder(folder).special
        return pa.array([[p._asdict() for p in parts_of(t.as_py(), special, halved, spread)] for t in texts], _PART_TYPE)

    @F.arrow_udf("array<int>")
    def of_part(kinds: pa.Array, texts: pa.Array) -> pa.Array:
        used = encoder(folder)
        return _lists(part_ids(Part(k.as_py(), t.as_py()), used) for k, t in zip(kinds, texts))

    @F.arrow_udf("array<int>")
    def together(documents: pa.Array) -> pa.Array:
        used = encoder(folder)
        return _lists(whole_ids([(p["kind"], p["ids"]) for p in parts.as_py()], used) for parts in documents)

    is_long = F.coalesce(F.length(text) > spread, F.lit(False))
    short = docs.where(~is_long).select(*others, at_once(text).alias(ids))
    # The other columns travel with a text's first part.
    parts = (docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0), *others).alias("others"),
                                        cut(text).alias("parts"))
             .select("row", "others", F.posexplode("parts").alias("place", "part"))
             .select("row", "place", F.when(F.col("place") == 0, F.col("others")).alias("others"), "part"))
    parts = parts.repartition("row", "place").select(
        "row", "others", F.struct("place", F.col("part.kind").alias("kind"), of_part("part.kind", "part.text").alias("ids")).alias("part"))
    whole = parts.groupBy("row").agg(F.first("others", ignorenulls=True).alias("others"),
                                     F.sort_array(F.collect_list("part")).alias("parts"))
    kept = [F.col("others")[f"`{c}`" if "." in c else c].alias(c) for c in docs.columns if c != text]
    return short.unionAll(whole.select(*kept, together("parts").alias(ids)))


def decoded(ids: Column | str, folder: str | None = None) -> Column:
    """The text of token ids; bytes that are no UTF-8 become replacement characters, as in the library."""
    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        tokens = encoder(folder).tokens
        known = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        # The bytes of all lists lie one after the other.
        data = known.take(lists.values)
        starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset:][lists.offsets.to_numpy()] if len(data) else [0] * (len(lists) + 1)
        read = memoryview(data.buffers()[2] or b"")
        return pa.array([bytes(read[a:b]).decode(errors="replace") for a, b in zip(starts, starts[1:])], pa.string())

    return texts(ids)
