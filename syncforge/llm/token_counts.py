"""Token counts of a document's fields and sections, from one encoding of the whole document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from syncforge.llm.tokens import encoder

_SECTION = pa.struct([("field", pa.string()), ("section", pa.int32()), ("start", pa.int64()), ("chars", pa.int64()),
                      ("n_tokens", pa.int64()), ("n_shared", pa.int64())])


def allotted(tokens: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether it also touches another one.

    ``tokens`` and ``sections`` are the ends of consecutive spans.  A token
    belongs to the section that has most of its bytes, of equal ones the first.
    """
    starts = np.concatenate(([0], tokens[:-1]))
    first = np.searchsorted(sections, starts, side="right")
    last = np.searchsorted(sections, tokens - 1, side="right")
    shared = first != last
    for k in np.flatnonzero(shared):
        within = np.concatenate(([starts[k]], sections[first[k]:last[k]], [tokens[k]]))
        first[k] += np.diff(within).argmax()
    return first, shared


def section_tokens(*fields: str, folder: str | None = None) -> Column:
    """Array with the tokens of each section of a document.

    The document is its fields, one after the other, each ended by a line
    break; every line of a field is a section.  The whole document is encoded
    once, so the counts add up to its length in tokens.  ``start`` and
    ``chars`` are code points within the document, line breaks included, and
    ``n_shared`` counts tokens that cross into a neighbouring section.  A null
    field counts as an empty one.
    """
    @F.arrow_udf("array<struct<field: string, section: int, start: long, chars: long, n_tokens: long, n_shared: long>>")
    def counts(*columns: pa.Array) -> pa.Array:
        used, counted, parts = encoder(folder), [0], []
        for row in zip(*(c.cast(pa.large_string()).fill_null("") for c in columns)):
            lines = [(f, k, line) for f, value in zip(fields, row) for k, line in enumerate(value.as_py().split("\n"))]
            text = "\n".join(line for _, _, line in lines) + "\n"
            chars = np.array([len(line) + 1 for _, _, line in lines])
            sections = np.cumsum([len(line.encode()) + 1 for _, _, line in lines])
            place, shared = allotted(np.cumsum(used.byte_lengths[used.encode(text)]), sections)
            parts.append(([f for f, _, _ in lines], [k for _, k, _ in lines], np.cumsum(chars) - chars, chars,
                          np.bincount(place, minlength=len(lines)), np.bincount(place[shared], minlength=len(lines))))
            counted.append(counted[-1] + len(lines))
        flat = [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*parts), _SECTION)] if parts else [
            pa.array([], f.type) for f in _SECTION]
        return pa.ListArray.from_arrays(pa.array(counted, pa.int32()), pa.StructArray.from_arrays(flat, fields=list(_SECTION)))

    return counts(*fields)
