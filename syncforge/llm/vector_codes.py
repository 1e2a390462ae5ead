"""Vector code compression: each vector becomes one byte for each of its parts.

Components are turned into integers first, so all distances are exact and runs
agree.  Codebooks are refined in rounds: Spark assigns every part to its nearest
entry where the vectors lie and adds up the parts of each entry; only those
sums, whose number depends on the codebooks' size alone, reach the driver.

Distances come from dictionaries of values.  In each dimension the distinct
integers of a batch are few; their squared differences to all entries are
tabulated once, and a part's distances are rows of these tables added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A component counts as SCALE times its value, rounded down, and never as more than LARGEST either way.
SCALE, LARGEST = 1024, 1 << 27
# Vectors whose distances to all entries are held at once.
AT_ONCE = 512


def usable(vector: Column | str) -> Column:
    """True for a vector without null, infinite or undefined components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def integers(vector: Column | str) -> Column:
    """The components as integers."""
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return F.transform(vector, lambda x: scaled(x).cast("long"))


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the first of the nearest rows of ``book``, and its squared distance."""
    tables, codes = [], []
    for values, entries in zip(parts.T, book.T):
        distinct, code = np.unique(values, return_inverse=True)
        tables.append((distinct[:, None] - entries) ** 2)
        codes.append(code)
    if sum(int(t.max()) for t in tables if t.size) < 1 << 31:
        tables = [t.astype(np.int32) for t in tables]
    best, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), AT_ONCE):
        rows = slice(at, at + AT_ONCE)
        distances = np.zeros((len(parts[rows]), len(book)), tables[0].dtype if tables else np.int64)
        for table, code in zip(tables, codes):
            distances += table[code[rows]]
        best[rows] = distances.argmin(1)
        errors[rows] = distances[np.arange(len(distances)), best[rows]]
    return best, errors


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _part_sums(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Of the parts nearest to each entry: how many there are, then the sum of each component."""
    n_parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, entries, width + 1), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), n_parts * width)
            for p, book in enumerate(books):
                part = values[:, p * width:(p + 1) * width]
                best, _ = nearest(part, book)
                order = np.argsort(best, kind="stable")
                used, starts = np.unique(best[order], return_index=True)
                if len(used):
                    total[p, used, 0] += np.diff([*starts, len(order)])
                    total[p, used, 1:] += np.add.reduceat(part[order], starts, axis=0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "amount"])

    found = np.zeros(n_parts * entries * (width + 1), np.int64)
    for place, amount in vectors.mapInArrow(sums, "place long, amount long").groupBy("place").agg(F.sum("amount")).collect():
        found[place] = amount
    return found.reshape(n_parts, entries, width + 1)


def codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) fitted to all usable vectors.

    They start as the parts of the vectors with the smallest keys.  In each
    round an entry becomes the mean of its parts, rounded down; one without parts stays.
    Vectors of another length than the first one are left out.  Without
    vectors there are no entries.
    """
    whole = vectors.where(usable(vector)).select(F.col(key).alias("key"), integers(vector).alias("vector"))
    first = [r.vector for r in whole.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()]
    if not first or not first[0]:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    first = np.array([v for v in first if len(v) == size], np.int64).reshape(-1, parts, size // parts)
    books = np.ascontiguousarray(first.transpose(1, 0, 2))
    fitting = whole.where(F.size("vector") == size).select("vector")
    for _ in range(rounds):
        found = _part_sums(fitting, books)
        count = found[:, :, :1]
        books = np.where(count > 0, found[:, :, 1:] // np.maximum(count, 1), books)
    return books


def coded(vectors: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """The usable vectors' rows with ``coded``: ``code``, a hex byte for each part, and ``error``, its squared distance."""
    parts, _, width = books.shape

    @F.arrow_udf("code string, error long")
    def codes(column: pa.Array) -> pa.Array:
        values = _matrix(column, parts * width)
        bests, errors = zip(*(nearest(values[:, p * width:(p + 1) * width], book) for p, book in enumerate(books)))
        packed = np.stack(bests, axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in packed], pa.string()), pa.array(sum(errors))],
                                          ["code", "error"])

    fits = usable(vector) & (F.size(vector) == parts * width)
    return vectors.where(fits if books.size else F.lit(False)).withColumn("coded", codes(integers(vector)))
