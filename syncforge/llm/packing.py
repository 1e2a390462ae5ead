"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncforge.llm.configurations import configurations
from syncforge.llm.storage import stored
from syncforge.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
# Pieces of one length that are numbered in one window, about.
GROUP_ROWS = 20_000
_PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
_PIECE_TYPE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(text: Column | str, capacity: int = SEQUENCE_TOKENS, folder: str | None = None) -> Column:
    """The pieces of a text's tokens and their end mark: one, or all of ``capacity`` but the first."""
    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        encode, counts, rows = encoder(folder).encode, [0], []
        for text in texts:
            ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            starts = [0, *ends][:-1]
            rows += [(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(starts, ends))]
            counts.append(len(rows))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE_TYPE)]
        flat = pa.StructArray.from_arrays(columns, fields=list(_PIECE_TYPE)) if rows else pa.array([], _PIECE_TYPE)
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), flat)

    return pieces(text)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``number``, counting the pieces of each length from 0; one length may have most of them."""
    groups = max(pieces.count() // GROUP_ROWS, 1)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "group").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("within", F.row_number().over(within) - 1).join(sizes, ["length", "group"])
            .withColumn("number", F.col("before") + F.col("within")).drop("group", "before", "within"))


def packed(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``, gapless from 0.

    Only documents of more than ``capacity`` tokens are cut.  The histogram of
    lengths, which has ``capacity`` bars, decides how many sequences hold which
    lengths; then the pieces of each length take the places for it in turn.
    A null text has the end mark alone.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    pieces = stored(docs.select("doc_id", F.inline(token_pieces("text", capacity, folder))), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places, used, first = [], np.zeros(capacity + 1, np.int64), 0
    for chosen, copies in configurations(counts, capacity).items():
        offset = 0
        for length in chosen:
            places.append((length, int(used[length]), int(used[length]) + copies, first - int(used[length]), offset))
            used[length] += copies
            offset += length
        first += copies
    # A few places for each length: their number depends on the capacity, not on the documents.
    places = spark.createDataFrame(places, "length long, low long, high long, shift long, offset long")
    fits = (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    numbered = _numbered(pieces).withColumnRenamed("length", "piece_length")
    return numbered.join(F.broadcast(places), (F.col("piece_length") == F.col("length")) & fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("shift")).alias("sequence_id"), "offset")
