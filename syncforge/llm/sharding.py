"""Sharding by a Feistel permutation of row numbers.

Rows are numbered in a fixed order; the permutation of a row's number is its
place in the shuffled corpus, from which shard and slot follow by division.
So a reader can compute where any row went without a stored list, and the
same seed gives the same shuffle again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.llm.storage import stored
from syncforge.operators.ordering import global_rank

SHARDS = 16
ROUNDS = 4
SEED = 2024


def permuted(number: Column | str, n: int, seed: int = SEED) -> Column:
    """The place, from 0 to ``n`` - 1, of row ``number``, one to one.

    A number is written as a pair (left, right) on a grid of about the square
    root of ``n`` on each side; each round shifts one half by a hash of the
    other.  The grid has fewer than one more row of cells than numbers; a
    number that lands outside is permuted again until it comes back.
    """
    wide = max(math.isqrt(n - 1) + 1, 1) if n > 0 else 1
    high = max(-(-n // wide), 1)

    def shifted(pair: Column, k: Column) -> Column:
        left = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], k, F.lit(seed)), F.lit(wide)), F.lit(wide))
        right = F.pmod(pair["right"] + F.pmod(F.xxhash64(left, k, F.lit(~seed)), F.lit(high)), F.lit(high))
        return F.struct(left.alias("left"), right.alias("right"))

    def once(x: Column) -> Column:
        start = F.struct(F.pmod(x, F.lit(wide)).cast("long").alias("left"), F.floor(x / wide).cast("long").alias("right"))
        rounds = F.array(*[F.lit(k) for k in range(ROUNDS // 2)])
        return F.reduce(rounds, start, shifted, lambda pair: pair["left"] + pair["right"] * wide)

    # The walk can't pass more cells than lie outside.  On large grids it hardly ever passes two.
    walk = F.array(*[F.lit(0)] * min(wide * high - n, 32))
    number = F.col(number) if isinstance(number, str) else number
    place = F.reduce(walk, once(number), lambda x, _: F.when(x < n, x).otherwise(once(x))) if wide * high > n else once(number)
    return F.when(place < n, place).otherwise(F.raise_error(F.lit("the permutation left its range")).cast("long"))


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``shard`` and ``slot`` of each document, with ``doc_id``, ``size``, ``text_crc32`` and ``row``.

    Shards differ by one row at most, and slots count from 0 without gaps.
    ``size`` is the text's length in bytes plus 1; a null text has no bytes.
    Rows are numbered by id (null first), then size and checksum, so repeated
    rows get places of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32")), "document_sizes")
    placed = global_rank(rows, ["doc_id", "size", "text_crc32"], name="row").withColumn(
        "place", permuted("row", rows.count(), seed))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "row")
