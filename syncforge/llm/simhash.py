"""Near duplicates by SimHash: one fingerprint a text, linked where few bits differ."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.llm.components import components
from syncforge.llm.hamming import near_links
from syncforge.llm.storage import free_name, if_small, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Shingles hashed at a time, which bounds memory for very long texts.
AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half the hashes of the word shingles, repeats included."""
    words = text.lower().split()  # of bytes: A to Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(len(words) - width + 1, 1)]
    ends = ends[min(width, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), AT_ONCE):
        spans = map(slice, starts[at:at + AT_ONCE].tolist(), ends[at:at + AT_ONCE].tolist())
        hashes = np.array(list(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a long; a null or blank text has fingerprint 0."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py() or b"", width) for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return prints(text)


def hex_digits(value: Column | str) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``root`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a row reaches over links
    of at most ``distance`` bits.  Equal fingerprints always belong together,
    so links are sought between distinct fingerprints only.  A null ``doc_id``
    is never the smallest; a component of such rows alone has a null id.
    ``root`` is one of the component's fingerprints.
    """
    prints = stored(docs.select("doc_id", simhash("text", width).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(near_links(distinct.select("fp"), distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id", "root")
    return prints.join(named, "fp").select(
        "doc_id", hex_digits("fp").alias("fingerprint"), "component_id", hex_digits("root").alias("root"))


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component: one that has its smallest ``doc_id``.

    Of rows without a ``doc_id``, one stays for each component that has no other.
    """
    found = stored(near_duplicates(docs, width, distance), "near_duplicates")
    keep, key, own = (free_name(docs, name) for name in ("kept_id", "kept_print", "own_print"))
    kept = found.where("doc_id <=> component_id").groupBy("root").agg(
        F.min("doc_id").alias(keep), F.min("fingerprint").alias(key)).drop("root")
    shared = if_small(stored(found.where("doc_id is not null").groupBy(F.col("doc_id").alias(keep))
                             .agg((F.min("fingerprint") != F.max("fingerprint")).alias("shared"))
                             .where("shared").select(keep), "shared_ids"))
    named = docs.join(kept.select(keep).join(shared, keep, "left_anti"), F.col("doc_id") == F.col(keep), "left_semi")
    # Rows without an id, or with one that different texts share, are told apart by their fingerprint.
    unclear = docs.where("doc_id is null").unionByName(docs.join(shared, F.col("doc_id") == F.col(keep), "left_semi"))
    unclear = unclear.withColumn(own, hex_digits(simhash("text", width))).join(
        kept, F.col("doc_id").eqNullSafe(F.col(keep)) & (F.col(own) == F.col(key)), "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(unclear.dropDuplicates(["doc_id", own]).drop(own))
