"""Document fingerprints by one-permutation MinHash, all in Spark's own functions.

Each shingle is hashed once and its hash falls into one of 128 bins; a bin
keeps its smallest hash.  An empty bin borrows from the first filled one in an
order that is drawn for it at random, the same for every document.  Only
the lowest 4 bits of each bin are stored.  Two unrelated bins agree in those by
chance, which the likeness is corrected for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS, LOW_BITS = 7, 4
BINS = 1 << BIN_BITS
PER_LONG = 64 // LOW_BITS
# Bins that an empty bin tries one by one before all filled ones are ranked for it.
TRIES = 8
# Documents that are read together to find each one's successor, and the most such groups.
GROUP_ROWS, MOST_GROUPS = 500, 1 << 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, 64 - BIN_BITS)


def minhash(text: Column | str) -> Column:
    """The fingerprint of a text: 8 longs with 16 bins each.

    Shingles are five lower-case words, separated by white space; a shorter
    text is one shingle, also an empty or null one.
    """
    spaced = F.lower(F.coalesce(text, F.lit("")))
    for white in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    words = F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        return F.sort_array(F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])))

    def least(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def filled(heads: Column) -> Column:
        def all_bins(head: Column) -> Column:
            def own_or_borrowed(b: Column) -> Column:
                tries = [head[_bin(F.xxhash64(b, F.lit(k)))] for k in range(TRIES)]
                ranked = F.array_min(F.transform(heads, lambda h: F.struct(F.xxhash64(_bin(h), b).alias("draw"), h.alias("h"))))
                return F.coalesce(head[b], *tries, ranked["h"])

            return F.transform(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")), own_or_borrowed)

        return _let(F.map_from_arrays(F.transform(heads, _bin), heads), all_bins)

    def packed(bins: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda k: F.reduce(
            F.slice(bins, k * PER_LONG + 1, F.lit(PER_LONG)), F.lit(0).cast("long"),
            lambda low, h: F.shiftleft(low, LOW_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << LOW_BITS) - 1).cast("long")))))

    return _let(_let(_let(_let(words, shingles), least), filled), packed)


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprint columns."""
    ones = int("1" * PER_LONG, 16)  # the lowest bit of each bin
    differing = F.lit(0)
    for k in range(BINS // PER_LONG):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(ones)))
    chance = 1 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))


def digits(fingerprint: Column | str) -> Column:
    """A fingerprint as 128 hex digits, one a bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), PER_LONG, "0")), "")


def _with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: its value in the row with the next larger ``doc_id``; the first row follows the last.

    Rows are grouped by ranges of ids.  Each group also gets the first row of
    the group after it, so every row finds its successor in its own group.
    Null ids come last; rows with one id are ordered by text.
    """
    n, low, high = docs.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    groups = min(max(n // GROUP_ROWS, 1), MOST_GROUPS)
    width = (high - low + 1) // groups + 1
    order = F.coalesce("doc_id", F.lit(high + 1))
    docs = docs.withColumn("order", order).withColumn("group", F.floor((F.col("order") - low) / width))
    # One row a group, so MOST_GROUPS bounds what is broadcast and what the window sees.
    firsts = docs.groupBy("group").agg(F.min("order").alias("first")).withColumn(
        "guest_of", F.coalesce(F.lag("group").over(Window.orderBy("group")), F.max("group").over(Window.partitionBy())))
    firsts = firsts.select("first", "guest_of")
    home = F.struct(F.col("group").alias("group"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("group"), F.lit(True).alias("guest"))
    placed = docs.join(F.broadcast(firsts), F.col("order") == F.col("first"), "left").withColumn(
        "at", F.explode(F.when(F.col("first").isNull(), F.array(home)).otherwise(F.array(home, guest))))
    following = Window.partitionBy("at.group").orderBy("at.guest", "order", "text")
    # All in one select: a window of its own for each column would shuffle the texts again.
    placed = placed.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return placed.where("not at.guest").drop("order", "group", "first", "guest_of", "at")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, and how it compares with an edited copy and with the next document.

    In the edited copy, the last half of the code points (rounded down) give way
    to as many, if there are so many, from the start of the next document.
    Null texts count as empty ones.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("bins", minhash("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half))
    df = (_with_next(docs, ["text", "bins"]).withColumn("n_chars", F.length("text").cast("long"))
          .select("doc_id", "n_chars", "bins", "next_bins", edited.alias("edited"))
          .select("*", minhash("edited").alias("edited_bins")))
    return df.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                     digits("bins").alias("fingerprint"), digits("edited_bins").alias("edited_fingerprint"),
                     likeness("bins", "edited_bins").alias("near_edited"), likeness("bins", "next_bins").alias("near_next"))
