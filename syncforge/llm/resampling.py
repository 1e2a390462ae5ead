"""Importance resampling: draw the documents that look most like a target.

Words and pairs of words are counted in buckets, over all documents and over
the target's texts.  A bucket that is more frequent in the target gains.  A
document's weight is the mean gain of its features.  Random noise is added to
the weights, so that taking the highest scores draws without replacement, in
proportion to how likely the target is against the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.llm.storage import free_name, stored
from syncforge.llm.word_buckets import word_buckets
from syncforge.operators.ordering import global_rank

BUCKETS = 10_000
SEED = 7
# Words that a document needs to be drawn, and the share of those documents that is, in percent.
MIN_WORDS, DRAWN_PERCENT = 20, 25


def _counts(features: DataFrame, column: str, buckets: int) -> np.ndarray:
    """How often each bucket occurs; one number for each bucket reaches the driver."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select(F.explode(column).alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weight(buckets: Column | str, gain: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def means(lists: pa.Array) -> pa.Array:
        ends = lists.offsets.to_numpy().astype(np.int64)
        sums = np.concatenate(([0], np.cumsum(gain[lists.flatten().to_numpy(zero_copy_only=False)])))
        sizes = np.diff(ends)
        return pa.array((sums[ends[1:] - ends[0]] - sums[ends[:-1] - ends[0]]) // np.maximum(sizes, 1))

    return means(buckets)


def noise(key: Column | str, seed: int) -> Column:
    """Gumbel noise times a thousand, rounded down, the same for a key in every run; a null key counts as empty text."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def scored(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
           buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``docs`` without ``text``, with ``n_features``, ``weight``, ``score`` and ``rank``, which counts from 1.

    The drawn documents have a rank, in the order of their scores and then of
    their keys; the others have null.  Null and wordless texts have no features
    and weigh 0.  Rows may repeat, and each is drawn on its own.  Columns of
    ``docs`` that bear the new names must be renamed first.
    """
    features = free_name(docs, "features")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    found = stored(docs.select(*others, word_buckets(text, buckets).alias(features)), "features")
    wanted = target.select(word_buckets(target_text, buckets)["buckets"].alias("buckets"))
    gain = gains(_counts(found, f"{features}.buckets", buckets), _counts(wanted, "buckets", buckets))
    weighed = found.select(*others, F.size(f"{features}.buckets").cast("long").alias("n_features"),
                           F.col(f"{features}.n_words").alias("n_words_"), _weight(f"{features}.buckets", gain).alias("weight"))
    weighed = stored(weighed.withColumn("score", F.col("weight") + noise(key, seed)), "weighed")
    able = F.col("n_words_") >= MIN_WORDS
    drawn = weighed.where(able).count() * DRAWN_PERCENT // 100
    ranked = global_rank(weighed.where(able), [F.desc("score"), F.asc_nulls_last(key), F.asc("n_features")], name="rank")
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    return ranked.withColumn("rank", rank).unionByName(
        weighed.where(~able).withColumn("rank", F.lit(None).cast("long"))).drop("n_words_")


def resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The drawn documents themselves, with all their columns, their ``weight``, ``score`` and ``rank``."""
    own = free_name(docs, "own_text")
    return (scored(docs.withColumn(own, F.col(text)), target, key, text, **options).where("rank is not null")
            .withColumnRenamed(own, text).drop("n_features"))
