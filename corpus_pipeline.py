"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncforge.llm.mixing import mixed
from syncforge.llm.packing import packed
from syncforge.llm.repetition import repetition
from syncforge.llm.simhash import without_near_duplicates
from syncforge.llm.storage import stored


# Bytes of texts that Spark hands to a Python worker at once; one longer text goes alone.
BATCH_BYTES = 8 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Keep whole texts in Python workers from adding up to much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repeat themselves or consist of symbols."""
    _bound_batches(spark)
    return docs.where(repetition("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _bound_batches(spark)
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    _bound_batches(spark)
    return packed(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
