"""Jobs over whole tables: ``(spark, tables)``, where ``tables`` is the folder that holds them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.llm.bpe import decoded, encoded
from syncforge.llm.licenses import declared_licenses
from syncforge.llm.minhash import fingerprints
from syncforge.llm.mixing import mix_plan_table
from syncforge.llm.packing import packed
from syncforge.llm.repetition import repetition
from syncforge.llm.resampling import scored
from syncforge.llm.sharding import sharded
from syncforge.llm.simhash import near_duplicates
from syncforge.llm.storage import if_small, stored
from syncforge.llm.token_counts import section_tokens
from syncforge.llm.url_rules import judged
from syncforge.llm.vector_codes import codebooks, coded


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How often a training mix takes each document, and its source's target."""
    return mix_plan_table(_table(spark, tables, "documents"))


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document declares."""
    return _table(spark, tables, "documents").select(
        "doc_id", declared_licenses("text").alias("found")).select("doc_id", "found.*")


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judged(_table(spark, tables, "pages"))


def count_section_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document's source, language and every line of its text."""
    return _table(spark, tables, "documents").select("doc_id", F.inline(section_tokens("source", "lang", "text")))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, tables, "documents"))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept for training."""
    docs = _table(spark, tables, "documents")
    return docs.select("doc_id", repetition("text").alias("measures")).select("doc_id", "measures.*")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The training sequence and place of each piece of each document."""
    return packed(_table(spark, tables, "documents"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of each document in a shuffled corpus."""
    return sharded(_table(spark, tables, "documents"))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """MinHash fingerprints of documents and of edited copies, and how alike they are."""
    return fingerprints(_table(spark, tables, "documents"))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = encoded(_table(spark, tables, "documents").select("doc_id", "text"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(decoded("ids"), 256).alias("decoded_sha256"))


def compress_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's code and error, with the error of its label and a digest of the codebooks."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    books = codebooks(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = stored(coded(vectors, "embedding", books).select("vec_id", "label", "coded.code", "coded.error"), "codes")
    errors = if_small(rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def resample_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much each document looks like the benchmark's texts, and which ones a draw takes."""
    return scored(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "benchmark"))
