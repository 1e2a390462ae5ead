"""Shared inputs and default parameters of the jobs.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables (one Parquet dataset per table), plus keyword parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.functions.codec import with_decoded
from syncforge.session import configure
from syncforge.sources.tables import read_envelopes, read_table
from syncforge.specs import REGISTRY, TableSpec

# Default run time of the jobs: the end of the period the tables cover.
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 0, 0, 0)
# Liveness timeout of the central consumer, in seconds.
DEFAULT_TIMEOUT = 60.0

CHANGES = "change_messages"
ADMIN_CHANGES = "admin_messages"
HEARTBEATS = "heartbeat_messages"


def prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def decoded_changes(spark: SparkSession, base: str, topics: list[str] | None = None,
                    deduplicate: bool = True) -> DataFrame:
    """Change messages with ``valid`` and ``fields``.

    ``deduplicate=False`` keeps repeated exports of one (topic, offset): they
    are identical rows, so jobs whose result is a keyed ``min_by``/``max_by``
    over the offset are unchanged by them and skip a shuffle of the raw
    message bytes.
    """
    prepare(spark)
    if deduplicate:
        return with_decoded(read_envelopes(spark, base, CHANGES, topics))
    df = read_table(spark, base, CHANGES)
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return with_decoded(df)


def decoded_heartbeats(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return with_decoded(read_envelopes(spark, base, HEARTBEATS))


def site_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def typed_frame(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a stored table to the registered column types, in registered order."""
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in spec.columns])


def spec(topic: str) -> TableSpec:
    return REGISTRY[topic]
