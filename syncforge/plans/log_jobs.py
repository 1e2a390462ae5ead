"""Jobs over whole change logs: which fields sites send, which messages are still needed, and a copy without personal data."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.functions.codec import present, to_integer, to_wall_time, typed, with_decoded
from syncforge.operators import masking
from syncforge.operators import validate as v
from syncforge.operators.merge import effective_status
from syncforge.plans.common import ADMIN_CHANGES, CHANGES, decoded_changes, prepare
from syncforge.session import run_dir
from syncforge.sources.tables import distinct_rows, read_table
from syncforge.specs import BUSINESS_KEY, INT, LONG, REGISTRY, STATUS_GUARD, TS, VERSION_LOG, TableSpec


def _column_types() -> Column:
    """Literal map from topic to the registered columns and their types."""
    entries = []
    for topic, spec in REGISTRY.items():
        entries += [F.lit(topic), F.create_map(*[F.lit(x) for column in spec.columns for x in column])]
    return F.create_map(*entries)


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each topic's records lack a field, hold null in it, or hold a value of the wrong type.

    Every registered column and every field that a record has gives a row, so
    both forgotten and unknown fields show up.
    """
    prepare(spark)
    log = read_table(spark, base, CHANGES).unionByName(read_table(spark, base, ADMIN_CHANGES))
    records = with_decoded(distinct_rows(log)).where(F.col("valid") & v.routed())
    types = F.try_element_at(_column_types(), F.col("topic"))
    named = records.select("topic", "fields", types.alias("types")).select(
        "topic", "fields", "types", F.explode(F.array_union(F.map_keys("fields"), F.map_keys("types"))).alias("field"))
    kind, text = F.try_element_at("types", F.col("field")), F.try_element_at("fields", F.col("field"))
    value = (F.when(kind == LONG, to_integer(text, LONG).isNotNull()).when(kind == INT, to_integer(text, INT).isNotNull())
             .when(kind == TS, to_wall_time(text).isNotNull()).otherwise(True))
    there = F.map_contains_key("fields", F.col("field"))
    return named.groupBy("topic", "field").agg(
        F.bool_or(kind.isNotNull()).alias("registered"),
        F.count_if(~there).alias("absent"),
        F.count_if(there & text.isNull()).alias("nulls"),
        F.count_if(text.isNotNull() & ~value).alias("unusable"),
        F.count_if(text.isNotNull() & value).alias("usable"))


def _row_key(spec: TableSpec) -> Column:
    """The central row that a message goes to; a mapping without a complete business key is a row of its own."""
    key = [typed(F.col("fields"), c, LONG) for c in spec.key_cols]
    if spec.rule == BUSINESS_KEY:
        key.append(F.when(key[0].isNull() | key[1].isNull(), F.col("offset")))
    return F.array(*key)


def needed_messages(decoded: DataFrame) -> DataFrame:
    """``topic`` and ``offset`` of the messages that rebuild all central tables from empty.

    These are the last message applied to each row and, for mappings, the one
    that created it.  One pass reads narrow rows, and the aggregate combines
    them before the shuffle, so a key with very many messages is no burden.
    """
    flagged = [s for s in REGISTRY.values() if s.rule in (VERSION_LOG, BUSINESS_KEY)]
    topics = {rule: [t for t, s in REGISTRY.items() if s.rule == rule] for rule in (STATUS_GUARD, BUSINESS_KEY)}
    status = typed(F.col("fields"), "DbStatus", INT)
    rows = (v.with_reason(decoded).where(F.col("reason").isNull())
            .where(F.coalesce(v.per_topic(v.apply_flag, flagged), F.lit(True)))
            .select("topic", "offset", v.per_topic(_row_key).alias("row_key"), status.alias("status"),
                    effective_status(status, present(F.col("fields"), "DbStatus")).alias("level")))
    # Under the status guard, the first message to reach the highest status is the last one applied.
    height = F.when(F.col("level").isNotNull(), F.struct("level", -F.col("offset")))
    ends = rows.groupBy("topic", "row_key").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"),
        F.min_by("status", "offset").alias("first_status"), F.max_by("offset", height).alias("highest"))
    guarded = F.when(F.col("first_status").isNull(), F.col("first")).otherwise(F.col("highest"))
    needed = (F.when(F.col("topic").isin(topics[STATUS_GUARD]), F.array(guarded))
              .when(F.col("topic").isin(topics[BUSINESS_KEY]), F.array_distinct(F.array("first", "last")))
              .otherwise(F.array("last")))
    return ends.select("topic", F.explode(needed).alias("offset"))


def compact_change_log(spark: SparkSession, base: str) -> DataFrame:
    """The change log without the messages that no central row depends on, written as a log of its own."""
    needed = needed_messages(decoded_changes(spark, base, deduplicate=False))
    log = distinct_rows(read_table(spark, base, CHANGES).join(needed, ["topic", "offset"], "left_semi"))
    path = f"{run_dir(spark, 'compact_change_log')}/{CHANGES}.parquet"
    log.select("key", "value", "topic", "partition", "offset", "timestamp").write.parquet(path)
    return spark.read.parquet(path)


def masked_change_log(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """Copy both change logs for developers and testers, with stand-ins for people, logins and authorisation keys.

    Each log is written in its original form and works as before.  Messages
    that can't be masked (unreadable, or of unknown topics) and unregistered
    fields are left out.  The same ``secret`` gives the same stand-ins;
    without one, a new one is drawn for this copy.  The result lists each
    copied message with its untouched and its masked fields.
    """
    prepare(spark)
    secret = secrets.token_bytes(32) if secret is None else secret
    folder = run_dir(spark, "masked_change_log")
    for name in (CHANGES, ADMIN_CHANGES):
        records = with_decoded(distinct_rows(read_table(spark, base, name).where(v.routed()))).where("valid")
        value = masking.message_value(masking.masked_fields(F.col("fields"), secret))
        records.select("key", value.alias("value"), "topic", "partition", "offset", "timestamp").write.parquet(f"{folder}/{name}.parquet")
    copies = with_decoded(reduce(DataFrame.unionByName, [read_table(spark, folder, name) for name in (CHANGES, ADMIN_CHANGES)]))
    return copies.select("topic", "offset", F.map_filter("fields", lambda name, _: ~masking.is_personal(name)).alias("kept"),
                         F.map_filter("fields", lambda name, _: masking.is_personal(name)).alias("masked"))
