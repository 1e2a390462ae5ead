"""Central-side jobs: applying change messages to the central tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.functions.codec import iso_text, with_decoded
from syncforge.operators import merge as m
from syncforge.operators import outcomes as oc
from syncforge.operators import validate as v
from syncforge.operators.extract import mark_synced, select_pending, select_snapshot, to_messages
from syncforge.plans.common import (ADMIN_CHANGES, DEFAULT_AS_OF, decoded_changes, site_table, spec,
                                    typed_frame)
from syncforge.session import cut_lineage, run_dir
from syncforge.sources.parts import replace_partitions
from syncforge.specs import BUSINESS_KEY, SITE_BY_TOPIC, TS, TableSpec

ORDERS = "dbo.Orders"
ADMIN_TOPICS = ["dbo.Users", "dbo.ProductAuth_Table", "dbo.ExtTestCodeConfiguration", "dbo.KafkaBrokerStatus"]


def accepted(spark: SparkSession, base: str, topic: str, deduplicate: bool = True
             ) -> DataFrame:
    """Validated, typed messages of one topic (see ``decoded_changes``)."""
    s = spec(topic)
    return v.accepted_records(decoded_changes(spark, base, [topic], deduplicate), s)


def central_orders(spark: SparkSession, base: str) -> DataFrame:
    """The central copy of the orders before the messages, with its registered types."""
    return typed_frame(site_table(spark, base, "central_orders"), spec(ORDERS))


def merge_latest(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """Central table of ``topic`` from empty: last message per key wins."""
    s = spec(topic)
    return m.latest_state(accepted(spark, base, topic, False), s.key_cols, s.names)


def key_lookup(spark: SparkSession, base: str) -> DataFrame:
    s = spec(ORDERS)
    msgs = accepted(spark, base, ORDERS).select("offset", *s.key_cols)
    return m.key_lookup(msgs, central_orders(spark, base), s.key_cols) \
        .select("offset", "OrderID", "LocationID", "found", "stored_status")


def guarded_outcomes(spark: SparkSession, base: str, topic: str, stored: DataFrame | None
                     ) -> DataFrame:
    """Status-guard outcomes of one topic's messages, including validation rejects.

    Messages are decoded once, to the few columns that decide.
    """
    columns = ["topic", "offset", "reason", "key", "status", "status_present"]
    rows = cut_lineage(oc.addressed(decoded_changes(spark, base, [topic])).select(*columns))
    if stored is not None:
        key = F.array(*[F.col(c) for c in spec(topic).key_cols])
        stored = stored.select(F.lit(topic).alias("topic"), key.alias("key"), F.col("DbStatus").alias("status"))
    labelled = oc.clinical_outcomes(rows.where("reason is null").drop("reason"), stored)
    rejects = rows.where("reason is not null").withColumn("outcome", F.lit(m.REJECT))
    return labelled.select("offset", "outcome", "reason").unionByName(rejects.select("offset", "outcome", "reason"))


def apply_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return guarded_outcomes(spark, base, ORDERS, central_orders(spark, base))


def orders_central_merge(spark: SparkSession, base: str) -> DataFrame:
    """Central orders after the order messages, under the status guard."""
    s = spec(ORDERS)
    return m.status_guard_state(accepted(spark, base, ORDERS, False), s.key_cols, s.names,
                                stored=central_orders(spark, base))


def upsert_status_guard(spark: SparkSession, base: str) -> DataFrame:
    s = spec("dbo.Test_Parameters")
    return m.status_guard_state(accepted(spark, base, s.topic, False), s.key_cols, s.names)


def upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    return merge_latest(spark, base, "dbo.Patient_Details")


def machines_central_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_latest(spark, base, "dbo.Machine")


def log_exception_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_latest(spark, base, "dbo.LogException")


def utility_exception_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_latest(spark, base, "dbo.UtilityException")


def location_master_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_latest(spark, base, "dbo.LocationMaster")


def qc_integration_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_latest(spark, base, "dbo.QCIntegrationTable")


def stored_text(s: TableSpec) -> Column:
    """Map from each registered column to its stored value as text; nulls keep their entry."""
    members = [(F.lit(c), iso_text(F.col(c)) if t == TS else F.col(c).cast("string")) for c, t in s.columns]
    return F.create_map(*[x for member in members for x in member])


def admin_tables_merge(spark: SparkSession, base: str) -> DataFrame:
    """Central users, authorised installations, test codes and broker status, one table each.

    Returns the rows of all four tables, with their values as text.
    """
    out = run_dir(spark, "admin_tables")
    log, rows = site_table(spark, base, ADMIN_CHANGES), []
    for s in map(spec, ADMIN_TOPICS):
        msgs = v.accepted_records(with_decoded(log.where(F.col("topic") == s.topic)), s)
        m.latest_state(msgs, s.key_cols, s.names).write.parquet(f"{out}/{s.table}")
        table = spark.read.schema(s.ddl).parquet(f"{out}/{s.table}")
        rows.append(table.select(F.lit(s.topic).alias("topic"), F.col(s.first_col).alias("pk"),
                                 "LocationID", stored_text(s).alias("fields")))
    return reduce(DataFrame.unionByName, rows)


def upsert_version_log(spark: SparkSession, base: str) -> DataFrame:
    s = spec("dbo.AppVersionLog")
    return m.version_log_state(accepted(spark, base, s.topic, False), s.key_cols, s.names)


def business_key_state(msgs: DataFrame, s: TableSpec, order: str = "offset") -> DataFrame:
    return m.business_key_state(msgs, s.key_cols, s.names, ["Id", "CreateDate"], order,
                                nullable_key=["MachineFId", "TestParamFID"])


def upsert_business_key(spark: SparkSession, base: str) -> DataFrame:
    s = spec("dbo.MachineMapping")
    assert s.rule == BUSINESS_KEY
    return business_key_state(accepted(spark, base, s.topic), s)


# Parts that a site's central rows are spread over, by key.
BUCKETS = 4
_WHERE = ["site", "bucket"]


def _placed(rows: DataFrame, s: TableSpec, buckets: int) -> DataFrame:
    """Add the partition that each row's key belongs to."""
    return rows.withColumns({"site": F.col(s.location_col), "bucket": F.pmod(F.xxhash64(*s.key_cols), F.lit(buckets)).cast("int")})


def apply_to_partitions(spark: SparkSession, table: str, msgs: DataFrame, s: TableSpec, batch: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of status-guarded messages into a stored central table, rewriting only partitions that change.

    The new partitions are written to the folder ``batch`` first.  A repeated
    batch that finds them complete only puts them in place, so a stop halfway
    loses nothing, and repeating the newest batch changes nothing.
    """
    columns = ", ".join([s.ddl, "site bigint", "bucket int"])
    try:
        spark.read.text(f"{batch}/_SUCCESS")
    except AnalysisException:
        stored = spark.read.schema(columns).parquet(table)
        outcomes = m.status_guard_outcomes(msgs, s.key_cols, stored=stored)
        changed = cut_lineage(_placed(outcomes.where(F.col("outcome").isin(m.INSERT, m.UPDATE)).select(*s.names, "offset"), s, buckets))
        around = stored.join(F.broadcast(changed.select(*_WHERE).distinct()), _WHERE, "left_semi")
        merged = m.latest_state(changed, s.key_cols, s.names, stored=around)
        _placed(merged, s, buckets).write.mode("overwrite").parquet(batch)
    replace_partitions(spark.read.schema(columns).parquet(batch), table, *_WHERE)


def partitioned_central_write(spark: SparkSession, base: str, buckets: int = 1) -> DataFrame:
    """Central orders stored by site, after the order messages rewrote the partitions that they changed."""
    s, out = spec(ORDERS), run_dir(spark, "central_orders_by_site")
    replace_partitions(_placed(central_orders(spark, base), s, buckets), f"{out}/table", *_WHERE)
    apply_to_partitions(spark, f"{out}/table", accepted(spark, base, ORDERS), s, f"{out}/batches/0", buckets)
    return spark.read.schema(s.ddl).parquet(f"{out}/table").select(*s.names)


def table_write(spark: SparkSession, base: str) -> DataFrame:
    """Central orders after a batch of messages, stored by site and key bucket and read back."""
    return partitioned_central_write(spark, base, BUCKETS)


def _site_order_messages(spark: SparkSession, base: str, as_of: dt.datetime | None
                         ) -> DataFrame:
    """Site orders as a sync cycle would send them (encoded JSON)."""
    spec_x = SITE_BY_TOPIC[ORDERS]
    orders = site_table(spark, base, spec_x.source)
    rows = select_pending(orders, spec_x, as_of) if as_of is not None else \
        select_snapshot(orders, spec_x)
    return to_messages(rows, spec_x)


def merge_site_messages(spark: SparkSession, base: str, messages: DataFrame) -> DataFrame:
    """Decode, validate and merge encoded site orders into the central orders.

    Site rows carry no arrival order; each key is sent once per cycle, so the
    primary key stands in for it.
    """
    s = spec(ORDERS)
    env = messages.select(F.lit(ORDERS).alias("topic"),
                          F.col("value").cast("binary").alias("value"),
                          F.col("pk").alias("offset"),
                          F.lit(None).cast("timestamp_ntz").alias("timestamp"))
    decoded = with_decoded(env)
    msgs = v.accepted_records(decoded, s)
    return m.status_guard_state(msgs, s.key_cols, s.names, stored=central_orders(spark, base))


def orders_roundtrip_sync(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Extract pending site orders, send them through the codec and merge them.

    The extract is materialised once, so the merged and the marked rows are
    the same; the new central table is committed before the site orders are
    marked synced.
    """
    spec_x = SITE_BY_TOPIC[ORDERS]
    messages = cut_lineage(_site_order_messages(spark, base, as_of))
    merged = merge_site_messages(spark, base, messages)
    table_dir = run_dir(spark, "central_orders")
    merged.write.parquet(f"{table_dir}/central")
    orders = site_table(spark, base, spec_x.source)
    mark_synced(orders, messages, "OrderID").write.parquet(f"{table_dir}/site_lab_orders")
    return spark.read.schema(spec(ORDERS).ddl).parquet(f"{table_dir}/central")


def snapshot_backfill_apply(spark: SparkSession, base: str) -> DataFrame:
    """Resend every eligible site order in full and merge it under the guard."""
    merged = merge_site_messages(spark, base, _site_order_messages(spark, base, None))
    path = run_dir(spark, "central_orders")
    merged.write.parquet(path)
    return spark.read.schema(spec(ORDERS).ddl).parquet(path)
