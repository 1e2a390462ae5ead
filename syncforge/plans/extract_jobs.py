"""Site-side jobs: scanning, selecting, encoding, publishing and marking rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.functions.codec import with_decoded
from syncforge.operators import extract as ex
from syncforge.operators import validate as v
from syncforge.plans.common import CHANGES, DEFAULT_AS_OF, site_table
from syncforge.session import run_dir
from syncforge.sources import topics as topic_io
from syncforge.sources.parts import read_parts, write_part
from syncforge.specs import SITE_BY_TOPIC, SITE_TABLES, ExtractSpec


# The expected results of the selection jobs as SQL, over the site tables as views, with
# the default run time (2024-03-15 00:00, so the lookback cutoff is
# 2024-03-12 00:00).
UNSYNCED_RESULTS_SQL = "SELECT ResultID, LocationID FROM test_parameters WHERE IsSync = 0"

RECENT_RESULTS_SQL = """
SELECT ResultID, LocationID FROM test_parameters
WHERE CreatedDate >= TIMESTAMP '2024-03-12 00:00:00'
"""

GATED_ORDERS_SQL = "SELECT OrderID, LocationID FROM lab_orders WHERE DbStatus BETWEEN 1 AND 5"

RESEND_ORDERS_SQL = """
SELECT OrderID, LocationID FROM lab_orders
WHERE (IsSync IN (0, 1) OR IsSync IS NULL) AND DbStatus BETWEEN 1 AND 5
"""

SITE_CENTRAL_DIFFERENCES_SQL = """
SELECT coalesce(s.OrderID, c.OrderID), coalesce(s.LocationID, c.LocationID),
       s.DbStatus, c.DbStatus,
       CASE WHEN c.OrderID IS NULL THEN 'site_only'
            WHEN s.OrderID IS NULL THEN 'central_only'
            ELSE 'status_differs' END
FROM lab_orders s FULL OUTER JOIN central_orders c
  ON s.OrderID = c.OrderID AND s.LocationID = c.LocationID
WHERE s.OrderID IS NULL OR c.OrderID IS NULL OR s.DbStatus IS DISTINCT FROM c.DbStatus
"""

WAITING_ROWS_BY_SITE_SQL = """
SELECT 'dbo.Test_Parameters', LocationID, count(*), min(CreatedDate)
FROM test_parameters WHERE IsSync = 0 GROUP BY LocationID
UNION ALL SELECT 'dbo.Orders', LocationID, count(*), min(CreatedDate)
FROM lab_orders WHERE IsSync = 0 GROUP BY LocationID
UNION ALL SELECT 'dbo.Patient_Details', LocationID, count(*), min(CreateDate)
FROM patient_details WHERE IsSync = 0 GROUP BY LocationID
UNION ALL SELECT 'dbo.Machine', LocationID, count(*), min(CreateDate)
FROM machine WHERE IsSync = 0 GROUP BY LocationID
UNION ALL SELECT 'dbo.LocationMaster', LocationID, count(*), min(CreateDate)
FROM location_master WHERE IsSync = 0 GROUP BY LocationID
"""

NEVER_SENT_ROWS_SQL = """
SELECT 'dbo.Test_Parameters', ResultID, LocationID, CreatedDate FROM test_parameters
WHERE IsSync = 0 AND DbStatus BETWEEN 1 AND 5
  AND (CreatedDate IS NULL OR CreatedDate < TIMESTAMP '2024-03-12 00:00:00')
UNION ALL
SELECT 'dbo.Orders', OrderID, LocationID, CreatedDate FROM lab_orders
WHERE IsSync = 0 AND DbStatus BETWEEN 1 AND 5
  AND (CreatedDate IS NULL OR CreatedDate < TIMESTAMP '2024-03-12 00:00:00')
UNION ALL
SELECT 'dbo.Patient_Details', PatientMasterID, LocationID, CreateDate FROM patient_details
WHERE IsSync = 0 AND (CreateDate IS NULL OR CreateDate < TIMESTAMP '2024-03-12 00:00:00')
"""


def _keys(df: DataFrame, pk: str) -> DataFrame:
    return df.select(pk, "LocationID")


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """A site table exactly as stored; columns are discovered from the source."""
    return site_table(spark, base, "test_parameters")


def unsynced_filter(spark: SparkSession, base: str) -> DataFrame:
    return _keys(ex.unsynced(site_table(spark, base, "test_parameters")), "ResultID")


def lookback_filter(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF
                    ) -> DataFrame:
    rows = ex.lookback(site_table(spark, base, "test_parameters"), "CreatedDate", as_of)
    return _keys(rows, "ResultID")


def status_range_filter(spark: SparkSession, base: str) -> DataFrame:
    return _keys(ex.status_gate(site_table(spark, base, "lab_orders")), "OrderID")


def snapshot_filter(spark: SparkSession, base: str) -> DataFrame:
    orders = site_table(spark, base, "lab_orders")
    return _keys(ex.select_snapshot(orders, SITE_BY_TOPIC["dbo.Orders"]), "OrderID")


def exclude_columns(spark: SparkSession, base: str) -> DataFrame:
    spec = SITE_BY_TOPIC["dbo.Test_Parameters"]
    return ex.exclude_columns(site_table(spark, base, spec.source), spec.exclude)


def encode_json(spark: SparkSession, base: str) -> DataFrame:
    orders = site_table(spark, base, "lab_orders")
    from syncforge.functions.codec import encode_row
    return orders.select("OrderID", "LocationID", encode_row(orders).alias("value"))


def _messages(spark: SparkSession, base: str, spec: ExtractSpec, as_of: dt.datetime | None
              ) -> DataFrame:
    table = site_table(spark, base, spec.source)
    rows = ex.select_pending(table, spec, as_of) if as_of is not None else \
        ex.select_snapshot(table, spec)
    return ex.to_messages(rows, spec)


def _all_messages(spark: SparkSession, base: str, as_of: dt.datetime | None) -> DataFrame:
    out = None
    for spec in SITE_TABLES:
        m = _messages(spark, base, spec, as_of)
        out = m if out is None else out.unionByName(m)
    return out


def incremental_messages(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF
                         ) -> DataFrame:
    """Pending rows of every shipped table, encoded (no side effects)."""
    return _all_messages(spark, base, as_of)


def snapshot_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every row a full resend sends, encoded (no side effects)."""
    return _all_messages(spark, base, None)


def multi_table_extract(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF
                        ) -> DataFrame:
    """Messages per configured table; if tables fail, the rest are still counted before it raises.

    Each table's extract runs (and may fail) on its own; only its count, one
    row per table, reaches the driver.
    """
    counts, failures = [], []
    for spec in SITE_TABLES:
        try:
            counts.append((spec.topic, _messages(spark, base, spec, as_of).count()))
        except Exception as exc:  # one table's failure must not stop the others
            failures.append(exc)
    if failures:
        raise ExceptionGroup(f"tables failed; counted {counts}", failures)
    return spark.createDataFrame(counts, "topic string, messages bigint")


_MESSAGES = "topic string, pk bigint, LocationID bigint, value string, cycle string, source string"
_SENT = "topic string, pk bigint, LocationID bigint, cycle string, source string"


def published(spark: SparkSession, out: str) -> DataFrame:
    """The messages that extract cycles have put on the topics in ``out``."""
    return read_parts(spark, f"{out}/topics", _MESSAGES)


def sent_rows(spark: SparkSession, out: str) -> DataFrame:
    """The log of sent rows: key, site and the cycle that sent them."""
    return read_parts(spark, f"{out}/sent", _SENT)


def sync_cycle(spark: SparkSession, table: Callable[[str], DataFrame], out: str, as_of: dt.datetime | None,
               publish: Callable[..., None] = write_part) -> None:
    """One extract cycle over every shipped table: publish pending rows, then log those that were published.

    ``table`` reads a site table as it is now.  Rows that an earlier cycle has
    logged aren't sent again, whatever their flag says.  Without ``as_of``
    everything eligible is sent in full.  Tables are isolated: after a failure
    the next one still runs, and all failures are raised together at the end.
    A cycle that is repeated leaves out tables that it has logged and sends the others anew.
    """
    cycle = as_of.isoformat() if as_of else "all"
    sent = sent_rows(spark, out)
    done = {r[0] for r in sent.where(F.col("cycle") == cycle).select("source").distinct().collect()}
    failures = []
    for spec in SITE_TABLES:
        if spec.source in done:
            continue
        try:
            live = table(spec.source)
            rows = ex.select_pending(live, spec, as_of) if as_of else ex.select_snapshot(live, spec)
            messages = ex.to_messages(rows, spec)
            if as_of:
                messages = messages.join(sent.where(F.col("cycle") != cycle), ["topic", "pk", "LocationID"], "left_anti")
            publish(messages, f"{out}/topics", cycle=cycle, source=spec.source)
            # Only what stands on the topic counts as sent.  A row without a key can't be marked.
            written = published(spark, out).where((F.col("cycle") == cycle) & (F.col("source") == spec.source))
            write_part(written.where("pk is not null").select("topic", "pk", "LocationID"), f"{out}/sent", cycle=cycle, source=spec.source)
        except Exception as exc:  # keep the cycle going for the other tables
            exc.add_note(f"while sending {spec.source}")
            failures.append(exc)
    if failures:
        raise ExceptionGroup("tables failed; the others were sent and logged", failures)


def with_marks(table: DataFrame, spec: ExtractSpec, sent: DataFrame) -> DataFrame:
    """A site table with ``IsSync`` 1 on the rows that the log of sent rows names."""
    return ex.mark_synced(table, sent.where(F.col("topic") == spec.topic), table.columns[0])


def _cycle(spark: SparkSession, base: str, out: str, as_of: dt.datetime | None) -> DataFrame:
    sync_cycle(spark, lambda name: site_table(spark, base, name), out, as_of)
    return published(spark, out).drop("cycle", "source")


def incremental_sync(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Send pending rows of every table and log them; returns the messages read back from the topics."""
    return _cycle(spark, base, run_dir(spark, "incremental_sync"), as_of)


def snapshot_resend(spark: SparkSession, base: str) -> DataFrame:
    """Send every eligible row in full, sent before or not."""
    return _cycle(spark, base, run_dir(spark, "snapshot_resend"), None)


def mark_synced(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``test_parameters`` after a cycle: rows found on the topic are marked, and the marked table is stored."""
    out, spec = run_dir(spark, "mark_synced"), SITE_BY_TOPIC["dbo.Test_Parameters"]
    _cycle(spark, base, out, as_of)
    with_marks(site_table(spark, base, spec.source), spec, sent_rows(spark, out)).write.parquet(f"{out}/{spec.source}")
    return spark.read.parquet(f"{out}/{spec.source}").select("ResultID", "LocationID", "IsSync")


def extract_restart(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    out: str | None = None) -> DataFrame:
    """Finish the extract cycle that stopped part-way in folder ``out``; a new folder gets a whole cycle.

    Returns every message published so far.
    """
    return _cycle(spark, base, out or run_dir(spark, "extract_restart"), as_of)


def lost_rows_resend(spark: SparkSession, base: str) -> DataFrame:
    """Send again the rows that are marked as sent although no message of theirs reached the log.

    Any readable message with the row's key and site proves delivery, also one
    with older values.  Returns the keys of the rows that were sent.
    """
    log = site_table(spark, base, CHANGES).where(F.col("topic").isin([s.topic for s in SITE_TABLES]))
    delivered = with_decoded(log).where("valid").select(
        "topic", v.any_pk().alias("pk"), v.any_location().alias("LocationID")).distinct()
    marked = [ex.to_messages(ex.select_snapshot(site_table(spark, base, s.source), s).where("IsSync = 1"), s)
              for s in SITE_TABLES]
    lost = reduce(DataFrame.unionByName, marked).join(delivered, ["topic", "pk", "LocationID"], "left_anti")
    topics = f"{run_dir(spark, 'lost_rows_resend')}/topics"
    topic_io.publish_to_folder(lost, topics)
    return topic_io.read_published(spark, topics).select("topic", "pk", "LocationID")


def topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every site order to ``dbo.Orders`` and return what was written."""
    spec = SITE_BY_TOPIC["dbo.Orders"]
    orders = site_table(spark, base, spec.source)
    msgs = ex.to_messages(orders, spec)
    out = run_dir(spark, "topic_publish")
    topic_io.publish_to_folder(msgs, f"{out}/topics")
    written = topic_io.read_published(spark, f"{out}/topics")
    return written.select("topic", F.lit(None).cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))


def sync_backlog_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Rows still waiting per site and table, with the oldest creation date."""
    out = None
    for spec in SITE_TABLES:
        table = site_table(spark, base, spec.source)
        created = "CreatedDate" if "CreatedDate" in table.columns else "CreateDate"
        part = (ex.unsynced(table).groupBy("LocationID")
                .agg(F.count(F.lit(1)).alias("waiting"), F.min(created).alias("oldest"))
                .select(F.lit(spec.topic).alias("table"), "LocationID", "waiting", "oldest"))
        out = part if out is None else out.unionByName(part)
    return out


def stale_unsynced_rows(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF
                        ) -> DataFrame:
    """Unsynced rows the incremental cycle never sends (too old or undated)."""
    out = None
    for spec in SITE_TABLES:
        if not spec.lookback_col:
            continue
        table = site_table(spark, base, spec.source)
        part = ex.stale_rows(table, spec, as_of).select(
            F.lit(spec.topic).alias("table"), F.col(table.columns[0]).alias("pk"),
            "LocationID", F.col(spec.lookback_col).alias("dated"))
        out = part if out is None else out.unionByName(part)
    return out


def site_central_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Orders missing on either side, or held at different statuses."""
    site = site_table(spark, base, "lab_orders").select(
        "OrderID", "LocationID", F.col("DbStatus").alias("site_status"),
        F.lit(True).alias("_at_site"))
    central = site_table(spark, base, "central_orders").select(
        "OrderID", "LocationID", F.col("DbStatus").alias("central_status"),
        F.lit(True).alias("_at_central"))
    both = site.join(central, ["OrderID", "LocationID"], "full_outer")
    issue = (F.when(F.col("_at_central").isNull(), F.lit("site_only"))
             .when(F.col("_at_site").isNull(), F.lit("central_only"))
             .when(~F.col("site_status").eqNullSafe(F.col("central_status")),
                   F.lit("status_differs")))
    return (both.select("OrderID", "LocationID", "site_status", "central_status",
                        issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
