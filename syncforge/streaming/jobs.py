"""Stream jobs over exported topic logs.

Each job reads a log table as a file stream to its end.  Every micro-batch is
stored as one part of a table, which a repeated attempt replaces, and the job
returns what was stored, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.functions.codec import to_json_object, with_decoded
from syncforge.operators import liveness as lv
from syncforge.operators import validate as v
from syncforge.operators.merge import INSERT, SKIP, UPDATE, latest_state
from syncforge.plans.central_jobs import central_orders, stored_text
from syncforge.plans.common import (ADMIN_CHANGES, CHANGES, DEFAULT_AS_OF, DEFAULT_TIMEOUT, HEARTBEATS, prepare,
                                    site_table, spec)
from syncforge.session import run_dir
from syncforge.sources.parts import read_parts, write_part
from syncforge.sources.tables import ENVELOPE_DDL, read_table
from syncforge.specs import OPERATIONAL_TOPICS
from syncforge.streaming.consumers import ATOMIC_BATCH, QUARANTINED, CentralConsumer, NewMessages, consume, run_stream


# Bytes of log files that a micro-batch takes, or one file if that is larger.  Every micro-batch
# has a fixed cost and looks at what is stored, so a long log must not be read in many small ones.
BATCH_BYTES = 1 << 30


def log_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A log table read as a stream from its start, in micro-batches of bounded size, however many files it has."""
    prepare(spark)
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(ENVELOPE_DDL).option("maxBytesPerTrigger", BATCH_BYTES)
    files = spark.read.schema(ENVELOPE_DDL).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single file can't be a stream source itself: read its folder, and no other file in it.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def _kept_messages(stream: DataFrame, out: str, rows, ddl: str) -> DataFrame:
    """What ``rows`` makes of the stream's messages, once for each message, stored and read back.

    ``rows`` must keep ``topic`` and ``offset``, which tell repeated messages.
    """
    spark, ddl = stream.sparkSession, f"{ddl}, run bigint"
    new = NewMessages(lambda run: read_parts(spark, f"{out}/rows", ddl).where(F.col("run") < run))
    run_stream(stream, lambda batch, run: write_part(rows(new.of(batch, run)), f"{out}/rows", run=run), f"{out}/checkpoint")
    return read_parts(spark, f"{out}/rows", ddl).drop("run")


def topic_subscribe(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct (topic, offset) delivered once, envelope unchanged."""
    return _kept_messages(log_stream(spark, base, CHANGES), run_dir(spark, "topic_subscribe"), lambda new: new, ENVELOPE_DDL)


def topic_tail(spark: SparkSession, base: str, topic: str = "dbo.Orders") -> DataFrame:
    """One topic from its start, decoded, written to a sink and read back."""
    stream = log_stream(spark, base, CHANGES).where(F.col("topic") == topic)
    shown = lambda new: with_decoded(new).select("topic", "offset", "timestamp", "valid", "fields")
    return _kept_messages(stream, run_dir(spark, "topic_tail"), shown,
                          "topic string, `offset` bigint, `timestamp` timestamp_ntz, valid boolean, fields map<string,string>").drop("topic")


def message_volume_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Messages and undecodable messages per topic and arrival hour; late messages count in their hour."""
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")
    counted = _kept_messages(log_stream(spark, base, CHANGES), run_dir(spark, "message_volume_by_hour"),
                             lambda new: with_decoded(new).select("topic", "offset", hour, "valid"),
                             "topic string, `offset` bigint, hour timestamp_ntz, valid boolean")
    return counted.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("valid")).alias("undecodable"))


# -------------------------------------------------------------- consumers

def _clinical_stream(spark: SparkSession, base: str) -> DataFrame:
    return log_stream(spark, base, CHANGES).where(~F.col("topic").isin(OPERATIONAL_TOPICS))


def clinical(spark: SparkSession, base: str, out: str) -> CentralConsumer:
    """Apply the clinical topics in folder ``out``, on top of the central orders as they were."""
    return consume(_clinical_stream(spark, base), out, {"dbo.Orders": central_orders(spark, base)})


def stream_apply_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Clinical consumer over the change log: one outcome per message."""
    return clinical(spark, base, run_dir(spark, "stream_apply_lenient")).outcomes().drop("batch")


def stream_restart_recovery(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Finish the clinical apply that stopped in folder ``out``, wherever it did; a new folder gets a whole run."""
    return clinical(spark, base, out or run_dir(spark, "stream_restart_recovery")).outcomes().drop("batch")


def operational(spark: SparkSession, base: str, batch_size: int = ATOMIC_BATCH) -> CentralConsumer:
    """Apply the operational topics of a log that has ended."""
    stream = log_stream(spark, base, CHANGES).where(F.col("topic").isin(OPERATIONAL_TOPICS))
    return consume(stream, run_dir(spark, "operational"), batch_size=batch_size, log_ended=True)


def stream_apply_atomic(spark: SparkSession, base: str, batch_size: int = ATOMIC_BATCH) -> DataFrame:
    """Operational consumer: batch, topic, offset and outcome of every message."""
    return operational(spark, base, batch_size).outcomes().drop("reason")


def standing_consumer(spark: SparkSession, base: str, out: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Bring all central tables in ``out`` up to date from both change logs, and tell what became of each message.

    Run again with the same folder, it takes only what arrived since.
    """
    stream = log_stream(spark, base, CHANGES).unionByName(log_stream(spark, base, ADMIN_CHANGES))
    consumer = consume(stream, out or run_dir(spark, "standing_consumer"), {"dbo.Orders": central_orders(spark, base)},
                       trigger, log_ended=True)
    return consumer.outcomes().select("topic", "offset", "outcome")


def quarantine_replay(spark: SparkSession, base: str, batch_size: int = ATOMIC_BATCH) -> DataFrame:
    """Operational tables once quarantined batches were corrected and applied in their places, as text fields."""
    consumer = operational(spark, base, batch_size)
    consumer.replay(read_table(spark, base, "message_corrections"))
    consumer.write_tables()
    tables = [consumer.central_rows(t).select(F.lit(t).alias("topic"), "first_offset", "last_offset", stored_text(spec(t)).alias("fields"))
              for t in OPERATIONAL_TOPICS]
    return reduce(DataFrame.unionByName, tables)


# Times that publishing acknowledgements is tried before its error is raised.
ATTEMPTS = 5
_ACK = "table string, offset bigint, record_id bigint, location bigint"


def publish_acks(consumer: CentralConsumer, publish=write_part, attempts: int = ATTEMPTS) -> DataFrame:
    """Acknowledge applied and skipped operational messages on the ack topic; return all acknowledgements on it.

    The consumer has stored the outcomes before.  Only messages without an
    acknowledgement get one.  A failed attempt is repeated, and replaces what it had written.
    """
    topic, since = f"{consumer.out}/acks", "-".join(map(str, consumer.last_entry()))
    published = read_parts(consumer.spark, topic, "topic string, value string, since string")
    read = F.inline(F.array(F.from_json("value", _ACK)))
    rows = consumer.rows().where(F.col("topic").isin(OPERATIONAL_TOPICS) & F.col("outcome").isin(INSERT, UPDATE, SKIP))
    rows = rows.select(F.col("topic").alias("table"), "offset", v.any_pk().alias("record_id"), v.any_location().alias("location"))
    rows = rows.join(published.where(F.col("since") != since).select(read), ["table", "offset"], "left_anti")
    acks = rows.select(F.lit("site_acks").alias("topic"), to_json_object(*rows.columns).alias("value"))
    for attempt in range(1, attempts + 1):
        try:
            publish(acks, topic, since=since)
            break
        except Exception:
            if attempt == attempts:
                raise
    return read_parts(consumer.spark, topic, published.schema).select(read)


def ack_stream(spark: SparkSession, base: str, batch_size: int = ATOMIC_BATCH) -> DataFrame:
    """The acknowledgements that sites get for applied and skipped operational messages."""
    return publish_acks(operational(spark, base, batch_size))


def batch_summary(spark: SparkSession, base: str, batch_size: int = ATOMIC_BATCH) -> DataFrame:
    """Messages per (batch, topic, outcome); ``failed`` marks quarantined batches.

    The summary is stored beside the consumer's other tables, and so is an
    alert for each failed batch with its number of messages and invalid ones.
    """
    consumer = operational(spark, base, batch_size)
    summary = (consumer.outcomes().groupBy("batch", "topic", "outcome")
               .agg(F.count(F.lit(1)).alias("messages"))
               .withColumn("failed", F.col("outcome") == QUARANTINED))
    summary.write.parquet(f"{consumer.out}/summary")
    alerts = consumer.quarantined().groupBy("batch").agg(
        F.count(F.lit(1)).alias("messages"), F.count("reason").alias("invalid"))
    alerts.write.parquet(f"{consumer.out}/alerts")
    return spark.read.schema(summary.schema).parquet(f"{consumer.out}/summary")


# -------------------------------------------------------------- liveness

_HEARD_DDL = "`offset` bigint, producer_id string, producer_name string, location_id string, last_heartbeat timestamp_ntz, run bigint"


def heard(spark: SparkSession, base: str, out: str, rows=lambda new: new) -> DataFrame:
    """Valid heartbeats of the stream, reduced by ``rows`` in each micro-batch; invalid ones go to quarantine."""
    def handle(batch: DataFrame, run: int) -> None:
        # Both writes read the decoded messages, which are kept so that they are parsed once.
        # All have the same topic, so the sort that finds repeated ones compares offsets first.
        decoded = with_decoded(batch.dropDuplicates(["offset", "topic"])).select("offset", "value", "valid", "fields").persist()
        write_part(rows(lv.valid_heartbeats(decoded)), f"{out}/heard", run=run)
        write_part(lv.heartbeat_quarantine(decoded), f"{out}/quarantine", run=run)
        decoded.unpersist()

    run_stream(log_stream(spark, base, HEARTBEATS), handle, f"{out}/checkpoint")
    return read_parts(spark, f"{out}/heard", _HEARD_DDL).drop("run")


def liveness_monitor(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Producer status after the heartbeat stream, swept at ``as_of``.

    Each micro-batch stores one row a producer: its heartbeat with the highest
    offset.  The highest of all counts, whatever order they came in and however often.
    """
    columns = ["offset", *[c for c in lv.STATUS_COLUMNS if c != "status"]]
    last = heard(spark, base, run_dir(spark, "liveness_monitor"), lambda new: latest_state(new, ["producer_id"], columns))
    initial = site_table(spark, base, "producer_status").select(*lv.STATUS_COLUMNS)
    return lv.liveness_sweep(lv.heartbeat_upsert(initial, last), as_of, timeout)


def producer_outages(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Heartbeat gaps longer than the timeout per producer.

    The stream appends each batch's valid heartbeat times; gaps come from the
    collected times in time order, so late heartbeats still close their gaps.
    """
    return lv.outages(heard(spark, base, run_dir(spark, "producer_outages")), timeout, as_of)
