"""Site liveness from heartbeat messages.

Each site installation sends ``{producer_id, producer_name, location_id,
timestamp}`` heartbeats.  The central status table keeps one row per
producer; a heartbeat marks its producer alive, and a sweep on the
consumer's own clock marks producers silent longer than a timeout dead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncforge.functions.codec import field_text, present, to_wall_time
from syncforge.operators.extract import wall_time
from syncforge.operators.merge import latest_state

STATUS_COLUMNS = ["producer_id", "producer_name", "location_id", "last_heartbeat", "status"]
# Heartbeat time chunk for per-producer scans, in microseconds (one hour).
TIME_CHUNK_MICROS = 3_600_000_000


def heartbeat_reason() -> Column:
    """First failing check of a decoded heartbeat (null when it can update liveness)."""
    fields = F.col("fields")
    return (F.when(~F.col("valid"), F.lit("undecodable"))
            .when(field_text(fields, "producer_id").isNull(), F.lit("missing producer"))
            .when(~present(fields, "producer_name") | ~present(fields, "location_id"),
                  F.lit("missing field"))
            .when(to_wall_time(field_text(fields, "timestamp")).isNull(),
                  F.lit("bad timestamp")))


def heartbeat_quarantine(decoded: DataFrame) -> DataFrame:
    return (decoded.withColumn("reason", heartbeat_reason())
            .where(F.col("reason").isNotNull())
            .select("offset", "reason", "value"))


def valid_heartbeats(decoded: DataFrame, *more: str) -> DataFrame:
    """Heartbeats able to update liveness, typed, with ``more`` of the message's own columns."""
    fields = F.col("fields")
    return (decoded.where(heartbeat_reason().isNull())
            .select("offset", *more,
                    field_text(fields, "producer_id").alias("producer_id"),
                    field_text(fields, "producer_name").alias("producer_name"),
                    field_text(fields, "location_id").alias("location_id"),
                    to_wall_time(field_text(fields, "timestamp")).alias("last_heartbeat")))


def heartbeat_upsert(status: DataFrame | None, heartbeats: DataFrame) -> DataFrame:
    """Last-arrived heartbeat per producer sets its row and status 1.

    There is no timestamp guard: an old heartbeat arriving late still
    overwrites a newer one.
    """
    msgs = heartbeats.withColumn("status", F.lit(1).cast("int"))
    return latest_state(msgs, ["producer_id"], STATUS_COLUMNS, "offset", status)


def liveness_sweep(status: DataFrame, as_of: dt.datetime, timeout_seconds: float) -> DataFrame:
    """Mark dead (0) producers whose last heartbeat is strictly older than the timeout.

    Never revives or removes a producer.
    """
    limit = wall_time(as_of) - F.make_dt_interval(secs=F.lit(float(timeout_seconds)))
    new_status = F.when(F.col("last_heartbeat") < limit, F.lit(0).cast("int")) \
        .otherwise(F.col("status"))
    return status.select(*[new_status.alias(c) if c == "status" else F.col(c)
                           for c in STATUS_COLUMNS])


def producer_status_view(status: DataFrame) -> DataFrame:
    return status.select("producer_id", "producer_name", "location_id", "status")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` (fractional)."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / 1e6


def dead_site_alerts(monitored: DataFrame, stored: DataFrame, heartbeats: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Producers dead at ``as_of`` that were alive before or were heard from."""
    was_alive = stored.where(F.col("status") == 1).select("producer_id")
    heard = heartbeats.select("producer_id")
    relevant = was_alive.unionByName(heard).distinct()
    silent = F.floor(seconds_between(wall_time(as_of), F.col("last_heartbeat"))).cast("bigint")
    return (monitored.where(F.col("status") == 0)
            .join(relevant, "producer_id", "left_semi")
            .select("producer_id", "location_id", "last_heartbeat",
                    silent.alias("silent_seconds")))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def running_max_before(rows: DataFrame, key: str, order: Column, value: str,
                       chunk: Column) -> DataFrame:
    """Add ``_prev``: max of ``value`` over rows of the same key earlier in ``order``.

    Two-level scan: a window within (key, chunk) and, for each chunk, the
    maximum of the key's earlier chunks.  ``chunk`` must be non-decreasing
    in ``order``.  A producer sending a large share of all heartbeats is thus
    split across many window partitions.
    """
    rows = rows.withColumn("_o", order).withColumn("_chunk", chunk)
    local = Window.partitionBy(key, "_chunk").orderBy("_o").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local_prev", F.max(value).over(local))
    chunks = rows.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry", F.max("_chunk_max").over(before)).drop("_chunk_max")
    return (rows.join(chunks, [key, "_chunk"], "inner")
            .withColumn("_prev", F.greatest("_local_prev", "_carry"))
            .drop("_local_prev", "_carry", "_chunk", "_o"))


def late_arrivals(heartbeats: DataFrame, offsets_per_chunk: int = 1 << 20) -> DataFrame:
    """Heartbeats older than the newest earlier-offset heartbeat of their producer."""
    scanned = running_max_before(heartbeats, "producer_id", F.col("offset"), "last_heartbeat",
                                 F.floor(F.col("offset") / offsets_per_chunk))
    return (scanned.where(F.col("last_heartbeat") < F.col("_prev"))
            .select("producer_id", "offset", F.col("last_heartbeat").alias("heartbeat_time"),
                    F.col("_prev").alias("newest_before")))


def outages(heartbeats: DataFrame, timeout_seconds: float, as_of: dt.datetime) -> DataFrame:
    """Gaps longer than the timeout between a producer's distinct heartbeat times.

    Also one open gap (``gap_end`` null) when the producer's newest heartbeat
    is more than the timeout before ``as_of``.
    """
    times = heartbeats.select("producer_id", F.col("last_heartbeat").alias("ts")).distinct()
    scanned = running_max_before(times, "producer_id", _micros(F.col("ts")), "ts",
                                 F.floor(_micros(F.col("ts")) / TIME_CHUNK_MICROS))
    closed = (scanned.where(F.col("_prev").isNotNull())
              .select("producer_id", F.col("_prev").alias("gap_start"),
                      F.col("ts").alias("gap_end"))
              .withColumn("seconds", seconds_between(F.col("gap_end"), F.col("gap_start")))
              .where(F.col("seconds") > float(timeout_seconds)))
    newest = times.groupBy("producer_id").agg(F.max("ts").alias("gap_start"))
    open_gaps = (newest
                 .withColumn("gap_end", F.lit(None).cast("timestamp_ntz"))
                 .withColumn("seconds", seconds_between(wall_time(as_of), F.col("gap_start")))
                 .where(F.col("seconds") > float(timeout_seconds)))
    return closed.unionByName(open_gaps)


def _followers(rows: DataFrame) -> DataFrame:
    """Add ``next``: when the producer's next heartbeat arrived, and its time.

    As with :func:`running_max_before`, a window runs within an hour of a
    producer, and each hour knows the first heartbeat of the producer's next one.
    """
    turn, beat = F.struct("at", "offset"), F.struct("at", "last_heartbeat")
    rows = rows.withColumn("hour", F.coalesce(F.floor(_micros(F.col("at")) / TIME_CHUNK_MICROS), F.lit(-1)))
    rows = rows.withColumn("within", F.lead(beat).over(Window.partitionBy("producer_id", "hour").orderBy("at", "offset")))
    hours = rows.groupBy("producer_id", "hour").agg(F.min_by(beat, turn).alias("first"))
    hours = hours.withColumn("after", F.lead("first").over(Window.partitionBy("producer_id").orderBy("hour"))).drop("first")
    return rows.join(hours, ["producer_id", "hour"]).withColumn("next", F.coalesce("within", "after")).drop("hour", "within", "after")


def status_changes(status: DataFrame, heartbeats: DataFrame, as_of: dt.datetime, timeout_seconds: float) -> DataFrame:
    """When each producer was declared dead or alive, by a monitor that sweeps on every full minute.

    ``heartbeats`` have ``at``, the time they arrived; at equal times they come
    before the sweep.  Sweeps run from the first arrival to ``as_of``.  A heartbeat decides
    when its producer dies unless another one comes first, so each needs only
    its follower, and no sweep has to be acted out.
    """
    beats = heartbeats.where(F.col("at") <= wall_time(as_of)).select("producer_id", "at", "offset", "last_heartbeat", F.lit(True).alias("alive"))
    began = beats.agg(F.min("at")).first()[0]
    stored = status.select("producer_id", "last_heartbeat", (F.col("status") == 1).alias("alive"))
    if began is None:
        return beats.select("producer_id", F.col("at").alias("changed_at"), F.lit(1).alias("status"), "last_heartbeat")
    # Every producer starts with its stored status; one that is new starts without being alive.
    starts = beats.select("producer_id").union(stored.select("producer_id")).distinct().join(stored, "producer_id", "left").select(
        "producer_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast("bigint").alias("offset"), "last_heartbeat",
        F.coalesce("alive", F.lit(False)).alias("alive"))
    minute = lambda t: F.date_trunc("minute", t).cast("timestamp_ntz")
    one, limit = F.make_dt_interval(mins=F.lit(1)), F.make_dt_interval(secs=F.lit(float(timeout_seconds)))
    at = F.coalesce("at", wall_time(began))
    sweep = F.greatest(F.when(minute(at) == at, at).otherwise(minute(at) + one), minute(F.col("last_heartbeat") + limit) + one)
    dies = F.col("alive") & (sweep <= wall_time(as_of)) & F.coalesce(sweep < F.col("next.at"), F.lit(True))
    change = lambda t, to, last: F.struct(t.alias("changed_at"), F.lit(to).alias("status"), last.alias("last_heartbeat"))
    dies = F.coalesce(dies, F.lit(False))
    changes = F.array_compact(F.array(
        F.when(dies, change(sweep, 0, F.col("last_heartbeat"))),
        F.when((dies | ~F.col("alive")) & F.col("next").isNotNull(), change(F.col("next.at"), 1, F.col("next.last_heartbeat")))))
    return _followers(starts.unionByName(beats)).select("producer_id", F.inline(changes))
