"""Jobs on a clock: extract cycles and liveness sweeps that repeat, whether or not anything new arrived.

Neither site tables nor silence can be read as a stream.  The clock is a
``rate`` stream, whose triggers run a job from ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.operators.liveness import liveness_sweep
from syncforge.plans.extract_jobs import published, sent_rows, sync_cycle
from syncforge.sources.parts import write_part


def wall_clock() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def run_every(spark: SparkSession, seconds: float, job: Callable[[dt.datetime], None], checkpoint: str, times: int | None = None,
              now: Callable[[], dt.datetime] = wall_clock) -> None:
    """Run ``job`` with the time that ``now`` tells every ``seconds``, ``times`` times or until the session ends.

    An error stops the clock and is raised.
    """
    ran = 0

    def tick(_: DataFrame, __: int) -> None:
        nonlocal ran
        if times is None or ran < times:
            job(now())
            ran += 1

    query = (spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.foreachBatch(tick)
             .option("checkpointLocation", checkpoint).trigger(processingTime=f"{seconds} seconds").start())
    try:
        while (times is None or ran < times) and not query.awaitTermination(timeout=min(seconds, 1)):
            pass
    finally:
        query.stop()


def sync_on_schedule(spark: SparkSession, table: Callable[[str], DataFrame], out: str, seconds: float, times: int | None = None,
                     now: Callable[[], dt.datetime] = wall_clock) -> None:
    """Send what is pending in the live site tables every ``seconds``; no row is sent twice, also after a restart."""
    run_every(spark, seconds, lambda at: sync_cycle(spark, table, out, at), f"{out}/clock", times, now)


def sweep_on_schedule(spark: SparkSession, status: Callable[[], DataFrame], out: str, timeout: float = 60.0, times: int | None = None
                      ) -> None:
    """Store the status of every producer every ``timeout`` seconds, with those dead that were silent for longer.

    ``status`` reads the status table as the heartbeats left it.
    """
    run_every(spark, timeout, lambda now: write_part(liveness_sweep(status(), now, timeout), f"{out}/status", at=now.isoformat()),
              f"{out}/clock", times)


def sync_period(spark: SparkSession, table_at: Callable[[str, dt.datetime], DataFrame], out: str, start: dt.datetime,
                end: dt.datetime, period: dt.timedelta) -> DataFrame:
    """Run the extract cycles of a past period, one after the other, and return all messages with their cycle.

    ``table_at`` reads a site table as it was at a time.  A later call, also
    from another process, goes on with the last cycle that had sent anything.
    """
    last = sent_rows(spark, out).agg(F.max("cycle")).first()[0]
    time = start
    while time <= end:
        if last is None or time.isoformat() >= last:
            sync_cycle(spark, lambda name: table_at(name, time), out, time)
        time += period
    return published(spark, out).withColumn("cycle", F.to_timestamp_ntz("cycle")).drop("source")
