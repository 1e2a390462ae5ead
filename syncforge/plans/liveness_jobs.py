"""Liveness jobs over the heartbeat log and the stored producer status table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.operators import liveness as lv
from syncforge.plans.common import DEFAULT_AS_OF, DEFAULT_TIMEOUT, decoded_heartbeats, site_table
from syncforge.session import run_dir


# The expected results as SQL over the stored status table, with the default run time
# (2024-03-15 00:00) and the 60-second timeout.
PRODUCER_STATUS_SQL = """
SELECT producer_id, producer_name, location_id, status FROM producer_status
"""

SWEPT_STATUS_SQL = """
SELECT producer_id, producer_name, location_id, last_heartbeat,
       CASE WHEN last_heartbeat < TIMESTAMP '2024-03-15 00:00:00' - INTERVAL 60 SECOND
            THEN 0 ELSE status END
FROM producer_status
"""


def _status(spark: SparkSession, base: str) -> DataFrame:
    return site_table(spark, base, "producer_status").select(*lv.STATUS_COLUMNS)


def _heartbeats(spark: SparkSession, base: str) -> DataFrame:
    return lv.valid_heartbeats(decoded_heartbeats(spark, base))


def heartbeat_upsert(spark: SparkSession, base: str) -> DataFrame:
    return lv.heartbeat_upsert(_status(spark, base), _heartbeats(spark, base))


def liveness_sweep(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    return lv.liveness_sweep(_status(spark, base), as_of, timeout)


def producer_status_view(spark: SparkSession, base: str) -> DataFrame:
    return lv.producer_status_view(_status(spark, base))


def heartbeat_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write heartbeats that can't update liveness to a quarantine table and read it back."""
    path = run_dir(spark, "heartbeat_quarantine")
    lv.heartbeat_quarantine(decoded_heartbeats(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def heartbeat_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return lv.late_arrivals(_heartbeats(spark, base))


def liveness_state(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Stored status, updated by every heartbeat, then swept at ``as_of``."""
    upserted = lv.heartbeat_upsert(_status(spark, base), _heartbeats(spark, base))
    return lv.liveness_sweep(upserted, as_of, timeout)


def dead_site_alerts(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    monitored = liveness_state(spark, base, as_of, timeout)
    return lv.dead_site_alerts(monitored, _status(spark, base), _heartbeats(spark, base), as_of)


def liveness_history(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Every change of a producer's status up to ``as_of``, with the heartbeat that it then had."""
    beats = lv.valid_heartbeats(decoded_heartbeats(spark, base), "timestamp").withColumnRenamed("timestamp", "at")
    return lv.status_changes(_status(spark, base), beats, as_of, timeout)


def heartbeat_site_rollup(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Producers alive and dead at ``as_of`` per site, by the site text that the status table holds."""
    return liveness_state(spark, base, as_of, timeout).groupBy("location_id").agg(
        F.count_if(F.col("status") == 1).alias("alive"), F.count_if(F.col("status") == 0).alias("dead"))


def producer_outages_batch(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    return lv.outages(_heartbeats(spark, base), timeout, as_of)
