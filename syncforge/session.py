"""Session helpers: settings the jobs rely on and where they keep their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes.  Timestamps in this domain are zone-less wall
# times; pinning the zone keeps any formatting step from shifting them.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A task that writes to few folders keeps their files open; otherwise its rows are sorted by folder first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RUNTIME_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); jobs never fall back to a machine-local folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name: a fresh
        # folder of its own is the shared folder.
        own = tempfile.mkdtemp(prefix="syncforge-")
        spark.sparkContext.setCheckpointDir(own)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write tables or checkpoints "
        "need a shared folder")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/syncforge/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the shared checkpoint folder).

    Used where a result is read twice and must not be recomputed
    differently, and to keep executor loss from replaying long lineages.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
