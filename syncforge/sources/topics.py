"""Topic I/O: publishing change messages and reading topic logs as streams.

With a broker, messages go through Spark's Kafka connector (``topic``,
``key``, ``value`` columns).  Without one, a topic folder stands in for the
broker: every published batch is appended as Parquet files, and a stream
reads the folder (or an exported topic log) with the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder.  The write job commits (and so
    flushes) every file before this returns."""
    messages.write.mode("append").parquet(folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str,
                     options: dict[str, str] | None = None) -> None:
    """Publish ``topic``/``key``/``value`` rows through the Kafka connector.

    The batch write returns after every producer has flushed.  Sites send
    unkeyed messages; pass a ``key`` column to keep a key's messages in one
    partition (and so in order).
    """
    cols = [F.col("topic"), F.col("value").cast("binary").alias("value")]
    if "key" in messages.columns:
        cols.append(F.col("key").cast("binary").alias("key"))
    writer = messages.select(*cols).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None
                 ) -> DataFrame:
    """Subscribe to topics with bounded batches (``maxOffsetsPerTrigger``)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.load()
    return df.select("key", "value", "topic", "partition", "offset",
                     F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))
