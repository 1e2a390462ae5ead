"""Site and central tables: Parquet folders or a site database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Envelope columns as a stream reader delivers a topic's messages.
ENVELOPE_DDL = ("key binary, value binary, topic string, `partition` int, "
                "`offset` bigint, `timestamp` timestamp_ntz")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table; its columns, order and types come from the files."""
    return spark.read.parquet(table_path(base, name))


def read_site_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                   partition_column: str | None = None, lower: int | None = None,
                   upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a site database table, discovering its columns at run time.

    Zone-less datetimes stay zone-less (``preferTimestampNTZ``).  With a
    numeric ``partition_column`` the scan is split into parallel range
    reads; filters and projections applied afterwards are pushed into the
    generated SQL by Catalyst.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def read_envelopes(spark: SparkSession, base: str, name: str = "change_messages",
                   topics: list[str] | None = None) -> DataFrame:
    """The distinct messages of an exported topic log.

    A topic's ``offset`` identifies a message, so rows repeated under one
    (topic, offset) are one delivery.  A topic filter is pushed to the scan.
    """
    df = read_table(spark, base, name)
    if topics is not None:
        df = df.where(df.topic.isin(topics))
    return distinct_rows(df)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per (topic, offset): a repeated delivery counts once."""
    return df.dropDuplicates(["topic", "offset"])
