"""Global positions in a total order, computed without a single-partition sort.

A window ``row_number() OVER (ORDER BY ...)`` with no partitioning moves
all rows into one task.  Instead the rows are range-partitioned on the
order (so partition ``i`` precedes partition ``i + 1``), sorted within each
partition, and numbered locally; a tiny table of per-partition counts (one
row per partition, so its size is bounded by the partition count) turns
local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncforge.session import cut_lineage


def global_rank(df: DataFrame, order: list[Column | str], partitions: int | None = None,
                name: str = "rank") -> DataFrame:
    """Add ``name``: the row's 0-based position under ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    # The local number is the id's low 33 bits (ids are partition << 33 | index).
    local = local.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    # Freeze the partitioning: the counts and the rows must describe the same split.
    local = cut_lineage(local)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_start")
    ranked = local.join(F.broadcast(starts), "_pid")
    return ranked.withColumn(name, F.col("_start") + F.col("_local")) \
        .drop("_pid", "_mid", "_local", "_start")
