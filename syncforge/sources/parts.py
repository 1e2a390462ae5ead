"""Tables that grow by whole parts.

A part is one Parquet partition, such as one micro-batch or one extract cycle,
and is written by one Spark job with dynamic partition overwrite.  Repeating
an attempt replaces its own part and touches no other, so a job that was
stopped anywhere can simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` to their partitions, in place of what these held; other partitions keep their files.

    Rows of one partition are brought together, so that it gets few files; a large one is split.
    """
    (rows.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def write_part(rows: DataFrame, path: str, **part: int | str) -> None:
    """Store ``rows`` as the part with these names and values, in place of an earlier attempt's."""
    rows = rows.withColumns({name: F.lit(value) for name, value in part.items()})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*part).parquet(path)


def no_rows(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that joins with it fall away."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl)])


def read_parts(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All parts, with the columns of ``ddl`` (which names the parts' columns too); no rows before the first part."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, ddl)
