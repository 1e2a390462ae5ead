"""Intermediate tables, and names that don't clash with the caller's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from syncforge.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the table instead of repeating the work, also after an
    executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` ... that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


# Rows that a side of a join may have to be sent to every task.
SMALL = 100_000


def if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has few rows; else Spark joins it as any other table."""
    return broadcast(df) if df.limit(SMALL + 1).count() <= SMALL else df
