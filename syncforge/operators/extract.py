"""Site-side extraction: which rows a cycle sends, how they are encoded, and
marking them synced afterwards.

A site table acts as an outbox: ``IsSync = 0`` rows are pending.  The
incremental cycle also applies a lookback (rows dated on or after midnight
three days before the run) and, for orders and results, a status gate.  A
full resend takes flags 0, 1 and null with no lookback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.functions.codec import encode_row
from syncforge.specs import ExtractSpec

LOOKBACK_DAYS = 3


def lookback_cutoff(as_of: dt.datetime, days: int = LOOKBACK_DAYS) -> dt.datetime:
    """Midnight of the calendar day ``days`` before ``as_of``'s date."""
    day = as_of.date() - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day)


def wall_time(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (folded to a constant by Catalyst)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def unsynced(df: DataFrame, flag: str = "IsSync") -> DataFrame:
    """Rows not yet sent: flag equal to 0 (null excluded)."""
    return df.where(F.col(flag) == 0)


def lookback(df: DataFrame, date_col: str, as_of: dt.datetime,
             days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows dated on or after the cutoff; null dates dropped, no upper bound."""
    return df.where(F.col(date_col) >= wall_time(lookback_cutoff(as_of, days)))


def status_gate(df: DataFrame, status: str = "DbStatus") -> DataFrame:
    """Workflow statuses 1 to 5 inclusive."""
    return df.where(F.col(status).between(1, 5))


def snapshot_flags(df: DataFrame, flag: str = "IsSync") -> DataFrame:
    """Full-resend selection: flags 0, 1 or null."""
    return df.where(F.col(flag).isin(0, 1) | F.col(flag).isNull())


def exclude_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop columns by exact, case-sensitive name; unknown names are ignored."""
    drop = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def select_pending(df: DataFrame, spec: ExtractSpec, as_of: dt.datetime) -> DataFrame:
    """The rows one incremental cycle sends for this table."""
    out = unsynced(df)
    if spec.lookback_col:
        out = lookback(out, spec.lookback_col, as_of)
    if spec.status_gate:
        out = status_gate(out)
    return out


def select_snapshot(df: DataFrame, spec: ExtractSpec) -> DataFrame:
    """The rows a full resend sends for this table."""
    out = snapshot_flags(df)
    if spec.status_gate:
        out = status_gate(out)
    return out


def stale_rows(df: DataFrame, spec: ExtractSpec, as_of: dt.datetime) -> DataFrame:
    """Unsynced rows the incremental cycle never sends (date missing or too old)."""
    out = unsynced(df)
    if spec.status_gate:
        out = status_gate(out)
    date = F.col(spec.lookback_col)
    return out.where(date.isNull() | (date < wall_time(lookback_cutoff(as_of))))


def to_messages(rows: DataFrame, spec: ExtractSpec, site_col: str = "LocationID") -> DataFrame:
    """Encode extracted rows as change messages for the table's topic.

    Keeps the primary key (first column) and site so the sender can mark
    exactly the rows it published.
    """
    kept = exclude_columns(rows, spec.exclude)
    pk = rows.columns[0]
    return kept.select(F.lit(spec.topic).alias("topic"),
                       F.col(pk).cast("bigint").alias("pk"),
                       F.col(site_col).cast("bigint").alias("LocationID"),
                       encode_row(kept).alias("value"))


def mark_synced(table: DataFrame, sent: DataFrame, key: str, site_col: str = "LocationID",
                flag: str = "IsSync") -> DataFrame:
    """Set the flag to 1 on sent rows, matched by key within their own site.

    ``sent`` holds the published (key, site) pairs; a null key is never
    marked.  Every other row and column is returned unchanged.
    """
    marks = (sent.where(F.col("pk").isNotNull())
             .select(F.col("pk").alias("_pk"), F.col("LocationID").alias("_site"))
             .distinct()
             .withColumn("_sent", F.lit(True)))
    joined = table.join(marks, (table[key] == marks["_pk"]) & (table[site_col] == marks["_site"]),
                        "left")
    new_flag = F.when(F.col("_sent"), F.lit(1).cast(table.schema[flag].dataType)) \
        .otherwise(F.col(flag))
    return joined.select(*[new_flag.alias(c) if c == flag else F.col(f"`{c}`")
                           for c in table.columns])
