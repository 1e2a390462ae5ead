"""Merge rules for applying change messages to a central table.

The sites' messages are applied one at a time in arrival order and each
sees the writes before it.  These functions compute the result of that
sequential fold with set operations instead:

* final states come from keyed aggregates (``min_by``/``max_by``), which
  Spark pre-aggregates map-side before the shuffle, so a key holding a large
  share of the messages never lands whole in one task;
* per-message outcomes need a running maximum per key, computed as a
  two-level prefix scan: a window within (key, order chunk) plus a carry
  from earlier chunks of the same key.  A hot key is thus spread over many
  chunks instead of one window partition.

Rows carry an ``_ord`` column: the message's position in its topic (the
offset, or a batch rank) and ``-1`` for a stored central row, which always
comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, SKIP, REJECT = "insert", "update", "skip", "reject"
FROZEN_ROW, NULL_STATUS = "frozen row", "null status"
STORED_ORDER = -1
# Offsets per chunk of the prefix scan; bounds the rows one key contributes
# to a single window partition.
DEFAULT_CHUNK_SPAN = 1 << 20


def _rows(messages: DataFrame, columns: list[str], order: str, stored: DataFrame | None,
          extra: list[Column] | None = None, stored_extra: list[Column] | None = None
          ) -> DataFrame:
    rows = messages.select(*columns, F.col(order).cast("bigint").alias("_ord"), *(extra or []))
    if stored is not None:
        rows = stored.select(*columns, F.lit(STORED_ORDER).cast("bigint").alias("_ord"),
                             *(stored_extra or [])).unionByName(rows)
    return rows


# ---------------------------------------------------------------- latest wins

def latest_state(messages: DataFrame, key: list[str], columns: list[str],
                 order: str = "offset", stored: DataFrame | None = None) -> DataFrame:
    """Insert or replace the whole row: the last message per key wins, nulls included."""
    rows = _rows(messages, columns, order, stored)
    return (rows.groupBy(*key)
            .agg(F.max_by(F.struct(*columns), "_ord").alias("_row"))
            .select("_row.*"))


def first_orders(messages: DataFrame, key: list[str], order: str = "offset") -> DataFrame:
    """Least order per key (the message that inserts the key)."""
    return messages.groupBy(*key).agg(F.min(order).alias("_first"))


def latest_outcomes(messages: DataFrame, key: list[str], order: str = "offset",
                    stored_keys: DataFrame | None = None) -> DataFrame:
    """Insert for the first message of a key new to the table, update otherwise.

    Returns the message rows with an ``outcome`` column.
    """
    firsts = first_orders(messages, key, order)
    out = messages.join(firsts, key, "left")
    is_first = F.col(order) == F.col("_first")
    if stored_keys is not None:
        known = stored_keys.select(*key).distinct().withColumn("_known", F.lit(True))
        out = out.join(known, key, "left")
        is_first = is_first & F.col("_known").isNull()
    return out.withColumn("outcome", F.when(is_first, F.lit(INSERT)).otherwise(F.lit(UPDATE))) \
              .drop("_first", "_known")


# --------------------------------------------------------------- status guard

def effective_status(status: Column, status_present: Column) -> Column:
    """The status compared by the guard: absent counts as 0, an explicit null is no value."""
    return F.when(status_present & status.isNull(), F.lit(None)).otherwise(
        F.coalesce(status, F.lit(0)))


def status_guard_state(messages: DataFrame, key: list[str], columns: list[str],
                       order: str = "offset", stored: DataFrame | None = None,
                       status: str = "DbStatus", present: str = "_status_present") -> DataFrame:
    """Central state under the status guard.

    Per key the earliest row (stored row, else first message) is kept when its
    status is null (the row is frozen); otherwise the first row to reach the
    highest status wins.  Messages with an explicit null status never win
    after the first row.
    """
    rows = _rows(messages, columns, order, stored,
                 extra=[F.col(present).alias("_present")],
                 stored_extra=[F.lit(True).alias("_present")])
    eff = effective_status(F.col(status), F.col("_present"))
    rank = F.when(eff.isNotNull(), F.struct(eff.alias("s"), (-F.col("_ord")).alias("o")))
    agg = rows.groupBy(*key).agg(
        F.min_by(F.struct(*columns), "_ord").alias("_first"),
        F.max_by(F.struct(*columns), rank).alias("_best"))
    pick = F.when(F.col(f"_first.{status}").isNull(), F.col("_first")).otherwise(F.col("_best"))
    return agg.select(pick.alias("_row")).select("_row.*")


def _prefix_max_before(rows: DataFrame, key: list[str], value: str, span: int) -> DataFrame:
    """Add ``_prev``: max of ``value`` over earlier rows (by ``_ord``) of the key,
    plus the key's first ``_ord`` (``_key_first``) and that row's ``_first_status``.

    Two-level scan: rows are cut into chunks of ``span`` orders; a window runs
    within each (key, chunk) and a per-chunk summary carries the maximum of
    all earlier chunks of the key.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col("_ord") / F.lit(span)))
    local = Window.partitionBy(*key, "_chunk").orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local_prev", F.max(value).over(local))
    chunks = rows.groupBy(*key, "_chunk").agg(
        F.max(value).alias("_chunk_max"),
        F.min("_ord").alias("_chunk_first"),
        F.min_by("_status", "_ord").alias("_chunk_first_status"))
    before = Window.partitionBy(*key).orderBy("_chunk")
    chunks = (chunks
              .withColumn("_carry", F.max("_chunk_max").over(
                  before.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_key_first", F.first("_chunk_first").over(
                  before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_first_status", F.first("_chunk_first_status").over(
                  before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .select(*key, "_chunk", "_carry", "_key_first", "_first_status"))
    # Null-safe join: business keys may hold nulls that still form one key.
    cond = [rows[k].eqNullSafe(chunks[k]) for k in key] + [rows["_chunk"] == chunks["_chunk"]]
    joined = rows.join(chunks, cond, "inner")
    joined = joined.select(rows["*"], chunks["_carry"], chunks["_key_first"],
                           chunks["_first_status"])
    return (joined.withColumn("_prev", F.greatest("_local_prev", "_carry"))
            .drop("_local_prev", "_carry", "_chunk"))


def status_guard_outcomes(messages: DataFrame, key: list[str], order: str = "offset",
                          stored: DataFrame | None = None, status: str = "DbStatus",
                          present: str = "_status_present",
                          span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Label each message insert, update, skip or reject as the sequential guard would.

    ``stored`` holds the central rows (key and status); only keys that also
    occur in ``messages`` are read.  Returns the message rows (all their
    columns) with ``outcome`` and ``reason``.
    """
    msg_cols = messages.columns
    rows = messages.select(*msg_cols, F.col(order).cast("bigint").alias("_ord"),
                           F.col(status).alias("_status"), F.col(present).alias("_present"),
                           F.lit(True).alias("_msg"))
    if stored is not None:
        touched = messages.select(*key).distinct()
        known = stored.select(*key, F.col(status)).join(touched, key, "left_semi")
        filler = [F.lit(None).cast(t).alias(c) for c, t in messages.dtypes
                  if c not in key]
        known = known.select(*key, *filler,
                             F.lit(STORED_ORDER).cast("bigint").alias("_ord"),
                             F.col(status).alias("_status"), F.lit(True).alias("_present"),
                             F.lit(False).alias("_msg"))
        rows = known.select(*rows.columns).unionByName(rows)
    rows = rows.withColumn("_eff", effective_status(F.col("_status"), F.col("_present")))
    scanned = _prefix_max_before(rows, key, "_eff", span)
    is_first = F.col("_ord") == F.col("_key_first")
    outcome = (F.when(is_first, F.lit(INSERT))
               .when(F.col("_first_status").isNull(), F.lit(REJECT))
               .when(F.col("_eff").isNull(), F.lit(REJECT))
               .when(F.col("_eff") > F.col("_prev"), F.lit(UPDATE))
               .otherwise(F.lit(SKIP)))
    reason = (F.when(is_first, F.lit(None))
              .when(F.col("_first_status").isNull(), F.lit(FROZEN_ROW))
              .when(F.col("_eff").isNull(), F.lit(NULL_STATUS)))
    return (scanned.where("_msg")
            .select(*msg_cols, outcome.alias("outcome"), reason.cast("string").alias("reason")))


def state_from_outcomes(outcomes: DataFrame, key: list[str], columns: list[str],
                        order: str = "offset", stored: DataFrame | None = None) -> DataFrame:
    """Apply labelled messages: the last insert or update per key replaces the stored row."""
    applied = outcomes.where(F.col("outcome").isin(INSERT, UPDATE))
    return latest_state(applied, key, columns, order, stored)


# --------------------------------------------------------- key lookup (M1)

def key_lookup(messages: DataFrame, stored: DataFrame, key: list[str],
               status: str = "DbStatus") -> DataFrame:
    """Whether each message's key exists in ``stored`` and the stored status."""
    known = stored.select(*key, F.col(status).alias("stored_status"),
                          F.lit(True).alias("found"))
    return (messages.join(known, key, "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


# ----------------------------------------------------------- version log (M4)

def version_log_state(messages: DataFrame, key: list[str], columns: list[str],
                      order: str = "offset", stored: DataFrame | None = None,
                      apply: str = "_apply") -> DataFrame:
    """Unsynced records upsert on the key, last applied wins, stored as synced."""
    applied = messages.where(F.col(apply))
    state = latest_state(applied, key, columns, order, stored)
    return state.withColumn("IsSync", F.lit(1).cast("int")).select(*columns)


def applied_outcomes(messages: DataFrame, key: list[str], order: str = "offset",
                     apply: str = "_apply", stored_keys: DataFrame | None = None,
                     own_row: Column | None = None) -> DataFrame:
    """Skip records the skip rule filters; insert or update the rest.

    ``own_row`` marks messages that can match no stored row (a null business
    key): each of those inserts a row of its own.
    """
    applied = messages.where(F.col(apply))
    skipped = messages.where(~F.col(apply)).withColumn("outcome", F.lit(SKIP))
    if own_row is not None:
        alone = applied.where(own_row).withColumn("outcome", F.lit(INSERT))
        grouped = latest_outcomes(applied.where(~own_row), key, order, stored_keys)
        applied_out = grouped.unionByName(alone)
    else:
        applied_out = latest_outcomes(applied, key, order, stored_keys)
    return applied_out.unionByName(skipped)


# ---------------------------------------------------------- business key (M5)

def business_key_state(messages: DataFrame, key: list[str], columns: list[str],
                       kept: list[str], order: str = "offset", apply: str = "_apply",
                       nullable_key: list[str] | None = None, report: str = "offset"
                       ) -> DataFrame:
    """Upsert on a business key, keeping ``kept`` columns from the first applied
    message and the rest from the last; ``first_offset`` is the creating message.

    A message whose ``nullable_key`` columns hold a null matches nothing and
    becomes a row of its own.  Messages are ordered by ``order``;
    ``first_offset`` reports the creating message's ``report`` column.
    """
    applied = messages.where(F.col(apply))
    nullable_key = nullable_key or key
    alone_cond = F.lit(False)
    for k in nullable_key:
        alone_cond = alone_cond | F.col(k).isNull()
    alone = applied.where(alone_cond).select(
        F.col(report).alias("first_offset"), *columns)
    rest = [c for c in columns if c not in kept]
    grouped = (applied.where(~alone_cond)
               .groupBy(*key)
               .agg(F.min_by(F.struct(F.col(report).alias("first_offset"), *kept), order)
                    .alias("_first"),
                    F.max_by(F.struct(*[c for c in rest if c not in key]), order)
                    .alias("_last"))
               .select(*key, "_first.*", "_last.*"))
    return grouped.select("first_offset", *columns).unionByName(alone)
