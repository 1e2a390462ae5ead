"""What becomes of each message, for the topics of many tables at once.

A message's ``key`` holds its row's key columns, which are integers in every
registered table.  Rows of all topics can so be compared in one pass, however
many tables there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.functions.codec import present, to_integer, typed
from syncforge.operators import merge as m
from syncforge.operators import validate as v
from syncforge.specs import BUSINESS_KEY, INT, REGISTRY, STATUS_GUARD, VERSION_LOG

GUARDED = [t for t, s in REGISTRY.items() if s.rule == STATUS_GUARD]
_SKIPPING = [s for s in REGISTRY.values() if s.rule in (VERSION_LOG, BUSINESS_KEY)]
APPLIED = (m.INSERT, m.UPDATE)


def _key() -> Column:
    names = F.create_map(*[x for t, s in REGISTRY.items() for x in (F.lit(t), F.array(*map(F.lit, s.key_cols)))])
    return F.transform(F.try_element_at(names, F.col("topic")), lambda n: to_integer(F.try_element_at(F.col("fields"), n)))


def addressed(decoded: DataFrame) -> DataFrame:
    """Add what deciding about a message takes: ``reason``, ``key``, ``status``, ``status_present`` and ``applies``."""
    return v.with_reason(decoded).withColumns({
        "key": _key(), "status": typed(F.col("fields"), "DbStatus", INT),
        "status_present": present(F.col("fields"), "DbStatus"),
        "applies": F.coalesce(v.per_topic(v.apply_flag, _SKIPPING), F.lit(True))})


def clinical_outcomes(messages: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Outcome and reason of valid clinical messages, each seeing those before it by offset.

    ``stored`` has ``topic``, ``key`` and ``status`` of rows that were there before
    all messages.  Tables without a status guard insert a key once and then update it.
    """
    # Rows are sorted by key; a number in front settles nearly all comparisons, where topic names begin alike.
    hashed = lambda df: df.withColumn("_hash", F.xxhash64("topic", "key"))
    labelled = m.status_guard_outcomes(hashed(messages), ["_hash", "topic", "key"], stored=None if stored is None else hashed(stored),
                                       status="status", present="status_present").drop("_hash")
    guarded = F.col("topic").isin(GUARDED)
    plain = F.when(F.col("outcome") == m.INSERT, m.INSERT).otherwise(m.UPDATE)
    return labelled.withColumns({"outcome": F.when(guarded, F.col("outcome")).otherwise(plain),
                                 "reason": F.when(guarded, F.col("reason"))})


def operational_outcomes(messages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Outcome of valid operational messages in the order of ``place``; ``known`` lists keys that have a row already."""
    alone = F.exists("key", lambda k: k.isNull())  # an incomplete business key matches no row
    return m.applied_outcomes(messages, ["topic", "key"], "place", "applies", known, own_row=alone)
