"""Message validation: routing, required keys, skip rules, audits, rejects.

All checks are column expressions over decoded messages (``topic``,
``valid``, ``fields``), so one pass over the log evaluates every rule and
nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.functions.codec import field_text, present, to_integer, typed, typed_columns
from syncforge.specs import (BUSINESS_KEY, CLINICAL_TOPICS, INT, LONG, OPERATIONAL_TOPICS,
                             REGISTRY, TableSpec)

UNDECODABLE = "undecodable"
UNKNOWN_TOPIC = "unknown topic"
MISSING_KEY = "missing key"
MISSING_LOCATION = "missing location"
MISSING_BUSINESS_KEY = "missing business key"


def routed(topic: Column | None = None) -> Column:
    """True when the topic is exactly one of the registered topics."""
    topic = F.col("topic") if topic is None else topic
    return F.coalesce(topic.isin(list(REGISTRY)), F.lit(False))


def per_topic(build, specs=None) -> Column:
    """CASE over topics of a per-spec expression (null for other topics)."""
    specs = list(REGISTRY.values()) if specs is None else specs
    expr = None
    for spec in specs:
        cond = F.col("topic") == spec.topic
        expr = F.when(cond, build(spec)) if expr is None else expr.when(cond, build(spec))
    return expr


def pk_value(spec: TableSpec, fields: Column | None = None) -> Column:
    fields = F.col("fields") if fields is None else fields
    return typed(fields, spec.first_col, spec.type_of(spec.first_col))


def location_value(spec: TableSpec, fields: Column | None = None) -> Column:
    fields = F.col("fields") if fields is None else fields
    return typed(fields, spec.location_col, spec.type_of(spec.location_col))


def _name_of(pick) -> Column:
    """Per-topic field name, looked up in a literal map keyed by topic."""
    pairs = []
    for topic, spec in REGISTRY.items():
        pairs += [F.lit(topic), F.lit(pick(spec))]
    return F.try_element_at(F.create_map(*pairs), F.col("topic"))


def _typed_key_field(pick) -> Column:
    # Every first column and location column is an integer, so one typing
    # expression over a looked-up field name replaces a CASE over topics.
    return to_integer(F.try_element_at(F.col("fields"), _name_of(pick)), LONG)


def any_pk() -> Column:
    """Typed first registered column, whatever the topic (null for unknown topics)."""
    return _typed_key_field(lambda s: s.first_col)


def any_location() -> Column:
    """Typed location column (LocationID, CenterId or LocationId) per topic."""
    return _typed_key_field(lambda s: s.location_col)


def location_ok(spec: TableSpec) -> Column:
    """Clinical topics need a non-zero location; operational ones a non-null one."""
    loc = location_value(spec)
    if spec.operational:
        return loc.isNotNull()
    return F.coalesce(loc != 0, F.lit(False))


def apply_flag(spec: TableSpec) -> Column:
    """Skip rule: only unsynced records apply; mappings flagged deleted are skipped."""
    fields = F.col("fields")
    unsynced = F.coalesce(typed(fields, "IsSync", INT) == 0, F.lit(False))
    if spec.rule == BUSINESS_KEY:
        return unsynced & ~F.coalesce(typed(fields, "IsDeleted", INT) == 1, F.lit(False))
    return unsynced


def _spec_reason(spec: TableSpec) -> Column:
    fields = F.col("fields")
    reason = (F.when(pk_value(spec).isNull(), F.lit(MISSING_KEY))
              .when(~location_ok(spec), F.lit(MISSING_LOCATION)))
    if spec.rule == BUSINESS_KEY:
        reason = reason.when(~present(fields, "MachineFId") | ~present(fields, "TestParamFID"),
                             F.lit(MISSING_BUSINESS_KEY))
    return reason


def _any_reason() -> Column:
    fields = F.col("fields")
    operational = F.col("topic").isin(OPERATIONAL_TOPICS)
    loc = any_location()
    loc_ok = F.when(operational, loc.isNotNull()).otherwise(F.coalesce(loc != 0, F.lit(False)))
    mapping = [t for t, s in REGISTRY.items() if s.rule == BUSINESS_KEY]
    return (F.when(any_pk().isNull(), F.lit(MISSING_KEY))
            .when(~loc_ok, F.lit(MISSING_LOCATION))
            .when(F.col("topic").isin(mapping)
                  & (~present(fields, "MachineFId") | ~present(fields, "TestParamFID")),
                  F.lit(MISSING_BUSINESS_KEY)))


def reject_reason(spec: TableSpec | None = None) -> Column:
    """First failing check of a decoded message, null when it passes.

    Order: undecodable, unknown topic, missing key, missing location,
    missing business key.  With ``spec`` the messages are known to be of that
    topic, which keeps the expression small.
    """
    body = _spec_reason(spec) if spec is not None else _any_reason()
    head = F.when(~F.col("valid"), F.lit(UNDECODABLE))
    if spec is None:
        head = head.when(~routed(), F.lit(UNKNOWN_TOPIC))
    return F.coalesce(head, body)


def with_reason(df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    return df.withColumn("reason", reject_reason(spec))


def message_rejects(decoded: DataFrame) -> DataFrame:
    """One row per failing message with its first reason and raw bytes."""
    return (with_reason(decoded)
            .where(F.col("reason").isNotNull())
            .select("topic", "offset", "reason", "value"))


def require_location(decoded: DataFrame) -> DataFrame:
    """Clinical rule over valid records of clinical topics."""
    accepted = F.coalesce(any_location() != 0, F.lit(False))
    return (decoded.where(F.col("valid") & F.col("topic").isin(CLINICAL_TOPICS))
            .select("topic", "offset", accepted.alias("accepted")))


def require_keys(decoded: DataFrame) -> DataFrame:
    """Operational rule over valid records of operational topics."""
    accepted = any_pk().isNotNull() & any_location().isNotNull()
    return (decoded.where(F.col("valid") & F.col("topic").isin(OPERATIONAL_TOPICS))
            .select("topic", "offset", accepted.alias("accepted")))


def skip_synced_or_deleted(decoded: DataFrame) -> DataFrame:
    topics = [t for t, s in REGISTRY.items() if s.rule in ("version_log", BUSINESS_KEY)]
    specs = [REGISTRY[t] for t in topics]
    return (decoded.where(F.col("valid") & F.col("topic").isin(topics))
            .select("topic", "offset", per_topic(apply_flag, specs).alias("apply")))


_AUDITED = ["Result", "ResultReceivedDate", "CreatedDate"]


def missing_field_audit(decoded: DataFrame) -> DataFrame:
    """Records lacking a result field, before routing or date parsing.

    A field is missing when absent, JSON null, ``""`` or exactly ``"null"``.
    Never rejects: it only reports.
    """
    fields = F.col("fields")

    def missing(name: str) -> Column:
        text = field_text(fields, name)
        return text.isNull() | text.isin("", "null")

    record_id = (F.when(present(fields, "ResultID"), field_text(fields, "ResultID"))
                 .when(present(fields, "OrderID"), field_text(fields, "OrderID"))
                 .otherwise(F.lit("N/A")))
    missing_list = F.array_compact(F.array(*[F.when(missing(c), F.lit(c)) for c in _AUDITED]))
    return (decoded.where(F.col("valid"))
            .select("topic", "offset", record_id.alias("record_id"),
                    field_text(fields, "DbStatus").alias("db_status"),
                    field_text(fields, "Result").alias("result"),
                    missing_list.alias("missing"))
            .where(F.size("missing") > 0))


def accepted_records(decoded: DataFrame, spec: TableSpec, extra: list[Column] | None = None
                     ) -> DataFrame:
    """Messages of ``spec``'s topic that pass validation, typed to its columns.

    Keeps ``offset`` and the arrival time (as ``_arrived``: registered
    columns such as ``Timestamp`` would clash with the envelope's name under
    Spark's case-insensitive resolution) plus presence of the status field,
    which the status guard needs (an absent status differs from a null one).
    """
    fields = F.col("fields")
    base = decoded.where((F.col("topic") == spec.topic))
    base = with_reason(base, spec).where(F.col("reason").isNull())
    cols = [F.col("offset"), F.col("timestamp").alias("_arrived")] + typed_columns(spec)
    if "DbStatus" in spec.names:
        cols.append(present(fields, "DbStatus").alias("_status_present"))
    if spec.rule in ("version_log", BUSINESS_KEY):
        cols.append(apply_flag(spec).alias("_apply"))
    return base.select(*(cols + (extra or [])))


__all__ = [
    "routed", "any_pk", "any_location", "reject_reason", "with_reason", "message_rejects",
    "require_location", "require_keys", "skip_synced_or_deleted", "missing_field_audit",
    "accepted_records",
]
