"""Checks on results that reached the central office: outdated values, and analyzers whose control had failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncforge.functions.codec import present, to_wall_time
from syncforge.operators.merge import status_guard_state
from syncforge.operators.validate import accepted_records
from syncforge.plans.central_jobs import qc_integration_merge
from syncforge.plans.common import decoded_changes, site_table, spec
from syncforge.session import cut_lineage

RESULTS = "dbo.Test_Parameters"


def missed_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Central results that differ from the last value their site sent, because the merge passed over that message.

    Repeated deliveries of a message say nothing new.  They never win the
    merge either, so they are dropped once, before both sides are worked out.
    """
    s = spec(RESULTS)
    known = [F.sha2("value", 256).alias("digest"), present(F.col("fields"), "Result").alias("has_result")]
    said = ["DbStatus", "_status_present", "Result", "has_result"]
    messages = accepted_records(decoded_changes(spark, base, [s.topic], deduplicate=False), s, known)
    first = cut_lineage(messages.groupBy(*s.key_cols, "digest").agg(
        F.min("offset").alias("offset"), F.min_by(F.struct(*said), "offset").alias("said")).select(*s.key_cols, "offset", "said.*"))
    central = status_guard_state(first, s.key_cols, [*s.key_cols, "DbStatus", "Result", "offset"]).select(
        *s.key_cols, F.col("offset").alias("central_offset"), F.col("Result").alias("central_result"))
    site = first.where("has_result").groupBy(*s.key_cols).agg(
        F.max("offset").alias("site_offset"), F.max_by("Result", "offset").alias("site_result"))
    return central.join(site, s.key_cols).where(
        (F.col("site_offset") > F.col("central_offset")) & ~F.col("central_result").eqNullSafe(F.col("site_result"))).select(
        *s.key_cols, "central_offset", "central_result", "site_offset", "site_result")


_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def less(a: Column, b: Column) -> Column:
    """Whether one decimal number, given as text, is below another, whatever their number of digits."""
    def size(text: Column) -> Column:
        whole = F.regexp_replace(F.substring_index(text, ".", 1), "^-?0*", "")
        fraction = F.regexp_replace(F.regexp_extract(text, r"\.([0-9]+)", 1), "0+$", "")
        return F.struct(F.length(whole), whole, fraction)

    def negative(text: Column) -> Column:
        return text.startswith("-") & text.rlike("[1-9]")

    return (F.when(negative(a) & negative(b), size(b) < size(a))
            .when(negative(a) | negative(b), negative(a)).otherwise(size(a) < size(b)))


def latest_controls(controls: DataFrame, results: DataFrame, key: list[str]) -> DataFrame:
    """``results`` with ``control``: the greatest one of their key whose ``time`` is not after theirs, else null.

    ``control`` is a struct that starts with its time.  Rows are compared
    within an hour, and the last control of earlier hours is carried over, so
    a busy analyzer is spread over many tasks.
    """
    kind = controls.schema["control"].dataType
    rows = results.withColumn("control", F.lit(None).cast(kind)).unionByName(controls, allowMissingColumns=True).withColumn(
        "hour", F.date_trunc("hour", "time").cast("timestamp_ntz"))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = controls.select(*key, F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"), "control").unionByName(
        results.select(*key, F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"), F.lit(None).cast(kind).alias("control"))
    ).groupBy(*key, "hour").agg(F.max("control").alias("last")).select(*key, "hour", F.max("last").over(earlier).alias("carried"))
    # Ordered by time alone, the window's frame takes in controls of the same moment.
    until_now = Window.partitionBy(*key, "hour").orderBy("time")
    here = rows.withColumn("control", F.max("control").over(until_now)).where("is_result")
    return here.join(carried, [*key, "hour"]).withColumn("control", F.coalesce("control", "carried")).drop("carried", "hour")


def results_after_failed_control(spark: SparkSession, base: str) -> DataFrame:
    """Patient results whose analyzer had failed its latest quality control for that parameter.

    A control fails when its value lies outside its reference range; a later passed one clears the analyzer.
    """
    value, limits = F.col("ResultValue"), F.col("ReferenceRange")
    low, high = (F.regexp_extract(limits, rf"\A({_NUMBER})-({_NUMBER})\z", part) for part in (1, 2))
    key = ["site", "analyzer", "parameter"]
    controls = qc_integration_merge(spark, base).withColumn("time", to_wall_time(F.col("DateTimeofResult"))).where(
        F.col("time").isNotNull() & value.rlike(rf"\A{_NUMBER}\z") & limits.rlike(rf"\A{_NUMBER}-{_NUMBER}\z")).select(
        F.col("LocationId").alias("site"), F.col("MachineFid").alias("analyzer"), F.col("Parameter").alias("parameter"), "time",
        F.struct("time", "QCID", (less(value, low) | less(high, value)).alias("failed")).alias("control"))
    results = site_table(spark, base, "test_parameters").select(
        F.col("LocationID").alias("site"), F.col("MachineFID").alias("analyzer"), F.col("ParameterCode").alias("parameter"),
        F.col("ResultReceivedDate").alias("time"), "ResultID", F.lit(True).alias("is_result"))
    judged = latest_controls(cut_lineage(controls.dropna(subset=key)), results.dropna(subset=[*key, "time"]), key)
    return judged.where("control.failed").select("ResultID", F.col("site").alias("LocationID"), "control.QCID",
                                                 F.col("control.time").alias("control_time"))
