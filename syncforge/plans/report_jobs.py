"""Reporting tables for people who read results and follow orders."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncforge.functions.codec import to_integer
from syncforge.operators import merge as m
from syncforge.operators.extract import wall_time
from syncforge.operators.liveness import seconds_between
from syncforge.operators.validate import any_location
from syncforge.plans.central_jobs import (ORDERS, accepted, central_orders, location_master_merge, machines_central_merge,
                                          orders_central_merge, upsert_latest, upsert_status_guard)
from syncforge.plans.common import DEFAULT_AS_OF, DEFAULT_TIMEOUT, decoded_changes, site_table, spec
from syncforge.plans.extract_jobs import incremental_messages
from syncforge.plans.liveness_jobs import liveness_state
from syncforge.session import cut_lineage
from syncforge.specs import SITE_TABLES, TS

# The expected result of lab_results_report as SQL.
RESULTS_WITH_DETAILS_SQL = """
SELECT r.ResultID, r.LocationID, s.LocationName, p.PatientID, p.PatientName, r.OrderID, o.BarcodeNo,
       o.Samplecollectiontime, r.TestCode, r.ParameterCode, r.Result, r.ResultReceivedDate, m.MachineName
FROM test_parameters r
LEFT JOIN lab_orders o ON o.OrderID = r.OrderID AND o.LocationID = r.LocationID
LEFT JOIN patient_details p ON p.PatientMasterID = r.PatientMasterID AND p.LocationID = r.LocationID
LEFT JOIN machine m ON m.ID = r.MachineFID AND m.LocationID = r.LocationID
LEFT JOIN location_master s ON s.LocationID = r.LocationID
"""


def lab_results_report(spark: SparkSession, base: str) -> DataFrame:
    """Every result with its order, patient, analyzer and site, matched within the same site."""
    def details(name: str, keys: list[str], *columns: str) -> DataFrame:
        # Copies of a row would repeat results; dropping them needs no shuffle besides the join's own.
        return site_table(spark, base, name).select(*keys, *columns).dropDuplicates(keys)

    results = site_table(spark, base, "test_parameters").select(
        "ResultID", "LocationID", "OrderID", "PatientMasterID", F.col("MachineFID").alias("ID"),
        "TestCode", "ParameterCode", "Result", "ResultReceivedDate")
    order, patient, machine = (["OrderID", "LocationID"], ["PatientMasterID", "LocationID"], ["ID", "LocationID"])
    return (results
            .join(details("lab_orders", order, "BarcodeNo", "Samplecollectiontime"), order, "left")
            .join(details("patient_details", patient, "PatientID", "PatientName"), patient, "left")
            .join(details("machine", machine, "MachineName"), machine, "left")
            .join(details("location_master", ["LocationID"], "LocationName"), "LocationID", "left")
            .select("ResultID", "LocationID", "LocationName", "PatientID", "PatientName", "OrderID", "BarcodeNo",
                    "Samplecollectiontime", "TestCode", "ParameterCode", "Result", "ResultReceivedDate", "MachineName"))


def orders_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version that each central order has had, with the time in which it was current.

    A new version needs a higher status than the one before, so an order has
    only a few and its window stays small.
    """
    s = spec(ORDERS)
    central = central_orders(spark, base)
    labelled = m.status_guard_outcomes(accepted(spark, base, ORDERS), s.key_cols, stored=central)
    applied = labelled.where(F.col("outcome").isin(m.INSERT, m.UPDATE)).select(
        *s.names, F.col("offset").alias("place"), F.col("_arrived").alias("valid_from"))
    versions = central.select(*s.names, F.lit(m.STORED_ORDER).cast("bigint").alias("place"),
                              F.lit(None).cast(TS).alias("valid_from")).unionByName(applied)
    in_order = Window.partitionBy(*s.key_cols).orderBy("place")
    return versions.select(*s.names, F.row_number().over(in_order).cast("bigint").alias("version"), "valid_from",
                           F.lead("valid_from").over(in_order).alias("valid_to"))


def turnaround_times(spark: SparkSession, base: str) -> DataFrame:
    """Minutes from sample collection to an order's last result: exact median and 90th percentile per site and test.

    An order is finished once it has results and all of them were received.
    """
    results = site_table(spark, base, "test_parameters").groupBy("OrderID", "LocationID").agg(
        F.max("ResultReceivedDate").alias("last"), F.bool_and(F.col("ResultReceivedDate").isNotNull()).alias("complete"))
    minutes = seconds_between(F.col("last"), F.col("Samplecollectiontime")) / 60
    orders = site_table(spark, base, "lab_orders").select("OrderID", "LocationID", "TestCode", "Samplecollectiontime").join(
        results, ["OrderID", "LocationID"], "left").select("LocationID", "TestCode", F.when(F.col("complete"), minutes).alias("minutes"))
    group = ["LocationID", "TestCode"]
    counted = orders.groupBy(*group).agg(F.count(F.lit(1)).alias("orders"), F.count("minutes").alias("finished"))
    # Sorting within a group can spill, unlike an aggregate that holds all its values.
    at = F.row_number().over(Window.partitionBy(*group).orderBy("minutes")) - 1
    ranked = orders.where("minutes is not null").withColumn("at", at).join(
        counted.select(F.col("LocationID").alias("site"), F.col("TestCode").alias("test"), "finished"),
        F.col("LocationID").eqNullSafe(F.col("site")) & F.col("TestCode").eqNullSafe(F.col("test")))

    def value(share: float) -> Column:
        """The neighbours of the wanted position, each with the part of it that it covers."""
        part = 1 - F.abs(F.col("at") - share * (F.col("finished") - 1))
        return F.sum(F.when(part > 0, part * F.col("minutes")))

    found = ranked.groupBy("site", "test").agg(value(0.5).alias("median"), value(0.9).alias("p90"))
    return counted.join(found, F.col("LocationID").eqNullSafe(F.col("site")) & F.col("TestCode").eqNullSafe(F.col("test")), "left").select(
        *group, "orders", "finished", "median", "p90")


# Columns that name a row of another central table at the same site, by table.
REFERENCES = {
    "dbo.Test_Parameters": {"OrderID": "dbo.Orders", "PatientMasterID": "dbo.Patient_Details", "MachineFID": "dbo.Machine",
                            "LocationID": "dbo.LocationMaster"},
    "dbo.Orders": {"PatientMasterID": "dbo.Patient_Details", "LocationID": "dbo.LocationMaster"},
    "dbo.Patient_Details": {"LocationID": "dbo.LocationMaster"},
    "dbo.Machine": {"LocationID": "dbo.LocationMaster"},
    "dbo.LocationMaster": {},
}


def broken_references(spark: SparkSession, base: str) -> DataFrame:
    """Central rows that point to a patient, order, analyzer or site that no central table has.

    All tables' keys and references are kept once as narrow rows; one join then checks every reference.
    """
    tables = {"dbo.Test_Parameters": upsert_status_guard, "dbo.Orders": orders_central_merge, "dbo.Patient_Details": upsert_latest,
              "dbo.Machine": machines_central_merge, "dbo.LocationMaster": location_master_merge}
    kind = "array<struct<reference: string, target: string, missing: bigint>>"
    rows = [build(spark, base).select(F.lit(topic).alias("topic"), F.col(spec(topic).first_col).alias("pk"), "LocationID", F.array(*[
        F.struct(F.lit(c).alias("reference"), F.lit(t).alias("target"), F.col(c).alias("missing")) for c, t in REFERENCES[topic].items()]).cast(kind).alias("references"))
        for topic, build in tables.items()]
    rows = cut_lineage(reduce(DataFrame.unionByName, rows))
    targets = rows.select(F.col("topic").alias("target"), F.col("pk").alias("missing"), "LocationID")
    pointing = rows.select("topic", "pk", "LocationID", F.inline("references")).where("missing is not null")
    return pointing.join(targets, ["target", "missing", "LocationID"], "left_anti").select("topic", "pk", "LocationID", "reference", "missing")


def stuck_extractors(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, timeout: float = DEFAULT_TIMEOUT,
                     quiet: float = 3600.0) -> DataFrame:
    """Sites with a live producer and rows to send whose last readable message is over ``quiet`` seconds old."""
    alive = liveness_state(spark, base, as_of, timeout).where("status = 1").groupBy(
        to_integer(F.col("location_id")).alias("LocationID")).agg(F.count(F.lit(1)).alias("alive"))
    pending = incremental_messages(spark, base, as_of).groupBy("LocationID").agg(F.count(F.lit(1)).alias("pending"))
    topics = [s.topic for s in SITE_TABLES]
    arrived = decoded_changes(spark, base, topics, deduplicate=False).where("valid").groupBy(
        any_location().alias("LocationID")).agg(F.max("timestamp").alias("last_arrival"))
    since = wall_time(as_of) - F.make_dt_interval(secs=F.lit(float(quiet)))
    return (alive.join(pending, "LocationID").join(arrived, "LocationID", "left")
            .where(F.coalesce(F.col("last_arrival") < since, F.lit(True))).select("LocationID", "alive", "pending", "last_arrival"))
