"""An index of people over the patients that all sites register on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.operators.matching import same_people
from syncforge.plans.common import prepare
from syncforge.session import run_dir


def patient_index(spark: SparkSession, registrations: DataFrame) -> DataFrame:
    """Write the index of ``registration`` and ``person``, for other jobs to look people up in, and read it back."""
    prepare(spark)
    path = run_dir(spark, "patient_index")
    same_people(registrations).write.parquet(path)
    return spark.read.parquet(path)


def site_registrations(patients: DataFrame) -> DataFrame:
    """The sites' patients under names that are unique across sites: site and patient number."""
    return patients.select(F.concat_ws("/", "LocationID", "PatientMasterID").alias("registration"), "PatientName", "DOB")
