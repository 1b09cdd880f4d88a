"""Profiling jobs over the raw tables, each taking ``(spark, landing)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cordon import session
from cordon.operators import profiling
from cordon.sources import tables

# Raw ride-hail columns that identify a trip before conforming.
RAW_HVFHV_KEY = (
    "hvfhs_license_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "base_passenger_fare",
)


def _raw(spark: SparkSession, landing: str, name: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_table(spark, landing, name)


def rows_per_file(spark: SparkSession, landing: str) -> DataFrame:
    """Rows per landed file in each raw trip table."""
    return profiling.rows_per_file(_raw(spark, landing, tables.FHVHV), "fhvhv").unionByName(
        profiling.rows_per_file(_raw(spark, landing, tables.YELLOW), "yellow")
    )


def profile_hvfhv(spark: SparkSession, landing: str) -> DataFrame:
    return profiling.profile_hvfhv(_raw(spark, landing, tables.FHVHV))


def profile_yellow(spark: SparkSession, landing: str) -> DataFrame:
    return profiling.profile_yellow(_raw(spark, landing, tables.YELLOW))


def licence_value_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Trips per ride-hail licence code, most first."""
    return profiling.value_counts(_raw(spark, landing, tables.FHVHV), "hvfhs_license_num")


def column_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Quantiles of raw ride-hail duration and distance."""
    spec = {
        "trip_time_s_quantiles": ("trip_time", (0.001, 0.01, 0.5, 0.99, 0.9999), "bigint"),
        "trip_miles_quantiles": ("trip_miles", (0.001, 0.5, 0.99, 0.9999), "double"),
    }
    return profiling.column_quantiles(_raw(spark, landing, tables.FHVHV), spec)


def out_of_period_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per feed and file."""
    hv = profiling.out_of_period(_raw(spark, landing, tables.FHVHV), "fhvhv", "pickup_datetime")
    ye = profiling.out_of_period(_raw(spark, landing, tables.YELLOW), "yellow", "tpep_pickup_datetime")
    return hv.unionByName(ye)


def duplicate_count(spark: SparkSession, landing: str) -> DataFrame:
    """Candidate duplicate raw ride-hail rows on the seven-column key."""
    return profiling.duplicate_count(_raw(spark, landing, tables.FHVHV), RAW_HVFHV_KEY)


def zone_key_uniqueness(spark: SparkSession, landing: str) -> DataFrame:
    """Zone lookup row count beside distinct ids."""
    return profiling.key_uniqueness(_raw(spark, landing, tables.ZONES), "LocationID")
