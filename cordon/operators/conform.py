"""Conform the two raw trip feeds to one canonical trip shape.

Both conformers are pure projections, so they serve batch and streaming reads alike and keep
every input row (repeated rows included). Raw tables carry their lineage as ``source_file``;
Bronze tables written by the ingest jobs carry it as ``_source_file``. Either is accepted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT, TRIP_COLUMNS, StudyConfig
from cordon.functions.keys import row_key
from cordon.sources.tables import HVFHV_FILE_SCHEMA, YELLOW_FILE_SCHEMA, as_declared


def _lineage(df: DataFrame) -> Column:
    named = [c for c in ("_source_file", "source_file") if c in df.columns]
    return F.coalesce(*named[:1], F.lit(None)).cast("string")


def _platform_name(code: Column, cfg: StudyConfig) -> Column:
    pairs = []
    for k, v in cfg.platform_names.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[code]


def _fee() -> Column:
    # Files delivered before the toll have no fee column; no fee means 0.
    return F.coalesce(F.col("cbd_congestion_fee").cast("double"), F.lit(0.0))


def conform_hvfhv(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Ride-hail rows in the canonical shape with platform names and derived columns."""
    raw = as_declared(raw, HVFHV_FILE_SCHEMA)
    code = F.col("hvfhs_license_num").cast("string")
    base = raw.select(
        F.lit("hvfhv").alias("service"),
        code.alias("platform_code"),
        _platform_name(code, cfg).alias("platform"),
        F.col("request_datetime").cast("timestamp_ntz").alias("request_ts"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_ts"),
        F.col("dropoff_datetime").cast("timestamp_ntz").alias("dropoff_ts"),
        F.col("PULocationID").cast("int").alias("pu_zone_id"),
        F.col("DOLocationID").cast("int").alias("do_zone_id"),
        F.col("trip_miles").cast("double").alias("trip_miles"),
        F.col("trip_time").cast("bigint").alias("trip_time_s"),
        F.col("base_passenger_fare").cast("double").alias("passenger_fare"),
        F.col("tips").cast("double").alias("tips"),
        F.col("driver_pay").cast("double").alias("driver_pay"),
        _fee().alias("cbd_congestion_fee"),
        _lineage(raw).alias("_source_file"),
    )
    return derive_trip_columns(base, cfg.toll_start)


def conform_yellow(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Taxi rows in the canonical shape; duration is computed, request time and pay are NULL."""
    raw = as_declared(raw, YELLOW_FILE_SCHEMA)
    pickup = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    dropoff = F.col("tpep_dropoff_datetime").cast("timestamp_ntz")
    base = raw.select(
        F.lit("yellow").alias("service"),
        F.lit("YELLOW").alias("platform_code"),
        F.lit("Yellow taxi").alias("platform"),
        F.lit(None).cast("timestamp_ntz").alias("request_ts"),
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
        F.col("PULocationID").cast("int").alias("pu_zone_id"),
        F.col("DOLocationID").cast("int").alias("do_zone_id"),
        F.col("trip_distance").cast("double").alias("trip_miles"),
        F.timestamp_diff("SECOND", pickup, dropoff).cast("bigint").alias("trip_time_s"),
        F.col("fare_amount").cast("double").alias("passenger_fare"),
        F.col("tip_amount").cast("double").alias("tips"),
        F.lit(None).cast("double").alias("driver_pay"),
        _fee().alias("cbd_congestion_fee"),
        _lineage(raw).alias("_source_file"),
    )
    return derive_trip_columns(base, cfg.toll_start)


def trip_columns_from_others() -> dict[str, Column]:
    """Columns that follow from a trip's other columns alone: calendar parts, wait and the business-key hash."""
    return {
        "pickup_date": F.to_date("pickup_ts"),
        "pickup_hour": F.hour("pickup_ts"),
        "period": F.date_format("pickup_ts", "yyyy-MM"),
        "wait_min": F.timestamp_diff("SECOND", "request_ts", "pickup_ts") / F.lit(60.0),
        "_row_key": row_key(),
    }


def derive_trip_columns(df: DataFrame, toll_start: dt.date = DEFAULT.toll_start) -> DataFrame:
    """Pickup date, hour, month, fee era, wait and the business-key hash, on wall-clock time."""
    era = F.when(F.to_date("pickup_ts") >= F.lit(toll_start), F.lit("toll")).otherwise(F.lit("pre_toll"))
    return df.withColumns(trip_columns_from_others() | {"fee_era": era}).select(*TRIP_COLUMNS)
