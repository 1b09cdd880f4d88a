"""Exploration and performance queries over Silver: shuffle aggregation, scans, zone joins,
numbering over a skewed key, and the two stored layouts with a selective read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.config import TRIP_KEY
from cordon.operators.sequence import sequence_within

# Order of trips inside a platform: pickup time, then the row key, then the rest of the key.
# Silver has one row per key, so this order is total.
_SEQ_TAIL = [c for c in TRIP_KEY if c not in ("platform_code", "pickup_ts")]


def zone_day_counts(silver: DataFrame) -> DataFrame:
    """Trips per pickup zone and pickup date (NULLs their own values)."""
    return silver.groupBy("pu_zone_id", "pickup_date").agg(F.count("*").alias("trips"))


def in_period(silver: DataFrame, period: str) -> DataFrame:
    """Silver trips of one pickup month (``yyyy-MM``)."""
    return silver.filter(F.col("period") == period)


def period_miles(silver: DataFrame, period: str) -> DataFrame:
    """Total miles of one pickup month; NULL when it has no miles."""
    return in_period(silver, period).agg(F.sum("trip_miles").alias("total_miles"))


def platform_summary(silver: DataFrame, period: str) -> DataFrame:
    """Trips and mean miles per platform code in one pickup month."""
    return in_period(silver, period).groupBy("platform_code").agg(
        F.count("*").alias("trips"), F.avg("trip_miles").alias("avg_miles")
    )


def _trip_order():
    return [F.col("pickup_ts").asc_nulls_first(), F.col("_row_key").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in _SEQ_TAIL
    ]


def trip_sequence(trips: DataFrame) -> DataFrame:
    """Trips numbered by pickup time within each platform code."""
    numbered = sequence_within(trips.select(*TRIP_KEY, "_row_key"), ["platform_code"], _trip_order())
    return numbered.select(*TRIP_KEY, "seq")


def trip_sequence_daily(trips: DataFrame) -> DataFrame:
    """Trips numbered by pickup time within each platform code and pickup date."""
    numbered = sequence_within(
        trips.select(*TRIP_KEY, "pickup_date", "_row_key"), ["platform_code", "pickup_date"], _trip_order()
    )
    return numbered.select(*TRIP_KEY, "pickup_date", "seq")


def selective_scan(trips: DataFrame, zone: int, start: dt.date, end: dt.date) -> DataFrame:
    """Count and mean miles of trips from one pickup zone between two dates (inclusive).

    Both predicates are on stored columns, so they reach the Parquet scan: a date-partitioned
    table prunes folders and a clustered table skips files by their min/max statistics.
    """
    rows = trips.filter((F.col("pu_zone_id") == zone) & F.col("pickup_date").between(F.lit(start), F.lit(end)))
    return rows.agg(F.count("*").alias("trips"), F.avg("trip_miles").alias("avg_miles"))
