"""Performance and layout jobs over stored Silver.

These are the workloads used to measure shuffle aggregation, scans, joins, windows over a
skewed key and stored layouts. Each takes ``(spark, landing)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.functions.keys import row_key
from cordon.operators import explore
from cordon.operators.dedup import sorted_ranges
from cordon.operators.zones import join_zones
from cordon.plans.lakehouse import SILVER_CLUSTER, Lakehouse, lakehouse_for

DEFAULT_PERIOD = "2025-01"
SCAN_ZONE = 132
SCAN_START, SCAN_END = dt.date(2025, 1, 13), dt.date(2025, 1, 19)


def _silver(spark: SparkSession, landing: str) -> DataFrame:
    return lakehouse_for(spark, landing).silver()


def zone_day_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Silver trips per pickup zone and date: a full shuffle aggregation."""
    return explore.zone_day_counts(_silver(spark, landing))


def period_miles(spark: SparkSession, landing: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Total miles in one pickup month."""
    return explore.period_miles(_silver(spark, landing), period)


def platform_summary(spark: SparkSession, landing: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Trips and mean miles per platform code in one pickup month."""
    return explore.platform_summary(_silver(spark, landing), period)


def trips_with_pickup_zone(spark: SparkSession, landing: str, period: str = DEFAULT_PERIOD,
                           strategy: str = "broadcast") -> DataFrame:
    """One month of Silver joined to the zone dimension on pickup zone."""
    lake = lakehouse_for(spark, landing)
    return join_zones(explore.in_period(lake.silver(), period), lake.table("dim_zone"), strategy)


def trip_sequence(spark: SparkSession, landing: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One month's trips numbered by pickup time within each platform code."""
    return explore.trip_sequence(explore.in_period(_silver(spark, landing), period))


def trip_sequence_daily(spark: SparkSession, landing: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One month's trips numbered by pickup time within each platform code and date."""
    return explore.trip_sequence_daily(explore.in_period(_silver(spark, landing), period))


# How a month of Silver is stored for readers: one folder per date, or files of narrow ranges.
LAYOUTS = {"partitioned": ("pickup_date",), "clustered": ()}


def write_layout(lake: Lakehouse, layout: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Store one month of Silver in ``layout``, replacing its earlier copy; returns the stored table.

    As in Silver itself, the row key is derived on reading: it would take more room than all other columns.
    """
    silver, name = lake.silver(), f"trips_{layout}_{period}"
    month = explore.in_period(silver, period)
    stored = lake.warehouse.replace(month.drop("_row_key"), name, partition_by=LAYOUTS[layout], cluster_by=SILVER_CLUSTER,
                                    ranges=sorted_ranges(month.count()))
    lake.copies.add(name)
    return stored.withColumn("_row_key", row_key()).select(*silver.columns)


def stored_layout(lake: Lakehouse, layout: str, period: str = DEFAULT_PERIOD) -> str:
    """The name of one month's copy in ``layout``; it is written if Silver was refreshed since."""
    name = f"trips_{layout}_{period}"
    if name not in lake.copies:
        write_layout(lake, layout, period)
    return name


def write_partitioned_trips(spark: SparkSession, landing: str) -> DataFrame:
    """The date-partitioned copy of one month, read back with the Silver column order."""
    return write_layout(lakehouse_for(spark, landing), "partitioned")


def write_clustered_trips(spark: SparkSession, landing: str) -> DataFrame:
    """The clustered copy of one month, read back."""
    return write_layout(lakehouse_for(spark, landing), "clustered")


def selective_zone_week_scan(spark: SparkSession, landing: str, layout: str = "clustered") -> DataFrame:
    """Count and mean miles for one pickup zone and week, read from one stored layout."""
    lake = lakehouse_for(spark, landing)
    return explore.selective_scan(lake.table(stored_layout(lake, layout)), SCAN_ZONE, SCAN_START, SCAN_END)


def table_layout_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Files and bytes of the month stored both ways, to compare the layouts."""
    lake = lakehouse_for(spark, landing)
    parts = [lake.warehouse.layout_stats(stored_layout(lake, layout)).select(F.lit(layout).alias("layout"), "files", "bytes")
             for layout in LAYOUTS]
    return parts[0].unionByName(parts[1])
