"""Chart and tile datasets for the client dashboard, each at its widget's own grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.functions.numeric import ratio, round_half_up
from cordon.operators import answers


def daily_series(daily: DataFrame, service: str) -> DataFrame:
    """Trips per date and series (segment plus era label) for one service."""
    label = F.when(F.col("fee_era") == "toll", F.lit(" - from 5 Jan (toll)")).otherwise(F.lit(" - before 5 Jan"))
    return (
        daily.filter(F.col("service") == service)
        .groupBy("service_date", F.concat(F.col("crz_segment"), label).alias("series"))
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


def before_after_tile(daily: DataFrame) -> DataFrame:
    """Before/after means and % change without day counts; the segment column is ``segment``."""
    return answers.before_after(daily).select(
        "service", F.col("crz_segment").alias("segment"), "trips_per_day_before", "trips_per_day_after", "pct_change"
    )


def fee_tile(fees: DataFrame) -> DataFrame:
    """Share of toll-era ride-hail trips charged and mean fee, per platform."""
    return answers.fee_incidence(fees).select(
        "platform", "pct_trips_with_fee", F.col("avg_fee_when_charged").alias("avg_fee")
    )


def driver_share_tile(fees: DataFrame) -> DataFrame:
    """Driver share per platform-and-segment label, before or after the toll."""
    rows = fees.filter(F.col("service") == "hvfhv").select(
        F.concat(F.col("platform"), F.lit(" - "), F.col("crz_segment")).alias("platform_segment"),
        F.when(F.col("fee_era") == "toll", F.lit("after")).otherwise(F.lit("before")).alias("era"),
        "total_driver_pay",
        "total_passenger_fare",
    )
    g = rows.groupBy("platform_segment", "era").agg(
        F.sum("total_driver_pay").alias("pay"), F.sum("total_passenger_fare").alias("fare")
    )
    return g.select("platform_segment", "era", round_half_up(ratio(F.col("pay"), F.col("fare")), 3).alias("driver_share"))


def wait_series(era: DataFrame) -> DataFrame:
    """p90 wait by hour for trips touching the zone, one series per platform and era."""
    label = F.when(F.col("fee_era") == "toll", F.lit(" - after")).otherwise(F.lit(" - before"))
    return era.filter((F.col("hour_scope") == "by_hour") & (F.col("crz_segment") == "touches_zone")).select(
        "pickup_hour",
        F.concat(F.col("platform"), label).alias("series"),
        round_half_up(F.col("p90_wait_min"), 2).alias("p90_wait_min"),
    )


def weather_tile(demand: DataFrame) -> DataFrame:
    """Days and mean daily trips per month-service label and weather class, no-data days left out."""
    return (
        demand.filter(F.col("weather_class") != "no_data")
        .groupBy(F.concat(F.col("period"), F.lit(" "), F.col("service")).alias("month_service"), "weather_class")
        .agg(F.count("*").alias("days"), round_half_up(F.avg("trips"), 0).alias("trips_per_day"))
    )
