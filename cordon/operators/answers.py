"""Answers to the study's business questions, read from the marts.

Marts are small (one row per day and group at most), so these are cheap aggregations. Every
ratio is a ratio of sums and every rounding happens last, on the unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig, Window
from cordon.functions.numeric import pct_change, ratio, round_half_up


def _in(col: str, w: Window):
    return F.col(col).between(F.lit(w.start), F.lit(w.end))


def _daily_totals(daily: DataFrame) -> DataFrame:
    """Trips per day, service and segment; only days with trips exist."""
    return daily.groupBy("service_date", "service", "crz_segment").agg(F.sum("trips").alias("day_trips"))


def _window_means(daily: DataFrame, before: Window, after: Window) -> DataFrame:
    totals = _daily_totals(daily)
    b, a = _in("service_date", before), _in("service_date", after)
    return (
        totals.filter(b | a)
        .groupBy("service", "crz_segment")
        .agg(
            F.avg(F.when(b, F.col("day_trips"))).alias("mean_before"),
            F.avg(F.when(a, F.col("day_trips"))).alias("mean_after"),
            F.count_distinct(F.when(b, F.col("service_date"))).alias("days_before"),
            F.count_distinct(F.when(a, F.col("service_date"))).alias("days_after"),
        )
    )


def before_after(daily: DataFrame, before: Window = DEFAULT.before, after: Window = DEFAULT.after) -> DataFrame:
    """Mean daily trips before and after the toll per service and segment, with % change."""
    m = _window_means(daily, before, after)
    return m.select(
        "service",
        "crz_segment",
        round_half_up(F.col("mean_before"), 0).alias("trips_per_day_before"),
        round_half_up(F.col("mean_after"), 0).alias("trips_per_day_after"),
        round_half_up(pct_change(F.col("mean_after"), F.col("mean_before")), 1).alias("pct_change"),
        F.col("days_before").cast("bigint").alias("days_before"),
        F.col("days_after").cast("bigint").alias("days_after"),
    )


def segment_gap(daily: DataFrame, before: Window = DEFAULT.before, after: Window = DEFAULT.after) -> DataFrame:
    """Difference in differences: % change touching the zone minus % change outside it."""
    services = daily.select("service").distinct()
    m = _window_means(daily, before, after).select(
        "service", "crz_segment", pct_change(F.col("mean_after"), F.col("mean_before")).alias("pct")
    )
    per_service = m.groupBy("service").agg(
        F.max(F.when(F.col("crz_segment") == "touches_zone", F.col("pct"))).alias("tz"),
        F.max(F.when(F.col("crz_segment") == "outside", F.col("pct"))).alias("out"),
    )
    joined = services.join(per_service, "service", "left")
    return joined.select(
        "service",
        round_half_up(F.col("tz"), 1).alias("touches_zone_pct"),
        round_half_up(F.col("out"), 1).alias("outside_pct"),
        round_half_up(F.col("tz") - F.col("out"), 1).alias("gap_pct_points"),
    )


def segment_gap_sensitivity(daily: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The segment gap with the holiday fortnight left out of both windows."""
    return segment_gap(daily, cfg.before_no_holidays, cfg.after_no_holidays)


def toll_zone_list(zones: DataFrame) -> DataFrame:
    """Inferred toll zones, share at 3 decimals, ordered by zone name."""
    return (
        zones.filter(F.col("in_crz"))
        .select("zone_id", "zone", "borough", "pickups_2025", round_half_up(F.col("fee_share"), 3).alias("fee_share"))
        .orderBy("zone", "zone_id")
    )


def fee_incidence(fees: DataFrame) -> DataFrame:
    """Toll-era ride-hail trips per platform: share charged and mean fee when charged."""
    g = (
        fees.filter((F.col("service") == "hvfhv") & (F.col("fee_era") == "toll"))
        .groupBy("platform")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("trips_with_fee").alias("charged"),
            F.sum("total_cbd_fee").alias("fee"),
        )
    )
    return g.select(
        "platform",
        F.col("trips").cast("bigint").alias("trips"),
        round_half_up(ratio(F.col("charged"), F.col("trips")) * 100.0, 1).alias("pct_trips_with_fee"),
        round_half_up(ratio(F.col("fee"), F.col("charged")), 2).alias("avg_fee_when_charged"),
    ).orderBy(F.col("trips").desc(), F.col("platform").asc_nulls_last())


def driver_share(fees: DataFrame) -> DataFrame:
    """Ride-hail fares, pay and driver share of base fare per platform, segment and era."""
    g = (
        fees.filter(F.col("service") == "hvfhv")
        .groupBy("platform", "crz_segment", "fee_era")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("total_passenger_fare").alias("fare"),
            F.sum("total_driver_pay").alias("pay"),
        )
    )
    return g.select(
        "platform", "crz_segment", "fee_era",
        F.col("trips").cast("bigint").alias("trips"),
        round_half_up(ratio(F.col("fare"), F.col("trips")), 2).alias("avg_passenger_fare"),
        round_half_up(ratio(F.col("pay"), F.col("trips")), 2).alias("avg_driver_pay"),
        round_half_up(ratio(F.col("pay"), F.col("fare")), 3).alias("driver_share"),
    ).orderBy("platform", "crz_segment", F.col("fee_era").desc())


def wait_by_segment(era: DataFrame) -> DataFrame:
    """Whole-era wait percentiles per platform and segment (all hours)."""
    return (
        era.filter(F.col("hour_scope") == "all_hours")
        .select(
            "platform", "crz_segment", "fee_era", "trips", "negative_waits_excluded",
            round_half_up(F.col("p50_wait_min"), 2).alias("p50_wait_min"),
            round_half_up(F.col("p90_wait_min"), 2).alias("p90_wait_min"),
        )
        .orderBy("platform", "crz_segment", F.col("fee_era").desc())
    )


def wait_by_hour(era: DataFrame) -> DataFrame:
    """p90 wait by hour, platform and era for trips touching the zone."""
    return (
        era.filter((F.col("hour_scope") == "by_hour") & (F.col("crz_segment") == "touches_zone"))
        .select("pickup_hour", "platform", "fee_era", round_half_up(F.col("p90_wait_min"), 2).alias("p90_wait_min"))
        .orderBy("platform", "pickup_hour", F.col("fee_era").desc())
    )


def negative_wait_share(era: DataFrame) -> DataFrame:
    """Total negative waits, total trips and their share, from whole-era rows only."""
    g = era.filter(F.col("hour_scope") == "all_hours").agg(
        F.sum("negative_waits_excluded").alias("neg"), F.sum("trips").alias("trips")
    )
    return g.select(
        F.col("neg").cast("bigint").alias("negative_waits_excluded"),
        F.col("trips").cast("bigint").alias("trips"),
        round_half_up(ratio(F.col("neg"), F.col("trips")) * 100.0, 3).alias("pct"),
    )


def demand_by_weather(demand: DataFrame) -> DataFrame:
    """Days and mean daily trips per month, service and weather class."""
    return demand.groupBy("period", "service", "weather_class").agg(
        F.count("*").alias("days"), round_half_up(F.avg("trips"), 0).alias("trips_per_day")
    )


def weather_effect(demand: DataFrame) -> DataFrame:
    """Each non-dry class against dry days of the same month and service."""
    per_class = demand.groupBy("period", "service", "weather_class").agg(
        F.count("*").alias("days"), F.avg("trips").alias("tpd")
    )
    dry = per_class.filter(F.col("weather_class") == "dry").select(
        "period", "service", F.col("tpd").alias("dry_tpd")
    )
    other = per_class.filter(F.col("weather_class") != "dry")
    j = other.join(dry, ["period", "service"], "inner")
    return j.select(
        "period", "service", "weather_class", "days",
        round_half_up(pct_change(F.col("tpd"), F.col("dry_tpd")), 1).alias("pct_vs_dry_days_same_month"),
    )
