"""Gold marts built from segment-tagged trips.

The additive marts (daily segment, platform daily, fee summary, weather demand) roll up one
pre-aggregate of trips at their common finest grain, which carries sums and counts; means are
recomputed from those, never averaged. The wait marts need percentiles, which do not roll up;
they take exact ranks from a histogram of waits per group, which does. Every
aggregation runs partially inside each task before its shuffle, so a hot key costs one row per
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig
from cordon.functions.numeric import ratio, round_half_up
from cordon.operators.joins import small_side
from cordon.operators.weather import weather_class

WAIT_KEYS = ("pickup_date", "pickup_hour", "fee_era", "platform_code", "platform", "crz_segment")


def _charged() -> Column:
    return F.col("cbd_congestion_fee") > 0


def _valid_wait() -> Column:
    return F.when(F.col("wait_min") >= 0, F.col("wait_min"))


# The finest grain shared by the additive marts.
GRAIN = ("pickup_date", "pickup_hour", "period", "fee_era", "service", "platform_code", "platform", "crz_segment")


def segment_grain(seg: DataFrame) -> DataFrame:
    """Sums and counts of segment-tagged trips at :data:`GRAIN`, in one pass over trips.

    Every additive mart rolls up from this table, so trips are scanned once for all of them.
    Means are carried as (sum, count) pairs and recomputed after rolling up, never averaged.
    """
    valid_wait = _valid_wait()
    charged_fee = F.when(_charged(), F.col("cbd_congestion_fee"))
    return seg.groupBy(*GRAIN).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_fare").alias("fare_sum"),
        F.count("passenger_fare").alias("fare_n"),
        F.sum("tips").alias("tips_sum"),
        F.count("tips").alias("tips_n"),
        F.sum("driver_pay").alias("pay_sum"),
        F.count_if(_charged()).alias("trips_with_fee"),
        F.sum("cbd_congestion_fee").alias("fee_sum"),
        F.sum(charged_fee).alias("charged_fee_sum"),
        F.sum(valid_wait).alias("wait_sum"),
        F.count(valid_wait).alias("wait_n"),
    )


def _mean(total: str, n: str) -> Column:
    return ratio(F.sum(total), F.sum(n))


def platform_daily(grain: DataFrame) -> DataFrame:
    """Daily ride-hail KPIs per platform, segment and fee era (from :func:`segment_grain`)."""
    rows = grain.filter(F.col("service") == "hvfhv")
    g = rows.groupBy(
        F.col("pickup_date").alias("service_date"), "platform_code", "platform", "crz_segment", "fee_era"
    ).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        _mean("fare_sum", "fare_n").alias("avg_passenger_fare"),
        _mean("wait_sum", "wait_n").alias("avg_wait_min"),
        F.sum("pay_sum").alias("total_driver_pay"),
        F.sum("fare_sum").alias("_fare"),
    )
    return g.select(
        "service_date", "platform_code", "platform", "crz_segment", "fee_era", "trips",
        "avg_passenger_fare", "avg_wait_min", "total_driver_pay",
        ratio(F.col("total_driver_pay"), F.col("_fare")).alias("avg_driver_share"),
    )


def daily_segment(grain: DataFrame) -> DataFrame:
    """Daily trips, fares, tips, pay and fees per service, platform, segment and era."""
    return grain.groupBy(
        F.col("pickup_date").alias("service_date"), "period", "fee_era", "service", "platform_code",
        "platform", "crz_segment",
    ).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("fare_sum").alias("total_passenger_fare"),
        _mean("tips_sum", "tips_n").alias("avg_tips"),
        _mean("fare_sum", "fare_n").alias("avg_passenger_fare"),
        F.sum("pay_sum").alias("total_driver_pay"),
        F.sum("trips_with_fee").cast("bigint").alias("trips_with_fee"),
        F.sum("fee_sum").alias("total_cbd_fee"),
    )


def fee_summary(grain: DataFrame) -> DataFrame:
    """Monthly fee incidence, fares, pay and driver share per era, service, platform, segment."""
    g = grain.groupBy("period", "fee_era", "service", "platform_code", "platform", "crz_segment").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("trips_with_fee").cast("bigint").alias("trips_with_fee"),
        F.sum("fee_sum").alias("total_cbd_fee"),
        _mean("charged_fee_sum", "trips_with_fee").alias("avg_fee_when_charged"),
        F.sum("fare_sum").alias("total_passenger_fare"),
        _mean("fare_sum", "fare_n").alias("avg_passenger_fare"),
        F.sum("pay_sum").alias("total_driver_pay"),
    )
    return g.select(
        "period", "fee_era", "service", "platform_code", "platform", "crz_segment", "trips", "trips_with_fee",
        round_half_up(F.col("trips_with_fee") / F.col("trips"), 5).alias("share_with_fee"),
        "total_cbd_fee", "avg_fee_when_charged", "total_passenger_fare", "avg_passenger_fare",
        "total_driver_pay",
        ratio(F.col("total_driver_pay"), F.col("total_passenger_fare")).alias("avg_driver_share"),
    )


def wait_histograms(trips: DataFrame, keys: Sequence[str] = WAIT_KEYS, n: Column | None = None) -> DataFrame:
    """A row per group of ``keys`` with ``waits``, its number of trips by wait, shortest first (NULL before all).

    ``n`` is the number of trips a row stands for, 1 if not given. Waits are whole seconds, so a
    histogram is bounded by the waits that occur, however many trips there are, and those of
    several groups add up (see :func:`merged_histograms`).
    """
    counts = trips.groupBy(*keys, "wait_min").agg(F.sum(F.lit(1) if n is None else n).alias("n"))
    return counts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("wait_min", "n"))).alias("waits"))


def merged_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Histograms of coarser groups, from finer ones."""
    rows = histograms.select(*keys, F.explode("waits").alias("w")).select(*keys, "w.wait_min", F.col("w.n").alias("_n"))
    return wait_histograms(rows, keys, F.col("_n"))


def _trips(waits: Column) -> Column:
    return F.aggregate(waits, F.lit(0).cast("bigint"), lambda total, w: total + w["n"])


def wait_percentile(waits: Column, tenths: int) -> Column:
    """The smallest wait that ``tenths`` tenths of the trips in ``waits`` do not exceed; NULL without any."""
    start = F.struct((-tenths * _trips(waits)).alias("ahead"), F.lit(None).cast("double").alias("wait"))
    reached = F.aggregate(waits, start, lambda at, w: F.struct(
        (at["ahead"] + 10 * w["n"]).alias("ahead"),  # reaches 0 with the wait that is asked for
        F.coalesce(at["wait"], F.when(at["ahead"] + 10 * w["n"] >= 0, w["wait_min"])).alias("wait")))
    return reached["wait"]


def _wait_distribution(histograms: DataFrame, keys: list[str]) -> DataFrame:
    """Trip counts and exact percentiles of valid waits per group."""
    valid = F.filter("waits", lambda w: w["wait_min"] >= 0)
    negative = F.filter("waits", lambda w: w["wait_min"] < 0)
    return histograms.withColumn("_valid", valid).select(
        *keys,
        _trips(F.col("waits")).alias("trips"),
        _trips(F.col("_valid")).alias("trips_with_valid_wait"),
        _trips(negative).alias("negative_waits_excluded"),
        wait_percentile(F.col("_valid"), 5).alias("p50_wait_min"),
        wait_percentile(F.col("_valid"), 9).alias("p90_wait_min"),
    )


def wait_times(histograms: DataFrame) -> DataFrame:
    """Daily ride-hail wait distribution per hour, platform, segment and era, from :func:`wait_histograms`."""
    return _wait_distribution(histograms, list(WAIT_KEYS)).withColumnRenamed("pickup_date", "service_date")


def wait_era(histograms: DataFrame) -> DataFrame:
    """Ride-hail wait distribution over whole fee eras, per hour and for all hours together, from :func:`wait_histograms`."""
    keys = ["fee_era", "hour_scope", "pickup_hour", "platform_code", "platform", "crz_segment"]
    by_hour = merged_histograms(histograms.withColumn("hour_scope", F.lit("by_hour")), keys)
    all_hours = by_hour.withColumns({"hour_scope": F.lit("all_hours"), "pickup_hour": F.lit(None).cast("int")})
    return _wait_distribution(by_hour.unionByName(merged_histograms(all_hours, keys)), keys)


def rolling_waits(histograms: DataFrame, days: int, first: dt.date, last: dt.date) -> DataFrame:
    """Ride-hail waits over the latest ``days`` days, for every date from ``first`` to ``last``.

    One row per date, platform and segment with a trip in its span. Each day's histogram joins
    those of the dates whose span it lies in, so trips are not read again.
    """
    keys = ["service_date", "platform_code", "platform", "crz_segment"]
    groups = ["pickup_date", *keys[1:]]
    span = F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days - 1)))
    spread = merged_histograms(histograms, groups).select(span.alias("service_date"), *keys[1:], "waits")
    merged = merged_histograms(spread.where(F.col("service_date").between(F.lit(first), F.lit(last))), keys)
    return _wait_distribution(merged, keys).select(
        *keys, "trips", F.col("trips_with_valid_wait").alias("valid_waits"), "p50_wait_min", "p90_wait_min")


def weather_demand(grain: DataFrame, weather_daily: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Daily trips per service with the station's weather and a weather class.

    Trips are aggregated to days first (from :func:`segment_grain`); only then is the (small)
    station series joined, so the join never touches trip rows.
    """
    daily = grain.groupBy(F.col("pickup_date").alias("service_date"), "period", "fee_era", "service").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )
    station = weather_daily.filter(F.col("station_id") == cfg.weather_station).select(
        F.col("obs_date"), F.col("prcp"), F.col("snow"), F.col("tmax"), F.col("tmin")
    )
    station = small_side(station, cfg.broadcast_max_rows)
    j = daily.join(station, daily.service_date == station.obs_date, "left")
    return j.select(
        "service_date", "period", "fee_era", "service", "trips",
        F.col("prcp").alias("prcp_mm"), F.col("snow").alias("snow_mm"),
        F.col("tmax").alias("tmax_c"), F.col("tmin").alias("tmin_c"),
        weather_class(F.col("prcp"), F.col("snow"), cfg).alias("weather_class"),
    )
