"""Jobs over a landing root: Silver, Gold marts, answers and dashboard datasets.

Every job takes ``(spark, landing)``, where ``landing`` holds the raw tables, and returns a
DataFrame. Jobs that read marts share one refresh of the stored tables per process (see
:func:`cordon.plans.lakehouse.lakehouse_for`); the flagship job runs the whole chain itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cordon import session
from cordon.config import DEFAULT
from cordon.operators import answers, dashboards, deliveries, effects, marts, quality
from cordon.operators.conform import conform_hvfhv as _conform_hvfhv
from cordon.operators.conform import conform_yellow as _conform_yellow
from cordon.operators.dedup import union_services
from cordon.operators.weather import daily_weather, station_coverage, unpivot_observations
from cordon.operators.zones import zone_dimension as _zone_dimension
from cordon.plans.lakehouse import Lakehouse, build_silver, build_zones, conformed_feeds, lakehouse_for, validated_table
from cordon.sources import tables
from cordon.sources.storage import Warehouse


def _lake(spark: SparkSession, landing: str) -> Lakehouse:
    return lakehouse_for(spark, landing)


# ---- the flagship -----------------------------------------------------------------------------


def toll_gap_end_to_end(spark: SparkSession, landing: str) -> DataFrame:
    """Raw trips and zones to the segment gap in one run, storing Silver, the zone list and the
    daily segment mart on the way: did trips touching the charged zone fall relative to the rest?"""
    session.prepare(spark)
    wh = Warehouse(spark, session.work_folder(spark, "flagship", uuid.uuid4().hex[:8]))
    silver = build_silver(spark, landing, wh)
    build_zones(spark, landing, wh, silver)
    lake = Lakehouse(wh)
    daily = wh.replace(marts.daily_segment(marts.segment_grain(lake.segments())), "gold_daily_segment",
                       sort_by=("service_date",))
    return answers.segment_gap(daily)


# ---- conform and validate ---------------------------------------------------------------------


def conform_hvfhv(spark: SparkSession, landing: str) -> DataFrame:
    """Ride-hail rows in the canonical trip shape."""
    session.prepare(spark)
    return _conform_hvfhv(tables.read_table(spark, landing, tables.FHVHV))


def conform_yellow(spark: SparkSession, landing: str) -> DataFrame:
    """Taxi rows in the canonical trip shape."""
    session.prepare(spark)
    return _conform_yellow(tables.read_table(spark, landing, tables.YELLOW))


def quarantine_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Both stored quarantine tables: rows failing a drop rule, with the failed rule names."""
    lake = _lake(spark, landing)
    return union_services(lake.quarantine("hvfhv"), lake.quarantine("yellow"))


def expectation_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Passed and failed counts per service and rule over every conformed row."""
    session.prepare(spark)
    feeds = conformed_feeds(spark, landing)
    return quality.expectation_metrics(union_services(*feeds.values()))


def require_source_file(spark: SparkSession, landing: str) -> DataFrame:
    """Conformed rows of both feeds, failing the job if any lacks file lineage."""
    session.prepare(spark)
    feeds = conformed_feeds(spark, landing)
    return quality.require_source_file(union_services(*feeds.values()))


def deduplicate_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Stored Silver: one row per trip key across both feeds and all files."""
    return _lake(spark, landing).silver()


# ---- zones and segments -----------------------------------------------------------------------


def zone_dimension(spark: SparkSession, landing: str) -> DataFrame:
    """The zone lookup shaped for joins."""
    session.prepare(spark)
    return _zone_dimension(tables.read_table(spark, landing, tables.ZONES))


def infer_toll_zones(spark: SparkSession, landing: str) -> DataFrame:
    """The stored zone list learned from 2025 fee incidence."""
    return _lake(spark, landing).table("gold_crz_zones")


def trip_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Silver trips of the study window tagged with their zone segment."""
    return _lake(spark, landing).segments()


# ---- marts ------------------------------------------------------------------------------------


def platform_daily(spark: SparkSession, landing: str) -> DataFrame:
    return _lake(spark, landing).table("gold_platform_daily")


def daily_segment(spark: SparkSession, landing: str) -> DataFrame:
    return _lake(spark, landing).table("gold_daily_segment")


def fee_summary(spark: SparkSession, landing: str) -> DataFrame:
    return _lake(spark, landing).table("gold_fee_summary")


def wait_times(spark: SparkSession, landing: str) -> DataFrame:
    return _lake(spark, landing).table("gold_wait_times")


def wait_era(spark: SparkSession, landing: str) -> DataFrame:
    return _lake(spark, landing).table("gold_wait_era")


def weather_demand(spark: SparkSession, landing: str) -> DataFrame:
    return _lake(spark, landing).table("gold_weather_demand")


def silver_weather_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Daily weather per station, latest fetch per element."""
    session.prepare(spark)
    return daily_weather(tables.read_table(spark, landing, tables.WEATHER_DOCS))


def weather_station_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Per weather station and month: trip days with a weather row, per element, and without one."""
    lake = _lake(spark, landing)
    return station_coverage(lake.table("silver_weather_daily"), lake.table("gold_daily_segment"))


def unpivot_wide_weather(spark: SparkSession, landing: str) -> DataFrame:
    """Wide daily weather reshaped to the long observation shape."""
    session.prepare(spark)
    return unpivot_observations(tables.read_table(spark, landing, tables.WEATHER_WIDE))


# ---- answers ----------------------------------------------------------------------------------


def before_after(spark: SparkSession, landing: str) -> DataFrame:
    return answers.before_after(daily_segment(spark, landing))


def segment_gap(spark: SparkSession, landing: str) -> DataFrame:
    return answers.segment_gap(daily_segment(spark, landing))


def segment_gap_sensitivity(spark: SparkSession, landing: str) -> DataFrame:
    return answers.segment_gap_sensitivity(daily_segment(spark, landing), DEFAULT)


def toll_zone_list(spark: SparkSession, landing: str) -> DataFrame:
    return answers.toll_zone_list(infer_toll_zones(spark, landing))


def fee_incidence(spark: SparkSession, landing: str) -> DataFrame:
    return answers.fee_incidence(fee_summary(spark, landing))


def driver_share(spark: SparkSession, landing: str) -> DataFrame:
    return answers.driver_share(fee_summary(spark, landing))


def wait_by_segment(spark: SparkSession, landing: str) -> DataFrame:
    return answers.wait_by_segment(wait_era(spark, landing))


def wait_by_hour(spark: SparkSession, landing: str) -> DataFrame:
    return answers.wait_by_hour(wait_era(spark, landing))


def negative_wait_share(spark: SparkSession, landing: str) -> DataFrame:
    return answers.negative_wait_share(wait_era(spark, landing))


def demand_by_weather(spark: SparkSession, landing: str) -> DataFrame:
    return answers.demand_by_weather(weather_demand(spark, landing))


def weather_effect(spark: SparkSession, landing: str) -> DataFrame:
    return answers.weather_effect(weather_demand(spark, landing))


def adjusted_toll_effect(spark: SparkSession, landing: str) -> DataFrame:
    """The gap between both segments with weekday and weather held constant, and how sure it is."""
    return effects.adjusted_effect(daily_segment(spark, landing), weather_demand(spark, landing))


def like_for_like_fares(spark: SparkSession, landing: str) -> DataFrame:
    """Fares and driver pay on the same routes before and after the toll."""
    return effects.like_for_like(trip_segments(spark, landing))


def traffic_speed(spark: SparkSession, landing: str) -> DataFrame:
    """Trip speed by hour within, across and outside the charged zone."""
    return effects.traffic_speed(trip_segments(spark, landing), infer_toll_zones(spark, landing))


def trips_under_way(spark: SparkSession, landing: str) -> DataFrame:
    """The busiest moment of each day, by service and segment."""
    return effects.trips_under_way(trip_segments(spark, landing))


def rolling_waits(spark: SparkSession, landing: str, days: int = 7) -> DataFrame:
    """Ride-hail waits over the latest ``days`` days, for every date with a full span."""
    first = DEFAULT.study.start + dt.timedelta(days=days - 1)
    return marts.rolling_waits(_lake(spark, landing).table("gold_wait_histograms"), days, first, DEFAULT.study.end)


# ---- deliveries -------------------------------------------------------------------------------


def trip_row_accounting(spark: SparkSession, landing: str) -> DataFrame:
    """What became of every delivered trip row, per file."""
    lake = _lake(spark, landing)
    return deliveries.row_accounting(union_services(*[lake.table(validated_table(s)) for s in ("hvfhv", "yellow")]), lake.silver())


def redelivered_trip_changes(spark: SparkSession, landing: str) -> DataFrame:
    """What later deliveries of a trip would change in the published totals."""
    lake = _lake(spark, landing)
    return deliveries.redelivered_changes(union_services(lake.clean("hvfhv"), lake.clean("yellow")))


def feed_outages(spark: SparkSession, landing: str) -> DataFrame:
    """Hours in which a platform delivered far fewer trips than usual."""
    return deliveries.feed_outages(_lake(spark, landing).silver())


# ---- dashboard datasets -----------------------------------------------------------------------


def daily_series(spark: SparkSession, landing: str, service: str = "hvfhv") -> DataFrame:
    return dashboards.daily_series(daily_segment(spark, landing), service)


def before_after_tile(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.before_after_tile(daily_segment(spark, landing))


def fee_tile(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.fee_tile(fee_summary(spark, landing))


def driver_share_tile(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.driver_share_tile(fee_summary(spark, landing))


def wait_series(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.wait_series(wait_era(spark, landing))


def weather_tile(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.weather_tile(weather_demand(spark, landing))
