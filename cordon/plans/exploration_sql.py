"""Reference SQL (DuckDB dialect) for the jobs of :mod:`cordon.plans.exploration`."""

from __future__ import annotations

from cordon.plans.analysis_sql import _SILVER

_MONTH = f"WITH {_SILVER}, month AS (SELECT * FROM silver WHERE period = '2025-01')"
_ORDER = ("pickup_ts NULLS FIRST, _row_key NULLS FIRST, service NULLS FIRST, dropoff_ts NULLS FIRST, "
          "pu_zone_id NULLS FIRST, do_zone_id NULLS FIRST, trip_miles NULLS FIRST, passenger_fare NULLS FIRST")
_KEY = "service, platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare"

ZONE_DAY_COUNTS_SQL = f"WITH {_SILVER} SELECT pu_zone_id, pickup_date, count(*) AS trips FROM silver GROUP BY ALL"
PERIOD_MILES_SQL = f"{_MONTH} SELECT sum(trip_miles) AS total_miles FROM month"
PLATFORM_SUMMARY_SQL = f"{_MONTH} SELECT platform_code, count(*) AS trips, avg(trip_miles) AS avg_miles FROM month GROUP BY ALL"
TRIPS_WITH_ZONE_SQL = f"""{_MONTH}
SELECT m.*, z.Borough AS borough, z.Zone AS zone, z.service_zone
FROM month m JOIN taxi_zones z ON m.pu_zone_id = CAST(z.LocationID AS INTEGER)"""
TRIP_SEQUENCE_SQL = f"""{_MONTH}
SELECT {_KEY}, row_number() OVER (PARTITION BY platform_code ORDER BY {_ORDER}) AS seq FROM month"""
TRIP_SEQUENCE_DAILY_SQL = f"""{_MONTH}
SELECT {_KEY}, pickup_date, row_number() OVER (PARTITION BY platform_code, pickup_date ORDER BY {_ORDER}) AS seq
FROM month"""
MONTH_TRIPS_SQL = f"{_MONTH} SELECT * FROM month"
ZONE_WEEK_SCAN_SQL = f"""{_MONTH}
SELECT count(*) AS trips, avg(trip_miles) AS avg_miles FROM month
WHERE pu_zone_id = 132 AND pickup_date BETWEEN DATE '2025-01-13' AND DATE '2025-01-19'"""

