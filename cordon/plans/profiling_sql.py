"""Reference SQL (DuckDB dialect) for the profiling jobs of :mod:`cordon.plans.profiling`."""

from __future__ import annotations

from cordon.plans.analysis_sql import rnd


def _pct(cond: str, digits: int) -> str:
    return rnd(f"100.0 * count(CASE WHEN {cond} THEN 1 END) / nullif(count(*), 0)", digits)


ROWS_PER_FILE_SQL = """
SELECT 'fhvhv' AS dataset, source_file AS _source_file, count(*) AS bronze_rows FROM fhvhv_trips GROUP BY source_file
UNION ALL
SELECT 'yellow' AS dataset, source_file AS _source_file, count(*) AS bronze_rows FROM yellow_trips GROUP BY source_file"""

HVFHV_PROFILE_SQL = f"""
SELECT count(*) AS rows,
       {_pct("request_datetime IS NULL", 3)} AS pct_null_request,
       {_pct("on_scene_datetime IS NULL", 3)} AS pct_null_on_scene,
       {_pct("trip_time < 60", 3)} AS pct_under_60s,
       {_pct("trip_time > 21600", 4)} AS pct_over_6h,
       {_pct("trip_miles > 200", 4)} AS pct_over_200mi,
       {_pct("dropoff_datetime <= pickup_datetime", 4)} AS pct_dropoff_not_after_pickup,
       {_pct("base_passenger_fare < 0", 4)} AS pct_negative_fare,
       {_pct("pickup_datetime < request_datetime", 4)} AS pct_negative_wait,
       {_pct("PULocationID IN (264, 265) OR DOLocationID IN (264, 265)", 3)} AS pct_unknown_zone
FROM fhvhv_trips"""

YELLOW_PROFILE_SQL = f"""
SELECT count(*) AS rows,
       {_pct("fare_amount < 0", 3)} AS pct_negative_fare,
       {_pct("trip_distance = 0", 3)} AS pct_zero_distance,
       {_pct("date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 60", 3)} AS pct_under_60s,
       {_pct("PULocationID IN (264, 265)", 3)} AS pct_unknown_pu_zone,
       {_pct("passenger_count IS NULL", 3)} AS pct_null_passengers
FROM yellow_trips"""

LICENCE_COUNTS_SQL = """
SELECT hvfhs_license_num, count(*) AS trips FROM fhvhv_trips GROUP BY hvfhs_license_num
ORDER BY trips DESC, hvfhs_license_num NULLS FIRST"""

OUT_OF_PERIOD_SQL = """
WITH t AS (
  SELECT 'fhvhv' AS dataset, source_file, pickup_datetime AS pickup FROM fhvhv_trips
  UNION ALL
  SELECT 'yellow' AS dataset, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
)
SELECT dataset, source_file AS _source_file, strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS trips
FROM t
WHERE pickup IS NOT NULL
  AND strftime(pickup, '%Y-%m') IS DISTINCT FROM regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1)
GROUP BY ALL"""

DUPLICATE_COUNT_SQL = """
SELECT count(*) - (
  SELECT count(*) FROM (
    SELECT DISTINCT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles,
           base_passenger_fare
    FROM fhvhv_trips
    WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_miles IS NOT NULL
      AND base_passenger_fare IS NOT NULL)
) AS duplicate_rows
FROM fhvhv_trips"""

ZONE_KEY_UNIQUENESS_SQL = "SELECT count(*) AS rows, count(DISTINCT LocationID) AS distinct_ids FROM taxi_zones"

RAW_QUANTILES_SQL = """
SELECT [quantile_disc(trip_time, 0.001), quantile_disc(trip_time, 0.01), quantile_disc(trip_time, 0.5),
        quantile_disc(trip_time, 0.99), quantile_disc(trip_time, 0.9999)] AS trip_time_s_quantiles,
       [quantile_disc(trip_miles, 0.001), quantile_disc(trip_miles, 0.5), quantile_disc(trip_miles, 0.99),
        quantile_disc(trip_miles, 0.9999)] AS trip_miles_quantiles
FROM fhvhv_trips"""
