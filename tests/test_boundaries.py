"""Hand-computed boundary cases for the row rules, conforming, de-duplication, zones and marts.

All rows here are made up for the tests.
"""

import datetime as dt
import random
import json

from pyspark.sql import functions as F

from cordon.operators import answers, dedup, marts, quality
from cordon.operators.conform import conform_hvfhv, conform_yellow
from cordon.operators.dedup import deduplicate, deduplicate_sorted
from cordon.operators.zones import infer_toll_zones, tag_segments
from cordon.plans.lakehouse import SILVER_CLUSTER

HV_SCHEMA = (
    "hvfhs_license_num string, request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, "
    "trip_miles double, trip_time bigint, base_passenger_fare double, tips double, driver_pay double, "
    "cbd_congestion_fee double, source_file string"
)
T0 = dt.datetime(2025, 1, 10, 8, 0, 0)


def hv_row(**kw):
    base = dict(
        hvfhs_license_num="HV0003", request_datetime=T0 - dt.timedelta(minutes=3), on_scene_datetime=None,
        pickup_datetime=T0, dropoff_datetime=T0 + dt.timedelta(minutes=10), PULocationID=1, DOLocationID=2,
        trip_miles=2.0, trip_time=600, base_passenger_fare=10.0, tips=1.0, driver_pay=7.0,
        cbd_congestion_fee=1.5, source_file="fhvhv_tripdata_2025-01.parquet",
    )
    base.update(kw)
    return tuple(base[c.split()[0]] for c in HV_SCHEMA.split(", "))


def hv(spark, rows):
    return spark.createDataFrame(rows, HV_SCHEMA)


def test_duration_and_distance_bounds(spark):
    rows = [hv_row(trip_time=s, trip_miles=2.0) for s in (59, 60, 21600, 21601)]
    rows += [hv_row(trip_miles=m) for m in (-0.1, 0.0, 200.0, 200.1, None)]
    conformed = conform_hvfhv(hv(spark, rows))
    clean = quality.clean_trips(conformed)
    quarantined = quality.quarantine_trips(conformed)
    kept = sorted((r.trip_time_s, r.trip_miles) for r in clean.collect())
    assert kept == sorted([(60, 2.0), (21600, 2.0), (600, 0.0), (600, 200.0)])
    assert clean.count() + quarantined.count() == len(rows)
    assert all(len(r.quarantine_reasons) >= 1 for r in quarantined.collect())


def test_taxi_dropoff_equal_to_pickup_lists_two_reasons(spark):
    ye = spark.createDataFrame(
        [(1, T0, T0, 1, 1.0, 5, 6, 10.0, 1.0, None, "yellow_tripdata_2025-01.parquet")],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, PULocationID int, DOLocationID int, fare_amount double, "
        "tip_amount double, cbd_congestion_fee double, source_file string",
    )
    q = quality.quarantine_trips(conform_yellow(ye)).collect()
    assert q[0].quarantine_reasons == ["dropoff_after_pickup", "duration_1_to_360_min"]
    assert q[0].driver_pay is None and q[0].cbd_congestion_fee == 0.0 and q[0].trip_time_s == 0


def test_unknown_licence_and_missing_fee_column(spark):
    raw = hv(spark, [hv_row(hvfhs_license_num="HV0099")]).drop("cbd_congestion_fee")
    r = conform_hvfhv(raw).collect()[0]
    assert r.platform is None and r.cbd_congestion_fee == 0.0


def test_fee_era_boundary_and_wait(spark):
    before = dt.datetime(2025, 1, 4, 23, 59, 59)
    rows = [
        hv_row(pickup_datetime=before, request_datetime=before + dt.timedelta(seconds=30)),
        hv_row(pickup_datetime=before + dt.timedelta(seconds=1), request_datetime=None),
    ]
    out = sorted(conform_hvfhv(hv(spark, rows)).collect(), key=lambda r: r.pickup_ts)
    assert [r.fee_era for r in out] == ["pre_toll", "toll"]
    assert out[0].wait_min == -0.5 and out[1].wait_min is None


def test_warn_rules_count_but_keep(spark):
    rows = [hv_row(PULocationID=264), hv_row(base_passenger_fare=-1.0),
            hv_row(request_datetime=T0 + dt.timedelta(minutes=1))]
    conformed = conform_hvfhv(hv(spark, rows))
    assert quality.clean_trips(conformed).count() == 3
    m = {r.rule: (r.passed, r.failed) for r in quality.expectation_metrics(conformed).collect()}
    assert m["known_zones"] == (2, 1) and m["fare_non_negative"] == (2, 1) and m["wait_non_negative"] == (2, 1)
    assert m["has_source_file"] == (3, 0)


def test_missing_lineage_fails_the_job(spark):
    conformed = conform_hvfhv(hv(spark, [hv_row(source_file=None), hv_row()]))
    guarded = quality.require_source_file(conformed).select("trip_miles")
    try:
        guarded.collect()
    except Exception as err:
        assert "has_source_file" in str(err)
    else:
        raise AssertionError("expected the lineage guard to fail")


def test_survivor_is_first_file_then_smallest_tips(spark):
    rows = [
        hv_row(source_file="fhvhv_tripdata_2025-02.parquet", tips=0.5),
        hv_row(source_file="fhvhv_tripdata_2025-01.parquet", tips=3.0),
        hv_row(source_file="fhvhv_tripdata_2025-01.parquet", tips=2.0),
        hv_row(source_file="fhvhv_tripdata_2025-01.parquet", tips=None),
    ]
    out = deduplicate(conform_hvfhv(hv(spark, rows))).collect()
    assert len(out) == 1
    assert out[0]._source_file == "fhvhv_tripdata_2025-01.parquet" and out[0].tips == 2.0


def test_sorted_deduplication_shuffles_trips_once_and_keeps_the_same_rows(spark):
    rows = [hv_row(trip_miles=float(i % 7), tips=float(i % 5) if i % 4 else None) for i in range(60)]
    rows += [hv_row(PULocationID=None)] * 40 + [hv_row(trip_miles=0.0), hv_row(trip_miles=-0.0, tips=0.1)]
    trips = conform_hvfhv(hv(spark, rows))
    want = deduplicate(trips)
    for frequent in (30, 1_000):  # with a key that is combined first, and without
        got = deduplicate_sorted(trips, SILVER_CLUSTER, frequent=frequent, share=1.0)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_tasks_sort_a_bounded_number_of_trips_however_well_they_compress(spark, monkeypatch):
    trips = conform_hvfhv(hv(spark, [hv_row(trip_miles=float(i), DOLocationID=i) for i in range(60)]))
    monkeypatch.setattr(dedup, "RANGE", 10)
    assert deduplicate_sorted(trips, SILVER_CLUSTER).rdd.getNumPartitions() == 6
    monkeypatch.undo()
    assert [dedup.sorted_ranges(n) for n in (0, 500_001, 300_000_000, 1_000_000_000)] == [1, 2, 200, 500]


def test_null_swapped_zones_both_survive_with_equal_row_key(spark):
    rows = [hv_row(PULocationID=None, DOLocationID=5), hv_row(PULocationID=5, DOLocationID=None)]
    out = deduplicate(conform_hvfhv(hv(spark, rows))).collect()
    assert len(out) == 2 and out[0]._row_key == out[1]._row_key


def test_dedup_is_idempotent_and_counts_distinct_keys(spark):
    rows = [hv_row(trip_miles=float(i % 7)) for i in range(50)] + [hv_row(trip_miles=None)] * 3
    once = deduplicate(conform_hvfhv(hv(spark, rows)))
    twice = deduplicate(once)
    assert once.count() == 8 and once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _zones(spark):
    return spark.createDataFrame(
        [(10, "Manhattan", "Ten", "Yellow Zone"), (11, "Manhattan", "Eleven", "Yellow Zone"),
         (12, "Manhattan", "Twelve", "Yellow Zone"), (264, "Unknown", "Not assigned", None)],
        "zone_id int, borough string, zone string, service_zone string",
    )


def test_zone_thresholds(spark):
    day = dt.datetime(2025, 1, 20, 9, 0)
    rows = []
    for zone, total, charged in ((10, 199, 199), (11, 200, 180), (12, 200, 179)):
        for i in range(total):
            rows.append(hv_row(PULocationID=zone, pickup_datetime=day + dt.timedelta(seconds=i),
                               dropoff_datetime=day + dt.timedelta(seconds=i + 600),
                               cbd_congestion_fee=1.5 if i < charged else 0.0))
    silver = deduplicate(conform_hvfhv(hv(spark, rows)))
    z = {r.zone_id: (r.pickups_2025, r.in_crz) for r in infer_toll_zones(silver, _zones(spark)).collect()}
    assert z == {10: (199, False), 11: (200, True), 12: (200, False)}


def test_segments_touch_by_either_end_and_never_multiply(spark):
    toll = spark.createDataFrame([(10, True), (10, True), (11, False)], "zone_id int, in_crz boolean")
    rows = [hv_row(PULocationID=10, DOLocationID=1), hv_row(PULocationID=1, DOLocationID=10),
            hv_row(PULocationID=10, DOLocationID=10), hv_row(PULocationID=None, DOLocationID=264),
            hv_row(pickup_datetime=dt.datetime(2025, 3, 1, 1, 0), dropoff_datetime=dt.datetime(2025, 3, 1, 1, 20))]
    seg = tag_segments(conform_hvfhv(hv(spark, rows)), toll).collect()
    assert len(seg) == 4
    assert sorted(r.crz_segment for r in seg) == ["outside", "touches_zone", "touches_zone", "touches_zone"]


def test_wait_counts_and_percentiles(spark):
    waits = [-1, 0, 5, None]
    rows = [hv_row(request_datetime=None if w is None else T0 - dt.timedelta(minutes=w)) for w in waits]
    seg = conform_hvfhv(hv(spark, rows)).withColumn("crz_segment", F.lit("outside"))
    counts = marts.wait_histograms(seg.where("service = 'hvfhv'"))
    r = marts.wait_times(counts).collect()[0]
    assert (r.trips, r.trips_with_valid_wait, r.negative_waits_excluded) == (4, 2, 1)
    assert (r.p50_wait_min, r.p90_wait_min) == (0.0, 5.0)
    era = marts.wait_era(counts).collect()
    assert sorted(x.hour_scope for x in era) == ["all_hours", "by_hour"]


def test_wait_percentiles_are_exact_ranks(spark):
    rng = random.Random(1)
    waits = [rng.choice([-2, 0, 1, 1, 2, 3, 5, 8, 13]) for _ in range(230)]
    rows = [hv_row(request_datetime=T0 - dt.timedelta(minutes=w), pickup_datetime=T0 + dt.timedelta(0)) for w in waits]
    seg = conform_hvfhv(hv(spark, rows)).withColumn("crz_segment", F.lit("outside"))
    valid = sorted(w for w in waits if w >= 0)
    for r in marts.wait_era(marts.wait_histograms(seg.where("service = 'hvfhv'"))).collect():
        assert (r.trips, r.trips_with_valid_wait) == (len(waits), len(valid))
        assert r.p50_wait_min == valid[-(-len(valid) * 5 // 10) - 1]
        assert r.p90_wait_min == valid[-(-len(valid) * 9 // 10) - 1]


def test_weather_classes_in_order(spark):
    rows = [hv_row(pickup_datetime=dt.datetime(2025, 1, d, 9, 0, i), dropoff_datetime=dt.datetime(2025, 1, d, 9, 30))
            for d in (6, 7, 8, 9) for i in range(3)]
    seg = conform_hvfhv(hv(spark, rows)).withColumn("crz_segment", F.lit("outside"))
    w = spark.createDataFrame(
        [(dt.date(2025, 1, 6), "USW00099901", None, 1.0, 1.0, 0.0),
         (dt.date(2025, 1, 7), "USW00099901", 5.0, 0.0, 1.0, 0.0),
         (dt.date(2025, 1, 8), "USW00099901", 4.9, None, 1.0, 0.0)],
        "obs_date date, station_id string, prcp double, snow double, tmax double, tmin double",
    )
    out = marts.weather_demand(marts.segment_grain(seg), w).collect()
    assert {r.service_date.day: r.weather_class for r in out} == {6: "snow", 7: "wet", 8: "dry", 9: "no_data"}
    assert {r.trips for r in out} == {3}


def test_marts_from_the_grain_equal_marts_from_trips(spark):
    rows = [hv_row(base_passenger_fare=f, tips=t, driver_pay=p, cbd_congestion_fee=c,
                   pickup_datetime=T0 + dt.timedelta(hours=h), dropoff_datetime=T0 + dt.timedelta(hours=h, minutes=9))
            for h, f, t, p, c in ((0, 10.0, None, 7.0, 1.5), (1, None, 2.0, None, 0.0), (5, 4.0, 1.0, 3.0, 1.5),
                                  (30, 0.0, 0.0, 0.0, 0.0))]
    seg = conform_hvfhv(hv(spark, rows)).withColumn("crz_segment", F.lit("outside"))
    direct = seg.groupBy("period").agg(
        F.count("*").alias("trips"), F.avg("passenger_fare").alias("avg_fare"), F.avg("tips").alias("avg_tips"),
        F.sum("driver_pay").alias("pay"), F.avg(F.when(F.col("cbd_congestion_fee") > 0, F.col("cbd_congestion_fee")))
        .alias("avg_fee"))
    fees = marts.fee_summary(marts.segment_grain(seg)).collect()[0]
    d = direct.collect()[0]
    assert (fees.trips, fees.avg_passenger_fare, fees.total_driver_pay, fees.avg_fee_when_charged) == (
        d.trips, d.avg_fare, d.pay, d.avg_fee)
    daily = marts.daily_segment(marts.segment_grain(seg)).orderBy("service_date").collect()
    assert [r.trips for r in daily] == [3, 1] and daily[1].avg_passenger_fare == 0.0


def test_segment_gap_example(spark):
    rows = []
    for d in range(1, 31):
        rows.append((dt.date(2024, 11, d), "hvfhv", "touches_zone", 100))
        rows.append((dt.date(2024, 11, d), "hvfhv", "outside", 100))
    for d in range(6, 31):
        rows.append((dt.date(2025, 1, d), "hvfhv", "touches_zone", 90))
        rows.append((dt.date(2025, 1, d), "hvfhv", "outside", 98))
    daily = spark.createDataFrame(rows, "service_date date, service string, crz_segment string, trips bigint")
    r = answers.segment_gap(daily).collect()[0]
    assert (r.touches_zone_pct, r.outside_pct, r.gap_pct_points) == (-10.0, -2.0, -8.0)


def test_driver_share_is_null_on_zero_fare(spark):
    fees = spark.createDataFrame(
        [("2025-01", "toll", "hvfhv", "HV0003", "Uber", "outside", 2, 0, 0.0, 0.0, 5.0)],
        "period string, fee_era string, service string, platform_code string, platform string, "
        "crz_segment string, trips bigint, trips_with_fee bigint, total_cbd_fee double, "
        "total_passenger_fare double, total_driver_pay double",
    )
    assert answers.driver_share(fees).collect()[0].driver_share is None
