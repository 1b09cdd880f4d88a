"""Laws over the real tables: exact splits, key counts, grain consistency, order independence
and policies that never add rows."""

from pyspark.sql import functions as F

from cordon.config import TRIP_KEY
from cordon.operators import policies, quality
from cordon.operators.dedup import deduplicate, union_services
from cordon.plans import lakehouse
from cordon.sources import tables


def test_clean_plus_quarantine_is_the_conformed_input(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    feeds = lakehouse.conformed_feeds(spark, sf001)
    for service, conformed in feeds.items():
        clean = lake.clean(service)
        quar = lake.quarantine(service).drop("quarantine_reasons")
        both = clean.unionByName(quar)
        assert both.exceptAll(conformed).count() == 0 and conformed.exceptAll(both).count() == 0


def test_silver_has_one_row_per_key_and_ignores_input_order(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    silver = lake.silver()
    clean = union_services(lake.clean("hvfhv"), lake.clean("yellow"))
    keys = clean.select(*TRIP_KEY).distinct().count()
    assert silver.count() == keys
    shuffled = deduplicate(union_services(lake.clean("yellow"), lake.clean("hvfhv")).repartition(11, "_row_key"))
    assert shuffled.exceptAll(silver).count() == 0 and silver.exceptAll(shuffled).count() == 0


def test_hourly_counts_sum_to_all_hours(spark, sf001):
    era = lakehouse.lakehouse_for(spark, sf001).table("gold_wait_era")
    keys = ["fee_era", "platform_code", "platform", "crz_segment"]
    measures = ["trips", "trips_with_valid_wait", "negative_waits_excluded"]
    by_hour = era.filter(F.col("hour_scope") == "by_hour").groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    all_hours = era.filter(F.col("hour_scope") == "all_hours").select(*keys, *measures)
    a = by_hour.select(*keys, *[F.col(m).cast("bigint").alias(m) for m in measures])
    assert a.exceptAll(all_hours).count() == 0 and all_hours.exceptAll(a).count() == 0


def test_marts_add_up_to_segment_trips(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    n = lake.segments().count()
    for mart in ("gold_daily_segment", "gold_fee_summary", "gold_weather_demand", "gold_segment_grain"):
        assert lake.table(mart).agg(F.sum("trips")).first()[0] == n


def test_policies_never_add_rows(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    mart = lake.table("gold_platform_daily")
    ent = tables.read_table(spark, sf001, tables.ENTITLEMENTS)
    users = [r.user_email for r in ent.select("user_email").distinct().collect()] + ["nobody@example.com"]
    total = mart.count()
    for user in users:
        seen = policies.governed_platform_daily(mart, ent, user)
        assert seen.count() <= total
        assert seen.select("service_date", "platform_code", "platform", "crz_segment", "fee_era").exceptAll(
            mart.select("service_date", "platform_code", "platform", "crz_segment", "fee_era")).count() == 0


def test_rule_metrics_add_up_per_service(spark, sf001):
    feeds = lakehouse.conformed_feeds(spark, sf001)
    m = quality.expectation_metrics(union_services(*feeds.values()))
    sizes = {s: f.count() for s, f in feeds.items()}
    for r in m.collect():
        assert r.passed + r.failed == sizes[r.service]


def test_both_layouts_answer_the_selective_scan_alike(spark, sf001):
    from cordon.plans import exploration

    clustered = exploration.selective_zone_week_scan(spark, sf001, layout="clustered").collect()
    partitioned = exploration.selective_zone_week_scan(spark, sf001, layout="partitioned").collect()
    # Means of doubles depend on summation order; they agree to the last few bits.
    assert clustered[0].trips == partitioned[0].trips > 0
    assert abs(clustered[0].avg_miles - partitioned[0].avg_miles) <= 1e-12 * abs(clustered[0].avg_miles)
