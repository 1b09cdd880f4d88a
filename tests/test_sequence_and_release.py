"""Numbering over a skewed key, the release gate, freshness and entitlement policies.

All rows here are made up for the tests.
"""

import datetime as dt
import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cordon.operators import policies
from cordon.operators.sequence import sequence_within
from cordon.plans import profiling as P


def test_sequence_matches_row_number_on_a_skewed_key(spark):
    # One group holds most rows, NULL is a group of its own, and order ties are broken by id.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 < 9, F.lit("warm"))
        .otherwise(F.lit(None)).alias("g"),
        (F.col("id") % 97).alias("t"),
        F.col("id"),
    ).repartition(13)
    order = [F.col("t").asc_nulls_first(), F.col("id").asc()]
    got = sequence_within(df, ["g"], order)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_numbering_plus_earlier_days_equals_platform_numbering(spark):
    # The day follows from the order column, as a pickup date follows from the pickup time.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("a")).otherwise(F.lit(None)).alias("p"),
        (F.col("id") / 600).cast("int").alias("day"),
        F.col("id"),
    ).repartition(7)
    order = [F.col("id").asc()]
    per_p = sequence_within(df, ["p"], order).withColumnRenamed("seq", "s1")
    per_day = sequence_within(df, ["p", "day"], order).withColumnRenamed("seq", "s2")
    counts = df.groupBy("p", "day").count()
    earlier = counts.withColumn(
        "before", F.sum("count").over(Window.partitionBy("p").orderBy("day")) - F.col("count")
    ).select("p", "day", "before")
    j = (per_p.join(per_day.select("id", "s2"), "id")
         .join(earlier, (per_p.day == earlier.day) & per_p.p.eqNullSafe(earlier.p)))
    assert j.count() == 3000
    assert j.filter(F.col("s2") + F.col("before") != F.col("s1")).count() == 0


def _zones(spark, rows):
    return spark.createDataFrame(rows, "zone_id int, zone string, borough string, in_crz boolean")


def _entitlements(spark):
    # Made-up readers at example.com.
    return spark.createDataFrame(
        [("owner@example.com", "*", True), ("partner@example.com", "HV0005", False),
         ("multi@example.com", "HV0003", True), ("multi@example.com", "HV0005", False),
         ("nullflag@example.com", "HV0005", None), ("nullflag@example.com", "HV0005", None)],
        "user_email string, scope_value string, can_see_sensitive boolean",
    )


def test_policies_filter_and_mask(spark):
    mart = spark.createDataFrame(
        [("HV0003", 10.0), ("HV0005", 20.0), (None, 30.0)], "platform_code string, total_driver_pay double"
    )
    ent = _entitlements(spark)
    def seen(user):
        out = policies.govern(mart, ["platform_code"], ["total_driver_pay"], ent, user).collect()
        return sorted((r.platform_code or "", r.total_driver_pay) for r in out)
    assert seen("owner@example.com") == [("", 30.0), ("HV0003", 10.0), ("HV0005", 20.0)]
    assert seen("partner@example.com") == [("HV0005", None)]
    assert seen("multi@example.com") == [("HV0003", 10.0), ("HV0005", 20.0)]
    assert seen("nullflag@example.com") == [("HV0005", None)]
    assert seen("Owner@example.com") == []
    assert seen("nobody@example.com") == []


def test_entitlement_changes(spark):
    ent = _entitlements(spark)
    once = policies.seed_entitlement(ent, "new@example.com")
    assert once.count() == ent.count() + 1
    assert policies.seed_entitlement(once, "new@example.com").count() == once.count()
    assert policies.seed_entitlement(ent, "multi@example.com").count() == ent.count()
    upd = policies.update_entitlement(ent, "multi@example.com", "*", False)
    assert upd.count() == ent.count()
    assert {(r.scope_value, r.can_see_sensitive) for r in upd.filter("user_email = 'multi@example.com'").collect()} == {
        ("*", False)}


def test_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = P.column_quantiles(spark, root).collect()[0]
    raw = spark.read.parquet(os.path.join(root, "fhvhv_trips.parquet"))
    for col, probs, values in (("trip_time", (0.001, 0.01, 0.5, 0.99, 0.9999), got.trip_time_s_quantiles),
                               ("trip_miles", (0.001, 0.5, 0.99, 0.9999), got.trip_miles_quantiles)):
        n = raw.filter(F.col(col).isNotNull()).count()
        tol = max(1, 0.001 * n)
        for p, v in zip(probs, values):
            target = math.ceil(p * n)
            lo = raw.filter(F.col(col) < v).count() + 1
            hi = raw.filter(F.col(col) <= v).count()
            assert lo - tol <= target <= hi + tol, (col, p, v, lo, hi, target)
