"""What became of every delivered trip row, and what deliveries lack or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cordon.config import DEFAULT, TRIP_KEY, StudyConfig
from cordon.operators.dedup import SURVIVOR_ORDER
from cordon.operators.joins import small_side
from cordon.operators.quality import STATUS


def _in_study(cfg: StudyConfig) -> Column:
    return F.col("pickup_date").between(F.lit(cfg.study.start), F.lit(cfg.study.end))


def row_accounting(validated: DataFrame, silver: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per service and file: delivered rows, and how many were quarantined, duplicates, off the study window or analysed.

    ``validated`` has every delivered row with its status, ``silver`` the copy kept of each trip. Both
    are reduced to a row per file before they meet.
    """
    keys = ["service", "_source_file"]
    delivered = validated.groupBy(*keys).agg(
        F.count("*").alias("raw_rows"), F.count_if(F.col(STATUS) == "quarantine").alias("quarantined_rows"))
    kept = silver.groupBy(*keys).agg(F.count("*").alias("kept"), F.count_if(_in_study(cfg)).alias("analysed"))
    kept_rows, analysed = (F.coalesce(c, F.lit(0)) for c in ("kept", "analysed"))
    return delivered.join(kept, keys, "left").select(
        *keys, "raw_rows", "quarantined_rows",
        (F.col("raw_rows") - F.col("quarantined_rows") - kept_rows).alias("duplicate_rows"),
        (kept_rows - analysed).alias("outside_window_rows"), analysed.alias("analysed_rows"))


def redelivered_changes(clean: DataFrame) -> DataFrame:
    """Copies of trips that were delivered more than once, by the files of the kept row and the copy.

    Few trips are delivered more than once. They are found by a hash of their key, so that no other
    trip is shuffled whole. Copies that are equal in file and money are counted together before a
    trip's copies meet, so a trip repeated very often takes few rows.
    """
    money = ["tips", "driver_pay", "cbd_congestion_fee"]
    marked = clean.withColumn("_mark", F.xxhash64(*TRIP_KEY))
    repeated = marked.groupBy("_mark").agg(F.count("*").alias("n")).where("n > 1").select("_mark")
    variants = marked.join(small_side(repeated), "_mark", "left_semi").groupBy(*TRIP_KEY, "_source_file", *money).agg(F.count("*").alias("n"))
    order = [part for c in SURVIVOR_ORDER if c in variants.columns for part in (F.col(c).isNull(), F.col(c))]
    trip = Window.partitionBy(*TRIP_KEY)
    both = variants.withColumns({
        "kept": F.min(F.struct(*[part.alias(f"p{i}") for i, part in enumerate(order)], "_source_file", *money)).over(trip),
        "delivered": F.sum("n").over(trip),
    }).where("delivered > 1")
    kept = F.col("kept")
    same = F.lit(True)
    for c in money:
        same &= F.col(c).eqNullSafe(kept[c])
    is_kept = same & (F.col("_source_file") == kept["_source_file"])
    copies = both.withColumn("copies", F.col("n") - is_kept.cast("int")).where("copies > 0")

    def change(c: str) -> Column:
        difference = F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(kept[c], F.lit(0.0))
        return F.round(F.sum(F.col("copies") * difference), 2) + F.lit(0.0)

    return copies.groupBy("service", kept["_source_file"].alias("kept_file"), F.col("_source_file").alias("copy_file")).agg(
        F.sum("copies").alias("copies"),
        F.sum(F.when(~same, F.col("copies")).otherwise(0)).alias("changed_copies"),
        change("tips").alias("tips_change"), change("driver_pay").alias("driver_pay_change"),
        change("cbd_congestion_fee").alias("fee_change"))


def feed_outages(silver: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stretches of hours with less than half of a platform's usual trips.

    Usual is the median of the same hour of the week, hours without trips included. Trips are counted
    per hour first; the rest works on hours.
    """
    group = ["service", "platform_code"]
    counts = silver.where(_in_study(cfg)).groupBy(*group, F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("n"))
    first, last = (F.lit(day).cast("timestamp_ntz") for day in (cfg.study.start, cfg.study.end))
    hours = F.explode(F.sequence(first, last + F.expr("interval 23 hours"), F.expr("interval 1 hour")))
    empty = counts.select(*group).distinct().select(*group, hours.alias("hour"), F.lit(0).cast("bigint").alias("n"))
    every = empty.unionByName(counts).groupBy(*group, "hour").agg(F.sum("n").alias("n"))
    alike = Window.partitionBy(*group, F.dayofweek("hour"), F.hour("hour"))
    quiet = every.withColumn("usual", F.median("n").over(alike)).where("n < usual / 2")
    number = F.row_number().over(Window.partitionBy(*group).orderBy("hour"))
    stretch = F.timestamp_diff("HOUR", first, "hour") - number  # the same for adjoining hours
    return quiet.withColumn("stretch", stretch).groupBy(*group, "stretch").agg(
        F.min("hour").alias("start_ts"), F.count("*").alias("hours"), F.sum("n").alias("trips"),
        F.sum("usual").alias("usual_trips")).drop("stretch")
