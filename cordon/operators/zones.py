"""The zone dimension, zone inference and zone joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig
from cordon.functions.numeric import round_half_up
from cordon.operators.joins import small_side


def zone_dimension(zones_raw: DataFrame) -> DataFrame:
    """Zone lookup rows as ``zone_id, borough, zone, service_zone``; text unchanged."""
    return zones_raw.select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def infer_toll_zones(silver: DataFrame, zones: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Which pickup zones lie in the charged zone, learned from fee incidence.

    Trips are first reduced to one row per pickup zone (partial aggregation absorbs hot zones),
    and only that small result meets the zone dimension. Summing per zone name afterwards keeps
    the meaning of an inner join: a zone id listed twice counts its trips twice.
    """
    per_zone = (
        silver.filter(F.col("pickup_date").between(F.lit(cfg.zone_learning.start), F.lit(cfg.zone_learning.end)))
        .filter(F.col("pu_zone_id").isNotNull())
        .groupBy("pu_zone_id")
        .agg(F.count("*").alias("n"), F.count_if(F.col("cbd_congestion_fee") > 0).alias("charged"))
    )
    joined = per_zone.join(small_side(zones.select("zone_id", "zone", "borough"), cfg.broadcast_max_rows),
                           per_zone.pu_zone_id == F.col("zone_id"), "inner")
    grouped = joined.groupBy("zone_id", "zone", "borough").agg(
        F.sum("n").cast("bigint").alias("pickups_2025"), F.sum("charged").alias("charged")
    )
    share = round_half_up(F.col("charged") / F.col("pickups_2025"), 5)
    return grouped.select(
        "zone_id",
        "zone",
        "borough",
        "pickups_2025",
        share.alias("fee_share"),
        ((F.col("pickups_2025") >= cfg.zone_min_pickups) & (share >= cfg.zone_min_fee_share)).alias("in_crz"),
    )


def join_zones(trips: DataFrame, zones: DataFrame, strategy: str = "broadcast",
               max_rows: int = DEFAULT.broadcast_max_rows) -> DataFrame:
    """Trips inner-joined to the zone dimension on pickup zone.

    ``strategy`` is ``broadcast`` (the zone side is broadcast after a size check) or ``merge``
    (forced sort-merge join). Both give the same rows.
    """
    dim = zones.select("zone_id", "borough", "zone", "service_zone")
    if strategy == "broadcast":
        dim = small_side(dim, max_rows)
    elif strategy == "merge":
        dim = dim.hint("merge")
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    joined = trips.join(dim, trips.pu_zone_id == dim.zone_id, "inner")
    return joined.select(*[trips[c] for c in trips.columns], dim.borough, dim.zone, dim.service_zone)


def tag_segments(silver: DataFrame, toll_zones: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Silver trips of the study window, tagged ``touches_zone`` or ``outside``.

    A trip touches the zone when its pickup or dropoff zone is an inferred toll zone. Membership
    is tested against the list, which the optimizer turns into existence joins: no trip is
    repeated, and a NULL zone is no member.
    """
    charged = toll_zones.where("in_crz").select("zone_id")
    touches = F.col("pu_zone_id").isin(charged) | F.col("do_zone_id").isin(charged)
    return silver.where(F.col("pickup_date").between(F.lit(cfg.study.start), F.lit(cfg.study.end))).select(
        *silver.columns, F.when(touches, "touches_zone").otherwise("outside").alias("crz_segment"))
