"""Further questions on the toll's effect, answered from segment-tagged trips and the marts.

Each reduces trips to a table bounded by the calendar, routes or hours in its first aggregation,
which combines rows inside each task, and works on that table from there on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig
from cordon.functions.numeric import pct_change, ratio

GROUP = ("service", "platform_code", "platform", "crz_segment")
TOUCHES, OUTSIDE = "touches_zone", "outside"


def _residuals(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    return values - others @ np.linalg.lstsq(others, values, rcond=None)[0]


def effect_of(after: np.ndarray, y: np.ndarray, others: np.ndarray) -> tuple[float | None, float | None]:
    """Least-squares coefficient of ``after`` beside the columns ``others``, and its standard error.

    Both are None where the other columns explain ``after`` fully, so no coefficient is the one; the
    error alone is None where as many values are fitted as there are.
    """
    if not len(y):
        return None, None
    own = _residuals(after, others)
    if own @ own < 1e-9:
        return None, None
    rest = _residuals(y, others)
    b = own @ rest / (own @ own)
    free = len(y) - np.linalg.matrix_rank(others) - 1
    left = rest - b * own
    return b, np.sqrt(left @ left / free / (own @ own)) if free > 0 else None


def adjusted_effect(daily: DataFrame, weather: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The toll's effect on trips touching the zone against those outside, with a 95 % interval, per service.

    The daily log ratio of both segments is regressed on the toll, the weekday and the weather class
    (see :func:`effect_of`). ``daily`` is the daily segment mart, ``weather`` the weather demand mart.
    A service has one row a day, so each fits one task at any trip volume.
    """
    used = [F.col("service_date").between(F.lit(w.start), F.lit(w.end)) for w in (cfg.before, cfg.after)]
    totals = daily.groupBy("service", "service_date").agg(*[
        F.sum(F.when(F.col("crz_segment") == s, F.col("trips"))).alias(s) for s in (TOUCHES, OUTSIDE)])
    days = totals.join(weather.select("service", "service_date", "weather_class"), ["service", "service_date"], "left").select(
        "service", F.dayofweek("service_date").alias("weekday"), "weather_class",
        (F.col("service_date") >= F.lit(cfg.after.start)).cast("double").alias("after"),
        F.when(used[0] | used[1], F.ln(F.col(TOUCHES) / F.col(OUTSIDE))).alias("y"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        service = rows.service.iloc[0]
        rows = rows[rows.y.notna()]
        kinds = pd.get_dummies(rows[["weekday", "weather_class"]].astype(str)).to_numpy(float)
        b, error = effect_of(rows.after.to_numpy(), rows.y.to_numpy(), np.column_stack([np.ones(len(rows)), kinds]))
        percent = [None if b is None or (times and error is None) else 100 * np.expm1(b + times * (error or 0))
                   for times in (0, -1.96, 1.96)]
        return pd.DataFrame([[service, len(rows), *percent]], columns=["service", "days", "effect_pct", "low_pct", "high_pct"])

    return days.groupBy("service").applyInPandas(
        fit, "service string, days bigint, effect_pct double, low_pct double, high_pct double")


def like_for_like(seg: DataFrame) -> DataFrame:
    """Change of mean fares and driver pay on the same routes, weighted by each route's trips before the toll.

    A route is a pair of known zones in one direction, and counts for a measure when it has values
    of it in both eras. ``matched_share`` tells how much of the earlier traffic such routes cover.
    """
    eras = {"old": F.col("fee_era") == "pre_toll", "new": F.col("fee_era") == "toll"}
    measures = {"fare": "passenger_fare", "pay": "driver_pay"}
    routes = seg.groupBy(*GROUP, "pu_zone_id", "do_zone_id").agg(*[
        f(F.when(when, F.col(column))).alias(f"{measure}_{era}_{name}")
        for measure, column in measures.items() for era, when in eras.items() for name, f in (("n", F.count), ("sum", F.sum))])
    known = F.coalesce(F.col("pu_zone_id").between(1, 263) & F.col("do_zone_id").between(1, 263), F.lit(False))

    def matched(measure: str) -> Column:
        return known & (F.col(f"{measure}_old_n") > 0) & (F.col(f"{measure}_new_n") > 0)

    def change(measure: str) -> Column:
        new = F.col(f"{measure}_old_n") * F.col(f"{measure}_new_sum") / F.nullif(f"{measure}_new_n", F.lit(0))
        return pct_change(F.sum(F.when(matched(measure), new)), F.sum(F.when(matched(measure), F.col(f"{measure}_old_sum"))))

    return routes.groupBy(*GROUP).agg(
        F.count_if(matched("fare")).alias("matched_routes"),
        ratio(F.coalesce(F.sum(F.when(matched("fare"), F.col("fare_old_n"))), F.lit(0)), F.sum("fare_old_n")).alias("matched_share"),
        change("fare").alias("fare_change_pct"),
        change("pay").alias("pay_change_pct"),
    )


def traffic_speed(seg: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Average trip speed by hour before and after the toll, for trips within, across and outside the zone."""
    charged = toll_zones.where("in_crz").select("zone_id")
    ends = [F.coalesce(F.col(c).isin(charged), F.lit(False)).cast("int") for c in ("pu_zone_id", "do_zone_id")]
    trips = seg.withColumn("_ends", ends[0] + ends[1])
    relation = F.when(F.col("_ends") == 2, "within").when(F.col("_ends") == 1, "across").otherwise("outside")
    eras = {"before": F.col("fee_era") == "pre_toll", "after": F.col("fee_era") == "toll"}
    sums = trips.groupBy("service", relation.alias("relation"), "pickup_hour").agg(
        *[F.count_if(when).alias(f"trips_{era}") for era, when in eras.items()],
        *[ratio(F.sum(F.when(when, F.col("trip_miles"))), F.sum(F.when(when, F.col("trip_time_s"))) / 3600).alias(f"mph_{era}")
          for era, when in eras.items()])
    return sums.withColumn("change_pct", pct_change(F.col("mph_after"), F.col("mph_before")))


def trips_under_way(seg: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The greatest number of trips under way at once per date, service and segment, and when it was first reached.

    A trip counts on every date it touches. Starts and ends are netted per instant before they are
    added up in order, so a date has at most as many rows as it has seconds.
    """
    keys = ["service_date", "service", "crz_segment"]
    last_day = F.to_date(F.col("dropoff_ts") - F.expr("interval 1 microsecond"))
    parts = seg.select(
        "service", "crz_segment", "pickup_ts", "dropoff_ts",
        F.explode(F.sequence(F.to_date("pickup_ts"), F.least(last_day, F.lit(cfg.study.end)))).alias("service_date"))
    midnight = F.col("service_date").cast("timestamp_ntz")
    parts = parts.select(*keys, F.greatest("pickup_ts", midnight).alias("from"),
                         F.least("dropoff_ts", midnight + F.expr("interval 1 day")).alias("to"))
    spent = F.timestamp_diff("MICROSECOND", "from", "to")
    events = parts.select(*keys, F.explode(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change"), spent.alias("spent")),
        F.struct(F.col("to").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("spent")))).alias("e"))
    net = events.groupBy(*keys, "e.at").agg(F.sum("e.change").alias("change"), F.sum("e.spent").alias("spent"))
    running = net.withColumn("under_way", F.sum("change").over(Window.partitionBy(*keys).orderBy("at")))
    return running.groupBy(*keys).agg(
        F.max("under_way").alias("peak_trips"),
        F.max_by("at", F.struct("under_way", -F.timestamp_diff("MICROSECOND", F.lit(cfg.study.start).cast("timestamp_ntz"), "at"))).alias("peak_at"),
        (F.sum("spent") / 3.6e9).alias("trip_hours"))
