"""Answers and dashboard tiles against plain loops over the trips."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import pytest

from cordon.config import DEFAULT
from cordon.plans import analysis


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def trips(spark, root):
    return analysis.trip_segments(spark, root).drop("_row_key", "period").collect()


def rounded(value, digits):
    return None if value is None else float(Decimal(repr(float(value))).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def change(after, before):
    return None if after is None or not before else 100 * (after / before - 1)


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def rows_of(df):
    got = Counter(map(tuple, df.collect()))
    assert got
    return got


def daily_means(trips, *windows):
    """Mean trips of the days with trips, and their number, per service, segment and window."""
    out = {}
    for key, rows in grouped(trips, "service", "crz_segment").items():
        days = Counter(r.pickup_date for r in rows)
        within = [[n for day, n in days.items() if w.start <= day <= w.end] for w in windows]
        if any(within):
            out[key] = [(fmean(n) if n else None, len(n)) for n in within]
    return out


def test_daily_trips_before_and_after(spark, root, trips):
    want = [(*key, rounded(b, 0), rounded(a, 0), rounded(change(a, b), 1), days_b, days_a)
            for key, ((b, days_b), (a, days_a)) in daily_means(trips, DEFAULT.before, DEFAULT.after).items()]
    assert rows_of(analysis.before_after(spark, root)) == Counter(want)
    assert rows_of(analysis.before_after_tile(spark, root)) == Counter(w[:5] for w in want)


def test_segment_gap_without_the_holidays(spark, root, trips):
    means = daily_means(trips, DEFAULT.before_no_holidays, DEFAULT.after_no_holidays)
    want = []
    for service in {t.service for t in trips}:
        inside, outside = (change(a[0], b[0]) for b, a in (means.get((service, s), [(None, 0)] * 2) for s in ("touches_zone", "outside")))
        gap = None if inside is None or outside is None else inside - outside
        want.append((service, *(rounded(v, 1) for v in (inside, outside, gap))))
    assert rows_of(analysis.segment_gap_sensitivity(spark, root)) == Counter(want)


def test_daily_series(spark, root, trips):
    labels = {"toll": " - from 5 Jan (toll)", "pre_toll": " - before 5 Jan"}
    want = Counter((t.pickup_date, t.crz_segment + labels[t.fee_era]) for t in trips if t.service == "hvfhv")
    assert rows_of(analysis.daily_series(spark, root)) == Counter((*key, n) for key, n in want.items())


def test_zones_are_listed_by_name(spark, sf001):
    zones = [z for z in analysis.infer_toll_zones(spark, sf001).collect() if z.in_crz]
    want = [(z.zone_id, z.zone, z.borough, z.pickups_2025, rounded(z.fee_share, 3)) for z in sorted(zones, key=lambda z: (z.zone, z.zone_id))]
    assert want and [tuple(r) for r in analysis.toll_zone_list(spark, sf001).collect()] == want


def test_who_pays_the_toll(spark, root, trips):
    want = []
    for (platform,), rows in grouped([t for t in trips if (t.service, t.fee_era) == ("hvfhv", "toll")], "platform").items():
        fees = [t.cbd_congestion_fee for t in rows if (t.cbd_congestion_fee or 0) > 0]
        want.append((platform, len(rows), rounded(100 * len(fees) / len(rows), 1), rounded(fmean(fees), 2) if fees else None))
    assert rows_of(analysis.fee_incidence(spark, root)) == Counter(want)
    assert rows_of(analysis.fee_tile(spark, root)) == Counter((w[0], *w[2:]) for w in want)


def test_drivers_share_of_fares(spark, root, trips):
    want, tile = [], []
    rides = [t for t in trips if t.service == "hvfhv"]

    def totals(rows):
        return [sum(t[c] for t in rows if t[c] is not None) if any(t[c] is not None for t in rows) else None for c in ("passenger_fare", "driver_pay")]

    for key, rows in grouped(rides, "platform", "crz_segment", "fee_era").items():
        fare, pay = totals(rows)
        share = None if pay is None or not fare else rounded(pay / fare, 3)
        want.append((*key, len(rows), *(None if v is None else rounded(v / len(rows), 2) for v in (fare, pay)), share))
        if key[0] is not None:
            tile.append((f"{key[0]} - {key[1]}", "after" if key[2] == "toll" else "before", share))
    assert rows_of(analysis.driver_share(spark, root)) == Counter(want)
    named = Counter({row: n for row, n in rows_of(analysis.driver_share_tile(spark, root)).items() if row[0] is not None})
    assert named == Counter(tile)


def test_waits(spark, root, trips):
    def percentile(rows, tenths):
        valid = sorted(t.wait_min for t in rows if t.wait_min is not None and t.wait_min >= 0)
        return rounded(valid[-(-tenths * len(valid) // 10) - 1], 2) if valid else None

    def negative(rows):
        return sum(t.wait_min is not None and t.wait_min < 0 for t in rows)

    rides = [t for t in trips if t.service == "hvfhv"]
    want = [(platform, segment, era, len(rows), negative(rows), percentile(rows, 5), percentile(rows, 9))
            for (_, platform, segment, era), rows in grouped(rides, "platform_code", "platform", "crz_segment", "fee_era").items()]
    assert rows_of(analysis.wait_by_segment(spark, root)) == Counter(want)
    assert rows_of(analysis.negative_wait_share(spark, root)) == Counter(
        [(negative(rides), len(rides), rounded(100 * negative(rides) / len(rides), 3))])
    touching = [t for t in rides if t.crz_segment == "touches_zone"]
    hours = [(hour, platform, era, percentile(rows, 9)) for (_, hour, platform, era), rows in
             grouped(touching, "platform_code", "pickup_hour", "platform", "fee_era").items()]
    assert Counter(map(tuple, analysis.wait_by_hour(spark, root).collect())) == Counter(hours)
    series = [(hour, platform and platform + (" - after" if era == "toll" else " - before"), wait) for hour, platform, era, wait in hours]
    assert Counter(map(tuple, analysis.wait_series(spark, root).collect())) == Counter(series)


def test_demand_by_weather(spark, root, trips):
    station = {r.obs_date: r for r in analysis.silver_weather_daily(spark, root).collect() if r.station_id == DEFAULT.weather_station}

    def kind(day: dt.date):
        seen = station.get(day)
        if seen and (seen.snow or 0) > 0:
            return "snow"
        if seen is None or seen.prcp is None:
            return "no_data"
        return "wet" if seen.prcp >= DEFAULT.wet_prcp_mm else "dry"

    days = defaultdict(list)
    for (day, service), n in Counter((t.pickup_date, t.service) for t in trips).items():
        days[f"{day:%Y-%m}", service, kind(day)].append(n)
    assert rows_of(analysis.demand_by_weather(spark, root)) == Counter((*key, len(n), rounded(fmean(n), 0)) for key, n in days.items())
    assert rows_of(analysis.weather_tile(spark, root)) == Counter(
        (f"{month} {service}", weather, len(n), rounded(fmean(n), 0)) for (month, service, weather), n in days.items() if weather != "no_data")
    assert rows_of(analysis.weather_effect(spark, root)) == Counter(
        (*key, len(n), rounded(change(fmean(n), fmean(days[*key[:2], "dry"])), 1))
        for key, n in list(days.items()) if key[2] != "dry" and (*key[:2], "dry") in days)
