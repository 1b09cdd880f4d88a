"""Effects and deliveries against plain loops over the same trips."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from cordon.config import DEFAULT, TRIP_KEY
from cordon.operators import effects
from cordon.plans import analysis, lakehouse
from tests.compare import same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def trips(spark, root):
    return analysis.trip_segments(spark, root).drop("_row_key", "period").collect()



def test_like_for_like_fares(spark, root, trips):
    want = {}
    groups = defaultdict(list)
    for t in trips:
        groups[t.service, t.platform_code, t.platform, t.crz_segment].append(t)
    for group, rows in groups.items():
        out = []
        for column in ("passenger_fare", "driver_pay"):
            routes = defaultdict(lambda: {"pre_toll": [], "toll": []})
            for t in rows:
                if t[column] is not None:
                    routes[t.pu_zone_id, t.do_zone_id][t.fee_era].append(t[column])
            known = [r for (a, b), r in routes.items() if a and b and a <= 263 and b <= 263 and r["pre_toll"] and r["toll"]]
            old = sum(sum(r["pre_toll"]) for r in known)
            new = sum(len(r["pre_toll"]) * sum(r["toll"]) / len(r["toll"]) for r in known)
            if column == "passenger_fare":
                every = sum(len(r["pre_toll"]) for r in routes.values())
                out += [len(known), sum(len(r["pre_toll"]) for r in known) / every if every else None]
            out.append(100 * (new / old - 1) if known and old else None)
        want[group] = out
    same(analysis.like_for_like_fares(spark, root), effects.GROUP, want)


def test_traffic_speed(spark, root, trips):
    charged = {r.zone_id for r in analysis.infer_toll_zones(spark, root).where("in_crz").collect()}
    sums = defaultdict(lambda: {"pre_toll": [0, 0.0, 0], "toll": [0, 0.0, 0]})
    for t in trips:
        relation = ("outside", "across", "within")[(t.pu_zone_id in charged) + (t.do_zone_id in charged)]
        for i, value in enumerate((1, t.trip_miles, t.trip_time_s)):
            sums[t.service, relation, t.pickup_hour][t.fee_era][i] += value
    want = {}
    for key, eras in sums.items():
        before, after = (eras[e][1] / (eras[e][2] / 3600) if eras[e][0] else None for e in ("pre_toll", "toll"))
        change = None if before is None or after is None or before == 0 else 100 * (after / before - 1)
        want[key] = [eras["pre_toll"][0], eras["toll"][0], before, after, change]
    same(analysis.traffic_speed(spark, root), ("service", "relation", "pickup_hour"), want)


def test_trips_under_way(spark, root, trips):
    events = defaultdict(Counter)
    hours = Counter()
    for t in trips:
        day = t.pickup_ts.date()
        while (start := dt.datetime.combine(day, dt.time())) < t.dropoff_ts and day <= DEFAULT.study.end:
            key = day, t.service, t.crz_segment
            first, last = max(t.pickup_ts, start), min(t.dropoff_ts, start + dt.timedelta(days=1))
            events[key][first] += 1
            events[key][last] -= 1
            hours[key] += (last - first).total_seconds() / 3600
            day += dt.timedelta(days=1)
    want = {}
    for key, changes in events.items():
        now, best = 0, (0, None)
        for at in sorted(changes):
            now += changes[at]
            best = max(best, (now, at), key=lambda b: b[0])
        want[key] = [*best, hours[key]]
    same(analysis.trips_under_way(spark, root), ("service_date", "service", "crz_segment"), want)


def test_rolling_waits(spark, root, trips):
    spans = defaultdict(list)
    for t in trips:
        for day in (t.pickup_date + dt.timedelta(days=i) for i in range(7)):
            if t.service == "hvfhv" and dt.date(2024, 11, 7) <= day <= DEFAULT.study.end:
                spans[day, t.platform_code, t.platform, t.crz_segment].append(t.wait_min)
    want = {}
    for key, waits in spans.items():
        valid = sorted(w for w in waits if w is not None and w >= 0)
        want[key] = [len(waits), len(valid), *[valid[-(-p * len(valid) // 10) - 1] if valid else None for p in (5, 9)]]
    same(analysis.rolling_waits(spark, root), ("service_date", "platform_code", "platform", "crz_segment"), want)


def test_every_delivered_row_is_accounted_for(spark, root, trips):
    lake = lakehouse.lakehouse_for(spark, root)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for t in [*analysis.conform_hvfhv(spark, root).collect(), *analysis.conform_yellow(spark, root).collect()]:
        want[t.service, t._source_file][0] += 1
    for t in analysis.quarantine_trips(spark, root).collect():
        want[t.service, t._source_file][1] += 1
    for t in lake.silver().collect():
        want[t.service, t._source_file][4 if DEFAULT.study.start <= t.pickup_date <= DEFAULT.study.end else 3] += 1
    for counts in want.values():
        counts[2] = counts[0] - sum(counts[1:])
    same(analysis.trip_row_accounting(spark, root), ("service", "_source_file"), want)
    assert sum(c[4] for c in want.values()) == len(trips)


def test_copies_are_compared_with_the_kept_row(spark, root):
    lake = lakehouse.lakehouse_for(spark, root)
    money = ("tips", "driver_pay", "cbd_congestion_fee")
    kept = {tuple(t[k] for k in TRIP_KEY): t for t in lake.silver().collect()}
    rows = defaultdict(list)
    for service in ("hvfhv", "yellow"):
        for t in lake.clean(service).collect():
            rows[tuple(t[k] for k in TRIP_KEY)].append(t)
    want = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for key, copies in rows.items():
        one, seen = kept[key], False
        for t in copies:
            equal = all(t[c] == one[c] for c in money)
            if equal and t._source_file == one._source_file and not seen:
                seen = True
                continue
            out = want[t.service, one._source_file, t._source_file]
            out[0] += 1
            out[1] += not equal
            for i, c in enumerate(money, 2):
                out[i] += (t[c] or 0) - (one[c] or 0)
    same(analysis.redelivered_trip_changes(spark, root), ("service", "kept_file", "copy_file"),
         {k: [*v[:2], *[round(x, 2) for x in v[2:]]] for k, v in want.items()})


def test_outages_are_stretches_of_quiet_hours(spark, root, trips):
    hours = [dt.datetime(2024, 11, 1) + dt.timedelta(hours=h) for h in range(120 * 24)]
    counts = defaultdict(Counter)
    for t in trips:
        counts[t.service, t.platform_code][t.pickup_ts.replace(minute=0, second=0, microsecond=0)] += 1
    want = {}
    for group, n in counts.items():
        usual = {slot: median(n[h] for h in hours[slot::168]) for slot in range(168)}
        start = None
        for i, hour in enumerate(hours):
            if n[hour] < usual[i % 168] / 2:
                start = start or hour
                out = want.setdefault((*group, start), [0, 0, 0.0])
                for j, value in enumerate((1, n[hour], usual[i % 168])):
                    out[j] += value
            else:
                start = None
    same(analysis.feed_outages(spark, root), ("service", "platform_code", "start_ts"), want)


def solved(days):
    """Effect and bounds from the normal equations, for (date, ratio, weather) of days."""
    if not days:
        return [None] * 3
    kinds = sorted({d.weekday() for d, _, _ in days}), sorted({w for _, _, w in days})
    others = np.array([[1, *[d.weekday() == k for k in kinds[0]], *[w == k for k in kinds[1]]] for d, _, w in days], float)
    x = np.column_stack([[d >= DEFAULT.after.start for d, _, _ in days], others])
    rank = np.linalg.matrix_rank(x)
    if rank == np.linalg.matrix_rank(others):
        return [None] * 3
    y = np.log([r for _, r, _ in days])
    inverse = np.linalg.pinv(x.T @ x)
    b = inverse @ x.T @ y
    if rank == len(days):
        return [100 * (math.exp(b[0]) - 1), None, None]
    error = math.sqrt(np.sum((y - x @ b) ** 2) / (len(y) - rank) * inverse[0, 0])
    return [100 * (math.exp(b[0] + k * error) - 1) for k in (0, -1.96, 1.96)]


def test_adjusted_effect_equals_the_normal_equations(spark, root, trips):
    weather = {(r.service_date, r.service): r.weather_class for r in analysis.weather_demand(spark, root).collect()}
    counts = Counter((t.pickup_date, t.service, t.crz_segment) for t in trips)
    want = {}
    for service in ("hvfhv", "yellow"):
        days = [(d, counts[d, service, "touches_zone"] / counts[d, service, "outside"], weather[d, service])
                for d in sorted({t.pickup_date for t in trips}) if not dt.date(2025, 1, 1) <= d <= dt.date(2025, 1, 4)
                and counts[d, service, "touches_zone"] and counts[d, service, "outside"]]
        want[service,] = [len(days), *solved(days)]
    same(analysis.adjusted_toll_effect(spark, root), ("service",), want)


def test_too_few_days_leave_the_effect_or_its_bounds_open(spark):
    def effect(dates, weathers=("dry",) * 9):
        daily = [(d, "hvfhv", s, n + i) for i, d in enumerate(dates) for s, n in (("touches_zone", 10), ("outside", 20))]
        rows = [(d, "hvfhv", w) for d, w in zip(dates, weathers, strict=False)]
        return tuple(effects.adjusted_effect(
            spark.createDataFrame(daily, "service_date date, service string, crz_segment string, trips long"),
            spark.createDataFrame(rows, "service_date date, service string, weather_class string")).first())[1:]

    monday, later = dt.date(2024, 11, 4), dt.date(2025, 1, 6)
    assert effect([monday]) == (1, None, None, None)
    assert effect([monday, later + dt.timedelta(days=1)]) == (2, None, None, None)  # the weekday explains it as well
    days, percent, low, high = effect([monday, later])
    assert (days, low, high) == (2, None, None) and math.isclose(percent, 100 * (11 / 21 / (10 / 20) - 1))
    assert effect([dt.date(2025, 1, 2)]) == (0, None, None, None)
