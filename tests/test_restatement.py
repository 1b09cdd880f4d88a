"""Published tables after a late file, against plain builds from all files, and while a refresh fails."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cordon.config import StudyConfig
from cordon.operators import marts, quality
from cordon.operators.conform import conform_hvfhv, conform_yellow
from cordon.operators.dedup import deduplicate, union_services
from cordon.operators.zones import infer_toll_zones, tag_segments, zone_dimension
from cordon.plans.restatement import PublishedTrips, restatement, segments
from cordon.sources import tables
from tests.compare import bag, close

LATE = "fhvhv_tripdata_2025-01.parquet"
CFG = StudyConfig(zone_min_pickups=4)  # few enough for the late file to change the zone list


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    """Trips around the turn of the year, some of them also in a file that sorts before all others."""
    root = f"{data_dir}/sf0.001"

    def some(name, pickup):
        return tables.read_table(spark, root, name).where(F.to_date(pickup).between("2024-12-28", "2025-01-16"))

    rides = some(tables.FHVHV, "pickup_datetime")
    copies = rides.where("to_date(pickup_datetime) = '2024-12-29'").withColumn("source_file", F.lit(LATE))
    return {"hvfhv": rides.unionByName(copies), "yellow": some(tables.YELLOW, "tpep_pickup_datetime")}


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    zones = tables.read_table(spark, f"{data_dir}/sf0.001", tables.ZONES)
    return PublishedTrips(spark, str(tmp_path_factory.mktemp("published")), zones, CFG)


@pytest.fixture(scope="module")
def versions(feeds, published):
    before = published.refresh({s: rows.where(F.col("source_file") != LATE) for s, rows in feeds.items()})
    return before, published.refresh(feeds)


def test_tables_equal_a_build_from_all_files(versions, feeds, published):
    _, after = versions
    conformed = union_services(conform_hvfhv(feeds["hvfhv"], CFG), conform_yellow(feeds["yellow"], CFG))
    silver = deduplicate(quality.clean_trips(conformed, CFG)).cache()
    zones = infer_toll_zones(silver, published.zones, CFG).cache()
    seg = tag_segments(silver, zones, CFG)
    grain, waits = marts.segment_grain(seg), marts.wait_histograms(seg.where("service = 'hvfhv'"))
    want = {
        "silver_trips": silver, "gold_crz_zones": zones, "gold_daily_segment": marts.daily_segment(grain),
        "gold_platform_daily": marts.platform_daily(grain), "gold_fee_summary": marts.fee_summary(grain),
        "gold_wait_times": marts.wait_times(waits), "gold_wait_era": marts.wait_era(waits)}
    for name, rows in want.items():
        got = after.read(name)
        assert got.columns == rows.columns
        assert bag(got.collect()) == bag(rows.collect()), name


def test_restated_groups(versions):
    before, after = versions
    sides = []
    for version in versions:
        groups = defaultdict(list)
        for r in segments(version, CFG).collect():
            groups[r.pickup_date, r.service, r.crz_segment].append(r)
        sides.append(groups)
    got = {tuple(r)[:3]: r for r in restatement(before, after, CFG).collect()}
    assert got.keys() == sides[0].keys() | sides[1].keys()
    for key, r in got.items():
        old, new = (side.get(key, []) for side in sides)
        assert (r.trips_before, r.trips_after, r.restated) == (len(old), len(new), Counter(old) != Counter(new)), key
        for total, trips in ((r.tips_before, old), (r.tips_after, new)):
            tips = [t.tips for t in trips if t.tips is not None]
            assert close(total, math.fsum(tips) if tips else None), key
    # The late file holds no taxi trips: only the changed zone list moves those between segments.
    assert any(r.restated for key, r in got.items() if key[1] == "yellow")


def test_only_changed_days_are_replaced(versions, feeds, published):
    before, after = versions
    days = before.days_unlike(after, "silver_trips")
    late = after.read("silver_trips").where(F.col("_source_file") == LATE)
    assert days == {r.pickup_date for r in late.select("pickup_date").distinct().collect()}
    assert dt.date(2024, 12, 29) not in days  # its copies lose to those published before
    assert days <= before.days_unlike(after, "gold_segment_grain")
    assert published.refresh(feeds).number == after.number  # no file is taken twice


def test_readers_keep_the_former_tables_when_a_refresh_fails(versions, feeds, published, monkeypatch):
    _, after = versions
    trips = after.read("silver_trips").count()
    day = dt.date(2024, 12, 30)  # too early to change the zone list
    more = feeds["yellow"].where(F.to_date("tpep_pickup_datetime") == day).withColumns(
        {"source_file": F.lit("more.parquet"), "fare_amount": F.lit(1.0)})

    def fail(grain):
        assert published.tables.latest().number == after.number  # what readers see while the refresh runs
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(marts, "fee_summary", fail)
        with pytest.raises(RuntimeError, match="lost"):
            published.refresh({"yellow": more})
    latest = published.tables.latest()
    assert latest.number == after.number and latest.read("silver_trips").count() == trips
    newest = published.refresh({"yellow": more})
    assert newest.read("silver_trips").count() > trips
    assert after.read("silver_trips").count() == trips  # also readable once a newer version is out
    days = {restated: set() for restated in (True, False)}
    for r in restatement(after, newest, CFG).collect():
        days[r.restated].add(r.service_date)
    assert days[True] == {day} and len(days[False]) > 10


def test_versions_of_an_empty_feed(spark, feeds, tmp_path, published):
    tables_of = PublishedTrips(spark, str(tmp_path), published.zones.selectExpr(
        "zone_id as LocationID", "borough as Borough", "zone as Zone", "service_zone"), CFG)
    nothing = tables_of.refresh({"yellow": feeds["yellow"].limit(0)})
    assert nothing.read("silver_trips").count() == nothing.read("gold_daily_segment").count() == 0
    assert restatement(nothing, nothing, CFG).count() == 0
