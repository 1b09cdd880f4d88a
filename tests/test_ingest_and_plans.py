"""Incremental ingestion, streaming validation and physical-plan properties.

Files written here hold made-up rows created by the tests.
"""

import contextlib
import datetime as dt
import io
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cordon import session
from cordon.config import TRIP_COLUMNS
from cordon.functions.keys import row_key
from cordon.operators import deliveries, explore, quality
from cordon.operators.conform import conform_hvfhv
from cordon.operators.dedup import deduplicate
from cordon.operators.zones import join_zones, tag_segments
from cordon.plans import analysis, exploration, ingestion, lakehouse, profiling
from cordon.sources.schema import rescue_mismatches
from cordon.sources.storage import Warehouse
from cordon.streaming import ingest
from tests.test_boundaries import HV_SCHEMA, hv_row


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")


def test_parquet_ingest_is_exactly_once_and_widens_schema(spark):
    landing, bronze = _tmp(), _tmp()
    old = spark.createDataFrame([hv_row(trip_miles=float(i)) for i in range(5)], HV_SCHEMA).drop(
        "cbd_congestion_fee", "source_file")
    old.coalesce(1).write.parquet(f"{landing}/trips/a")
    pattern = f"{landing}/trips/*/*.parquet"
    schema = ingest.ingest_parquet(spark, pattern, f"{bronze}/t", f"{bronze}/_cp")
    schema = ingest.ingest_parquet(spark, pattern, f"{bronze}/t", f"{bronze}/_cp", schema)
    assert spark.read.parquet(f"{bronze}/t").count() == 5
    new = spark.createDataFrame([hv_row(trip_miles=9.0)], HV_SCHEMA).drop("source_file")
    new.coalesce(1).write.parquet(f"{landing}/trips/b")
    ingest.ingest_parquet(spark, pattern, f"{bronze}/t", f"{bronze}/_cp", schema)
    out = spark.read.option("mergeSchema", "true").parquet(f"{bronze}/t")
    assert out.count() == 6
    fees = {r.trip_miles: r.cbd_congestion_fee for r in out.collect()}
    assert fees[9.0] == 1.5 and fees[0.0] is None
    assert out.filter(F.col("_source_file").isNull()).count() == 0


def test_weather_documents_keep_results_text_byte_for_byte(spark):
    landing, bronze = _tmp(), _tmp()
    os.makedirs(f"{landing}/weather")
    docs = {
        "ok.json": '{"station":"GHCND:S1","start":"a","end":"b","fetched_at":"t1","results":[{"value":1.0}]}',
        "empty.json": '{"station":"GHCND:S1","start":"a","end":"b","fetched_at":"t2","results":[]}\n',
        "cut.json": '{"station":"GHCND:S1","start":"a","end":"b","fetched_at":"t3","results":[{"value":1.0},{"val',
    }
    for name, text in docs.items():
        with open(f"{landing}/weather/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    b = ingestion.Bronze(spark, bronze)
    b.ingest_weather(landing)
    b.ingest_weather(landing)
    got = {r._source_file: (r.fetched_at, r.results) for r in b.read("bronze_weather").collect()}
    assert got == {"ok.json": ("t1", '[{"value":1.0}]'), "empty.json": ("t2", "[]"),
                   "cut.json": ("t3", '[{"value":1.0},{"val')}


def test_csv_load_once(spark):
    landing, target = _tmp(), _tmp()
    assert ingestion.load_zone_files(spark, landing, f"{target}/empty").collect()[0].rows_inserted == 0
    os.makedirs(f"{landing}/reference")
    with open(f"{landing}/reference/taxi_zone_lookup.csv", "w", encoding="utf-8") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n1,A,"Zone one ",Yellow\n2,,Two/Three,\n')
    runs = ingestion.load_zone_files(spark, landing, f"{target}/ref").collect()
    assert [(r.run, r.rows_inserted) for r in runs] == [(1, 2), (2, 0)]
    stored = spark.read.parquet(f"{target}/ref").collect()
    assert sorted(r.Zone for r in stored) == ["Two/Three", "Zone one "]
    assert {r.source_file for r in stored} == {"taxi_zone_lookup.csv"}


def test_streamed_silver_equals_batch_and_reruns_add_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out_root = _tmp()
    first = ingestion.stream_silver_trips(spark, root, out_root)
    n = first.count()
    again = ingestion.stream_silver_trips(spark, root, out_root)
    assert again.count() == n
    feeds = lakehouse.conformed_feeds(spark, root)
    batch_clean = quality.clean_trips(feeds["hvfhv"]).unionByName(quality.clean_trips(feeds["yellow"]))
    assert first.exceptAll(batch_clean).count() == 0 and batch_clean.exceptAll(first).count() == 0
    stored = lakehouse.Lakehouse(Warehouse(spark, out_root))
    quarantined = stored.quarantine("hvfhv").count() + stored.quarantine("yellow").count()
    wh = stored.warehouse
    assert n + quarantined == feeds["hvfhv"].count() + feeds["yellow"].count()
    metrics = {(r.service, r.rule): r.failed for r in wh.read("rule_metrics").collect()}
    assert metrics[("hvfhv", "has_source_file")] == 0


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(profiling.profile_yellow(spark, sf001))
    assert "ReadSchema: struct<tpep_pickup_datetime" in plan and "VendorID" not in plan.split("ReadSchema")[1]
    lake = lakehouse.lakehouse_for(spark, sf001)
    scan = explore.selective_scan(lake.silver(), 132, dt.date(2025, 1, 13), dt.date(2025, 1, 19))
    plan = _plan(scan)
    assert "PushedFilters" in plan and "pu_zone_id" in plan.split("PushedFilters")[1].split("\n")[0]
    wh = Warehouse(spark, _tmp())
    stored = wh.replace(explore.in_period(lake.silver(), "2025-01"), "by_date", partition_by=("pickup_date",))
    plan = _plan(explore.selective_scan(stored, 132, dt.date(2025, 1, 13), dt.date(2025, 1, 19)))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_small_sides_are_broadcast_and_merge_is_forced(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    assert "BroadcastHashJoin" in _plan(lake.segments())
    month = explore.in_period(lake.silver(), "2025-01")
    assert "BroadcastHashJoin" in _plan(join_zones(month, lake.table("dim_zone"), "broadcast"))
    assert "SortMergeJoin" in _plan(join_zones(month, lake.table("dim_zone"), "merge"))


def test_dedup_combines_copies_before_the_shuffle(spark):
    rows = [hv_row()] * 50 + [hv_row(trip_miles=3.0)]
    plan = _plan(deduplicate(conform_hvfhv(spark.createDataFrame(rows, HV_SCHEMA))))
    before_exchange = plan.split("Exchange")[1]
    assert "Aggregate" in before_exchange


def test_rows_are_not_sorted_to_split_them_by_status(spark, tmp_path):
    trips = quality.validate_trips(conform_hvfhv(spark.createDataFrame([hv_row(), hv_row(trip_miles=-1.0)], HV_SCHEMA)))
    with session.open_folders(spark, quality.STATUSES):
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "3"  # at the limit Spark sorts
        trips.write.partitionBy(quality.STATUS).parquet(str(tmp_path / "trips"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert {r[0] for r in spark.read.parquet(str(tmp_path / "trips")).select(quality.STATUS).collect()} == {"clean", "quarantine"}


def test_flagship_has_one_row_per_service(spark, data_dir):
    out = analysis.toll_gap_end_to_end(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert sorted(r.service for r in out) == ["hvfhv", "yellow"]


def test_tag_segments_on_empty_zone_list(spark):
    silver = conform_hvfhv(spark.createDataFrame([hv_row()], HV_SCHEMA))
    empty = spark.createDataFrame([], "zone_id int, in_crz boolean")
    assert [r.crz_segment for r in tag_segments(silver, empty).collect()] == ["outside"]


def test_streaming_batch_without_lineage_commits_nothing(spark):
    source, out = _tmp(), _tmp()
    rows = [hv_row(), hv_row(source_file=None)]
    spark.createDataFrame(rows, HV_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{source}/bronze")
    schema = spark.read.parquet(f"{source}/bronze").schema
    from cordon.streaming.silver_stream import stream_feed

    try:
        stream_feed(spark, "hvfhv", f"{source}/bronze", schema, conform_hvfhv, f"{out}/validated", f"{out}/_cp")
    except Exception as err:
        assert "has_source_file" in str(err)
    else:
        raise AssertionError("a row without lineage must fail the stream")
    stored_schema = quality.validate_trips(conform_hvfhv(spark.createDataFrame(rows, HV_SCHEMA))).schema
    assert spark.read.schema(stored_schema).parquet(f"{out}/validated").count() == 0


def test_landing_ingest_handles_feeds_without_files_yet(spark):
    landing, bronze_root = _tmp(), _tmp()
    os.makedirs(f"{landing}/weather")
    with open(f"{landing}/weather/doc.json", "w", encoding="utf-8") as fh:
        fh.write('{"station":"GHCND:S1","start":"a","end":"b","fetched_at":"t1","results":[]}')
    rows = spark.createDataFrame([hv_row(), hv_row(trip_miles=3.0)], HV_SCHEMA).drop("source_file")
    rows.coalesce(1).write.parquet(f"{landing}/tmp_rides")
    part = [p for p in os.listdir(f"{landing}/tmp_rides") if p.endswith(".parquet")][0]
    os.makedirs(f"{landing}/trips")
    os.rename(f"{landing}/tmp_rides/{part}", f"{landing}/trips/fhvhv_tripdata_2025-01.parquet")
    bronze = ingestion.ingest_landing(spark, landing, bronze_root)
    trips = bronze.read("bronze_hvfhv_trips")
    assert trips.count() == 2 and {r._source_file for r in trips.collect()} == {"fhvhv_tripdata_2025-01.parquet"}
    assert not bronze.wh.exists("bronze_yellow_trips")
    assert bronze.read("bronze_weather").count() == 1


def test_files_disagreeing_on_a_type_are_read_into_the_declared_type(spark):
    from cordon.sources import tables

    landing, bronze = _tmp(), _tmp()
    narrow = spark.createDataFrame([hv_row(trip_time=600)], HV_SCHEMA).drop("source_file").withColumn(
        "trip_time", F.col("trip_time").cast("int"))
    narrow.coalesce(1).write.parquet(f"{landing}/trips/a")
    wide = spark.createDataFrame([hv_row(trip_time=2 ** 40)], HV_SCHEMA).drop("source_file")
    wide.coalesce(1).write.parquet(f"{landing}/trips/b")
    pattern = f"{landing}/trips/*/*.parquet"
    ingest.ingest_parquet(spark, pattern, f"{bronze}/t", f"{bronze}/_cp", tables.HVFHV_FILE_SCHEMA)
    got = sorted(r.trip_time for r in spark.read.parquet(f"{bronze}/t").collect())
    assert got == [600, 2 ** 40]


def test_ingest_does_not_depend_on_file_arrival_order(spark):
    one_go, one_by_one = _tmp(), _tmp()
    files = {"a": [hv_row(trip_miles=1.0), hv_row(trip_miles=1.0)], "b": [hv_row(trip_miles=2.0)],
             "c": [hv_row(trip_miles=3.0, tips=None)]}
    for name, rows in files.items():
        spark.createDataFrame(rows, HV_SCHEMA).drop("source_file").coalesce(1).write.parquet(
            f"{one_go}/trips/{name}")
    all_at_once = _tmp()
    ingest.ingest_parquet(spark, f"{one_go}/trips/*/*.parquet", f"{all_at_once}/t", f"{all_at_once}/_cp")
    stepwise = _tmp()
    for name in ("c", "a", "b"):
        spark.read.parquet(f"{one_go}/trips/{name}").coalesce(1).write.parquet(f"{one_by_one}/trips/{name}")
        ingest.ingest_parquet(spark, f"{one_by_one}/trips/*/*.parquet", f"{stepwise}/t", f"{stepwise}/_cp")
    cols = [c for c in spark.read.parquet(f"{all_at_once}/t").columns if c not in ("_source_file", "_ingest_ts")]
    x = spark.read.parquet(f"{all_at_once}/t").select(*cols)
    y = spark.read.parquet(f"{stepwise}/t").select(*cols)
    assert x.count() == 4 and x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_late_column_shows_in_bronze_though_files_disagree_on_another_type(spark):
    landing, root = _tmp(), _tmp()
    bronze = ingestion.Bronze(spark, root)
    spark.range(3).selectExpr("cast(id as int) n", "'a' name").write.parquet(f"{landing}/trips/a")
    bronze.ingest_trips(landing, "trips/*/*.parquet", "t")
    assert bronze.read("t").columns == ["n", "name", "_source_file", "_ingest_ts"]
    spark.range(2).selectExpr("id + 5000000000 n", "'b' name", "1.5D fee").write.parquet(f"{landing}/trips/b")
    spark.range(1).selectExpr("cast(7 as int) n", "'c' name", "date'2025-01-05' day").write.parquet(f"{landing}/trips/c")
    for _ in range(2):
        bronze.ingest_trips(landing, "trips/*/*.parquet", "t")
    got = sorted((r.n, r.name, r.fee, r.day) for r in bronze.read("t").collect())
    assert got == [(0, "a", None, None), (1, "a", None, None), (2, "a", None, None), (7, "c", None, dt.date(2025, 1, 5)),
                   (5000000000, "b", 1.5, None), (5000000001, "b", 1.5, None)]


def test_values_that_a_cast_would_cut_are_rescued(spark):
    rows = spark.sql("""
        select 1.7D n, timestamp_ntz'2025-01-05 08:30:00' day, '2.50' price, 1 Zone, 'x' extra
        union all select 2.0D, timestamp_ntz'2025-01-05 00:00:00', '2.505', 2, null
        union all select null, null, 'n/a', null, null""")
    contract = StructType.fromDDL("n int, day date, price decimal(10,2), zone int")
    got = [(r.n, r.day, r.price and str(r.price), r.zone, r._rescued_data and json.loads(r._rescued_data))
           for r in rescue_mismatches(rows, contract).collect()]
    assert got == [
        (None, None, "2.50", None, {"n": "1.7", "day": "2025-01-05 08:30:00", "Zone": "1", "extra": "x"}),
        (2, dt.date(2025, 1, 5), None, None, {"price": "2.505", "Zone": "2"}),
        (None, None, None, None, {"price": "n/a"}),
    ]


def test_layout_is_replaced_in_place_and_counted(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    for _ in range(2):
        stored = exploration.write_layout(lake, "partitioned")
    files = {f for f in stored.inputFiles()}
    sizes = sum(os.path.getsize(f.removeprefix("file://")) for f in files)
    stats = {r.layout: (r.files, r.bytes) for r in exploration.table_layout_stats(spark, sf001).collect()}
    assert stats["partitioned"] == (len(files), sizes) and stats["clustered"][0] > 0


def test_copies_of_a_month_leave_out_the_long_row_key(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    month = lake.silver().where(F.col("period") == "2025-01")
    for layout in exploration.LAYOUTS:
        stored = exploration.write_layout(lake, layout)
        assert "_row_key" not in lake.table(exploration.stored_layout(lake, layout)).columns
        assert stored.exceptAll(month).isEmpty() and month.exceptAll(stored).isEmpty()


def test_column_spelled_in_another_case_is_rescued_file_by_file(spark):
    landing, root = _tmp(), _tmp()
    bronze = ingestion.Bronze(spark, root)
    spark.sql("select 1 PULocationID, 2D fee").write.parquet(f"{landing}/trips/a")
    spark.sql("select 3 pulocationid, 'x' fee").write.parquet(f"{landing}/trips/b")
    for _ in range(2):
        bronze.ingest_trips(landing, "trips/*/*.parquet", "t", StructType.fromDDL("PULocationID int, fee double"))
    got = [(r.PULocationID, r.fee, r._rescued_data and json.loads(r._rescued_data)) for r in bronze.read("t").collect()]
    assert sorted(got, key=str) == [(1, 2.0, None), (None, None, {"pulocationid": "3", "fee": "x"})]
    assert [r.rows for r in ingest.ingested_files(spark, bronze.checkpoint("t")).collect()] == [1, 1]


def test_both_spellings_in_one_table_keep_their_values(spark):
    rows = spark.range(1).select(F.lit(1).alias("Zone"), F.lit(2).alias("zone"))
    (r,) = rescue_mismatches(rows, StructType.fromDDL("zone int")).collect()
    assert (r.zone, json.loads(r._rescued_data)) == (2, {"Zone": "1"})


def test_the_long_row_key_is_derived_when_trips_are_read(spark, sf001):
    lake = lakehouse.lakehouse_for(spark, sf001)
    for name in ("silver_trips", "silver_hvfhv_validated", "silver_yellow_validated"):
        assert "_row_key" not in lake.table(name).columns
    for trips in (lake.silver(), lake.clean("hvfhv"), lake.quarantine("yellow").drop("quarantine_reasons")):
        assert trips.columns == list(TRIP_COLUMNS)
        assert trips.where(F.col("_row_key").isNull() | (F.col("_row_key") != row_key())).isEmpty()


def test_only_repeated_trips_are_shuffled_whole(spark):
    rows = [hv_row(trip_miles=float(i)) for i in range(1, 50)] + [hv_row(trip_miles=1.0, tips=9.0)]
    changes = deliveries.redelivered_changes(conform_hvfhv(spark.createDataFrame(rows, HV_SCHEMA)))
    assert [(r.copies, r.changed_copies) for r in changes.collect()] == [(1, 1)]
    assert "LeftSemi" in _plan(changes) and "BroadcastHashJoin" in _plan(changes)
