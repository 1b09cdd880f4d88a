"""The batch refresh: raw trips and zones to stored Silver and Gold tables.

Stages (each stored table is a full recomputation that replaces the previous copy):

1. Conform each feed, guard lineage, and split it into a clean and a quarantine table (one
   pass over the raw feed, written as two status folders).
2. De-duplicate the union of the clean tables into ``silver_trips``: one range shuffle brings
   the copies of a trip together and stores trips clustered by pickup date and pickup zone.
3. Shape the zone lookup into ``dim_zone`` and learn ``gold_crz_zones`` from Silver.
4. Tag Silver trips of the study window with their zone segment (not stored), store one
   pre-aggregate at the finest mart grain and histograms of waits, and roll all marts up
   from these two.

Stored tables cut the lineage between stages: a lost executor re-runs only the stage it was
in, and every later reader scans compact Parquet instead of re-running earlier stages.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon import session
from cordon.config import DEFAULT, TRIP_COLUMNS, StudyConfig
from cordon.functions.keys import row_key
from cordon.operators import marts, quality
from cordon.operators.conform import conform_hvfhv, conform_yellow
from cordon.operators.dedup import deduplicate_sorted, union_services
from cordon.operators.weather import daily_weather
from cordon.operators.zones import infer_toll_zones, tag_segments, zone_dimension
from cordon.sources import tables
from cordon.sources.storage import Warehouse

# Stored layout of Silver: files cover narrow ranges of pickup date, then pickup zone. The
# trailing columns let the range partitioner split even a single very busy zone-day. All copies of
# a trip share these columns, so that the same shuffle removes them.
SILVER_CLUSTER = ("pickup_date", "pu_zone_id", "pickup_ts", "dropoff_ts", "do_zone_id")
# Marts are bounded by the calendar and a few dimensions, whatever the trip volume, so their
# rows are only sorted by date inside the few files the aggregation already produces.
MART_SORT = ("service_date",)


@dataclass
class Lakehouse:
    """Handles to the stored tables of one refresh."""

    warehouse: Warehouse
    cfg: StudyConfig = DEFAULT
    copies: set[str] = field(default_factory=set)  # further layouts of Silver stored since the refresh
    inputs: tuple = ()  # what had landed when the refresh began
    silver_table: str = "silver_trips"

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    def silver(self) -> DataFrame:
        """One row per trip; the row key is derived on reading."""
        return self.table(self.silver_table).withColumn("_row_key", row_key()).select(*TRIP_COLUMNS)

    def clean(self, service: str) -> DataFrame:
        """Rows of one feed that passed every drop rule, as conformed."""
        return quality.clean_part(self.table(validated_table(service)))

    def quarantine(self, service: str) -> DataFrame:
        """Rows of one feed that failed a drop rule, with the failed rule names."""
        return quality.quarantine_part(self.table(validated_table(service)))

    def segments(self) -> DataFrame:
        """Silver trips of the study window with their zone segment (a view, not stored)."""
        return tag_segments(self.silver(), self.table("gold_crz_zones"), self.cfg)


def conformed_feeds(spark: SparkSession, landing: str, cfg: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    """Both raw trip tables conformed to the canonical shape, keyed by service."""
    return {
        "hvfhv": conform_hvfhv(tables.read_table(spark, landing, tables.FHVHV), cfg),
        "yellow": conform_yellow(tables.read_table(spark, landing, tables.YELLOW), cfg),
    }


STATUS = quality.STATUS


def validated_table(service: str) -> str:
    return f"silver_{service}_validated"


def build_silver(spark: SparkSession, landing: str, wh: Warehouse, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Clean and quarantine tables per feed, then the de-duplicated ``silver_trips``.

    Each raw feed is read once: every conformed row is written with its failed rule names into
    one table partitioned by status, whose ``clean`` and ``quarantine`` folders are the two
    tables (see :meth:`Lakehouse.clean` and :meth:`Lakehouse.quarantine`).
    """
    lake = Lakehouse(wh, cfg)
    with session.open_folders(spark, quality.STATUSES):
        run_together([
            (lambda svc=service, df=conformed: wh.replace(
                quality.validate_trips(quality.require_source_file(df), cfg), validated_table(svc), partition_by=(STATUS,)))
            for service, conformed in conformed_feeds(spark, landing, cfg).items()
        ])
    return store_silver(wh, [lake.clean(s) for s in ("hvfhv", "yellow")])


def store_silver(wh: Warehouse, clean: list[DataFrame], name: str = "silver_trips",
                 settled: DataFrame | None = None) -> DataFrame:
    """De-duplicate the union of clean tables into the stored table ``name``.

    ``settled`` trips, which have no copies left anywhere, are stored beside them without a shuffle.
    The row key, a hash that would take half of the table, is not stored (see :meth:`Lakehouse.silver`).
    """
    trips = deduplicate_sorted(union_services(*clean), SILVER_CLUSTER)
    trips = trips if settled is None else trips.unionByName(settled)
    with session.shuffle_files_removed(wh.spark):
        return wh.replace(trips.drop("_row_key"), name)


def rebuild_from_clean(wh: Warehouse, clean: list[DataFrame], zones_raw: DataFrame, weather_docs: DataFrame | None,
                       cfg: StudyConfig = DEFAULT) -> Lakehouse:
    """Recompute Silver, the zone list and every mart over all history from stored clean tables.

    This is the refresh after a late file, a re-delivered trip or a revised value: everything
    downstream of the clean tables is a full recomputation, so old trips can change segment
    when the zone list changes.
    """
    store_silver(wh, clean)
    lake = Lakehouse(wh, cfg)
    rebuild_from_silver(lake, zones_raw, weather_docs)
    return lake


def rebuild_from_silver(lake: Lakehouse, zones_raw: DataFrame, weather_docs: DataFrame | None) -> None:
    """Recompute the zone list and every mart over all history from stored Silver."""
    wh = lake.warehouse

    def zones() -> DataFrame:
        dim = wh.replace(zone_dimension(zones_raw), "dim_zone")
        return wh.replace(infer_toll_zones(lake.silver(), dim, lake.cfg), "gold_crz_zones")

    _, weather = run_together([
        zones,
        lambda: wh.replace(daily_weather(weather_docs), "silver_weather_daily") if weather_docs is not None else None,
    ])
    build_marts(lake, weather)


def build_zones(spark: SparkSession, landing: str, wh: Warehouse, silver: DataFrame,
                cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``dim_zone`` from the lookup, then the inferred toll-zone list."""
    dim = wh.replace(zone_dimension(tables.read_table(spark, landing, tables.ZONES)), "dim_zone")
    return wh.replace(infer_toll_zones(silver, dim, cfg), "gold_crz_zones")


def build_weather(spark: SparkSession, landing: str, wh: Warehouse) -> DataFrame:
    return wh.replace(daily_weather(tables.read_table(spark, landing, tables.WEATHER_DOCS)), "silver_weather_daily")


def run_together(jobs: list[Callable[[], object]], max_parallel: int = 4) -> list[object]:
    """Run independent Spark jobs from a few driver threads and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so short jobs (small
    marts, two feeds) keep all executors busy instead of waiting for each other. The first
    failure is raised after every job has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(jobs)))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def build_marts(lake: Lakehouse, weather: DataFrame | None = None) -> None:
    """Every trip mart from the segment view; the weather mart when weather is given.

    The two pre-aggregates read trips and run side by side; the marts then roll them up, also
    side by side.
    """
    wh, seg, cfg = lake.warehouse, lake.segments(), lake.cfg
    grain, waits = run_together([
        lambda: wh.replace(marts.segment_grain(seg), "gold_segment_grain", sort_by=("pickup_date",)),
        lambda: wh.replace(marts.wait_histograms(seg.where("service = 'hvfhv'")), "gold_wait_histograms"),
    ])
    rollups = [
        lambda: wh.replace(marts.wait_times(waits), "gold_wait_times", sort_by=MART_SORT),
        lambda: wh.replace(marts.wait_era(waits), "gold_wait_era"),
        lambda: wh.replace(marts.daily_segment(grain), "gold_daily_segment", sort_by=MART_SORT),
        lambda: wh.replace(marts.platform_daily(grain), "gold_platform_daily", sort_by=MART_SORT),
        lambda: wh.replace(marts.fee_summary(grain), "gold_fee_summary"),
    ]
    if weather is not None:
        rollups.append(lambda: wh.replace(marts.weather_demand(grain, weather, cfg), "gold_weather_demand",
                                          sort_by=MART_SORT))
    run_together(rollups)


def refresh(spark: SparkSession, landing: str, root: str, cfg: StudyConfig = DEFAULT,
            with_weather: bool = True) -> Lakehouse:
    """Recompute every stored Silver and Gold table from the raw tables under ``landing``."""
    session.prepare(spark)
    wh = Warehouse(spark, root)
    lake = Lakehouse(wh, cfg)
    silver = build_silver(spark, landing, wh, cfg)
    _, weather = run_together([
        lambda: build_zones(spark, landing, wh, silver, cfg),
        lambda: build_weather(spark, landing, wh) if with_weather else None,
    ])
    build_marts(lake, weather)
    wh.spark.createDataFrame([("done",)], "status string").write.mode("overwrite").parquet(wh.path("_refreshed"))
    return lake


_BUILT: dict[tuple[str, str], Lakehouse] = {}


def landed_state(spark: SparkSession, landing: str) -> tuple:
    """Number, bytes and latest change of the raw tables' files, from their listing alone."""
    paths = [tables.table_path(landing, t) for t in (tables.FHVHV, tables.YELLOW, tables.ZONES, tables.WEATHER_DOCS)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def lakehouse_for(spark: SparkSession, landing: str, cfg: StudyConfig = DEFAULT) -> Lakehouse:
    """The stored tables for ``landing``, refreshed when its files have changed and else reused by readers.

    Readers of marts (answers, tiles, governed views) call this instead of recomputing Silver
    and Gold each time, the way dashboards read materialized marts.
    """
    key = (os.path.realpath(landing) if "://" not in landing else landing, session.checkpoint_root(spark))
    lake = _BUILT.get(key)
    if lake is not None and lake.warehouse.exists("_refreshed") and (lake.cfg, lake.inputs) == (cfg, landed_state(spark, landing)):
        return lake
    return refreshed_lakehouse(spark, landing, cfg)


def refreshed_lakehouse(spark: SparkSession, landing: str, cfg: StudyConfig = DEFAULT) -> Lakehouse:
    """The stored tables for ``landing`` rebuilt from what has landed by now; later readers get these."""
    key = (os.path.realpath(landing) if "://" not in landing else landing, session.checkpoint_root(spark))
    digest = hashlib.sha1(f"{key[0]} {cfg}".encode()).hexdigest()[:10]  # each configuration has its own tables
    inputs = landed_state(spark, landing)
    lake = _BUILT[key] = refresh(spark, landing, session.work_folder(spark, "lake", digest), cfg)
    lake.inputs = inputs
    return lake
