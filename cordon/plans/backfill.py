"""Build runs over trip files that keep arriving, such as a backfill of past months.

Every run reads only the files that are new to it up to the clean tables. Silver trips, the zone
list and the marts depend on all history, so a run replaces them, and each then equals a build
from scratch. Dashboards follow only runs that pass their gate.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig
from cordon.operators import dashboards, quality
from cordon.operators import release as ops
from cordon.operators.dedup import union_services
from cordon.plans.ingestion import Bronze, stream_silver
from cordon.plans.lakehouse import Lakehouse, rebuild_from_silver, run_together, store_silver, validated_table
from cordon.plans.release import DATASETS, OpsTables, raise_incident, refresh_release_status
from cordon.sources import tables
from cordon.sources.storage import Warehouse
from cordon.streaming.ingest import add_lineage, ingested_files

def _silver_table(runs: int) -> str:
    """Where Silver is after so many runs: each run writes beside the table of the one before."""
    return f"silver_trips_{runs % 2}"


FILE_SCHEMAS = {"hvfhv": tables.HVFHV_FILE_SCHEMA, "yellow": tables.YELLOW_FILE_SCHEMA}
RUNS = (
    "run int, files array<string>, raw_rows bigint, clean_rows bigint, quarantined_rows bigint, silver_trips bigint, "
    "toll_zones bigint, touching_trips bigint, quarantine_pct double, gate string, dashboard_run int")


class BuildRuns:
    """The stored tables under ``root``, and the runs that bring them in line with what has landed.

    ``arrivals`` maps ``hvfhv`` and ``yellow`` to the pattern of the files of each feed, ``zones`` is
    the zone lookup.
    """

    def __init__(self, spark: SparkSession, root: str, arrivals: dict[str, str], zones: DataFrame, cfg: StudyConfig = DEFAULT):
        self.spark, self.arrivals, self.zones = spark, arrivals, zones
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.lake = Lakehouse(Warehouse(spark, f"{root}/lake"), cfg)
        self.ops = OpsTables(spark, root=f"{root}/ops")
        self.dashboards = Warehouse(spark, f"{root}/dashboards")
        self.lake.silver_table = _silver_table(self.history().count())

    def history(self) -> DataFrame:
        """One row per run so far: what it landed, the tables it left, its gate and the run that dashboards show."""
        return self.ops.wh.read("runs", RUNS)

    def run(self, now: dt.datetime) -> None:
        """Land new files, refresh, reconcile and gate; raises ``IncidentRaised`` after a failed gate is on record."""
        earlier = self.history().agg(F.count("*").alias("runs"), F.max("dashboard_run").alias("shown")).first()
        number = earlier.runs + 1
        run_id = f"run-{number}"
        new = self._land(now)
        self._refresh(number)
        checked = self._reconcile(new, run_id, now)
        gate = self.ops.wh.replace(
            ops.quality_gate(self.ops.read("reconciliation"), self.lake.table("gold_crz_zones"), run_id, self.lake.cfg), f"gate_{number}")
        outcome = gate.first()
        if outcome.gate == "pass":
            periods = sorted(r.period for r in checked.select("period").distinct().collect())
            self.ops.append(ops.certify_release(gate, run_id, json.dumps(periods), now), "release")
            refresh_release_status(self.ops)
            self._publish()
        landed = checked.join(new, ["dataset", "period"], "left_semi").agg(
            *[F.coalesce(F.sum(c), F.lit(0)) for c in ("bronze_rows", "silver_rows", "quarantined_rows")]).first()
        touching = self.lake.table("gold_daily_segment").where("crz_segment = 'touches_zone'").agg(F.coalesce(F.sum("trips"), F.lit(0)))
        self.ops.wh.append(self.spark.createDataFrame([(
            number, sorted(r.landed_file for r in new.collect()), *landed, self.lake.silver().count(),
            self.lake.table("gold_crz_zones").where("in_crz").count(), touching.first()[0], outcome.quarantine_pct, outcome.gate,
            number if outcome.gate == "pass" else earlier.shown)], RUNS), "runs")
        raise_incident(self.ops, gate, run_id, now)

    def _land(self, now: dt.datetime) -> DataFrame:
        """Ingest and register the files that no earlier run had; returns their manifest rows."""
        for service, pattern in self.arrivals.items():
            self.bronze.ingest_files(pattern, service, FILE_SCHEMAS[service])
        manifest = self.ops.read("file_manifest")
        names = None
        for service in self._landed():
            files = ingested_files(self.spark, self.bronze.checkpoint(service)).select(F.col("source_file").alias("file_name"))
            names = files if names is None else names.unionByName(files)
        fresh = [r.file_name for r in names.join(manifest, F.col("file_name") == F.col("landed_file"), "left_anti").collect()]
        listing = self.spark.createDataFrame([(name,) for name in fresh], "file_name string")  # this run's files only
        # Rows are counted in the files themselves, so that the raw tables can be held against them.
        delivered = [add_lineage(self.spark.read.parquet(self.arrivals[s])).where(F.col("_source_file").isin(fresh)) for s in self._landed()]
        return self.ops.append_own(ops.register_files(listing, manifest, now, *delivered), "file_manifest")

    def _landed(self) -> list[str]:
        return [s for s in self.arrivals if self.bronze.wh.exists(s)]

    def _refresh(self, number: int) -> None:
        """Validate new rows, then replace every table that depends on all trips."""
        wh = self.lake.warehouse
        stream_silver(self.spark, {s: (self.bronze.wh.path(s), self.bronze.read(s).schema) for s in self._landed()}, wh)
        self._replace_silver(number)
        rebuild_from_silver(self.lake, self.zones, None)

    def _replace_silver(self, number: int) -> None:
        """Replace Silver by the trips of all files, shuffling only those that new trips may be copies of.

        Copies of a trip share their service and pickup day, and the best of all copies is the best of
        the stored one and the new ones. The former table, from which the new one is made, stays until the next run.
        """
        wh, former, table = self.lake.warehouse, _silver_table(number - 1), _silver_table(number)
        validated = {s: self.lake.table(validated_table(s)) for s in self._landed()}
        files = {path.rsplit("/", 1)[1] for rows in validated.values() for path in rows.inputFiles()}
        known = {r.name for r in wh.read(f"{former}_files").collect()} if number > 1 else set()
        fresh = F.col("_metadata.file_name").isin(sorted(files - known))
        arrived = [quality.clean_part(rows.where(fresh)) for rows in validated.values()]
        settled = None
        if number > 1:
            days = union_services(*arrived).select("service", "pickup_date").distinct().collect()
            shared = F.lit(False)
            for service in {r.service for r in days}:
                same_day = F.col("pickup_date").isin([r.pickup_date for r in days if r.service == service])
                shared = shared | ((F.col("service") == service) & same_day)
            stored = Lakehouse(wh, self.lake.cfg, silver_table=former).silver()
            arrived, settled = [*arrived, stored.where(shared)], stored.where(~shared)
        store_silver(wh, arrived, table, settled)
        wh.replace(self.spark.createDataFrame([(name,) for name in files], "name string"), f"{table}_files")
        self.lake.silver_table = table

    def _reconcile(self, new: DataFrame, run_id: str, now: dt.datetime) -> DataFrame:
        manifest = self.ops.read("file_manifest")
        pending = ops.pending_periods(new, manifest, self.ops.read("reconciliation"))
        periods = self.spark.createDataFrame(pending.collect(), pending.schema)  # months of new files, or never balanced
        due = [r.landed_file for r in manifest.join(periods, "period", "left_semi").select("landed_file").collect()]
        services = {dataset: service for dataset, (_, service) in DATASETS.items() if service in self._landed()}

        def of(table) -> dict[str, DataFrame]:
            """The due files' rows by dataset; stored files that hold none of them are skipped."""
            return {dataset: table(service).where(F.col("_source_file").isin(due)) for dataset, service in services.items()}

        rows = ops.reconcile(manifest, periods, of(self.bronze.read), of(self.lake.clean), of(self.lake.quarantine), run_id, now)
        return self.ops.append_own(rows, "reconciliation")

    def _publish(self) -> None:
        """Replace the datasets that dashboards read."""
        daily, fees, waits = (self.lake.table(f"gold_{name}") for name in ("daily_segment", "fee_summary", "wait_era"))
        tiles = {
            "daily_trips_hvfhv": dashboards.daily_series(daily, "hvfhv"), "daily_trips_yellow": dashboards.daily_series(daily, "yellow"),
            "before_after": dashboards.before_after_tile(daily), "fees": dashboards.fee_tile(fees),
            "driver_share": dashboards.driver_share_tile(fees), "waits": dashboards.wait_series(waits),
        }
        run_together([lambda name=name, tile=tile: self.dashboards.replace(tile, name) for name, tile in tiles.items()])
