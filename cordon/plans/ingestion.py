"""Incremental ingestion and streaming validation jobs.

``landing`` here may be either a root of raw tables (``<name>.parquet``) or a landing folder of
delivered files (``trips/``, ``reference/``, ``weather/``), depending on the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cordon import session
from cordon.operators.conform import conform_hvfhv, conform_yellow
from cordon.operators.dedup import union_services
from cordon.plans.lakehouse import Lakehouse, validated_table
from cordon.sources import tables
from cordon.sources.storage import Warehouse
from cordon.streaming import ingest
from cordon.streaming.silver_stream import stream_feed

# Landed file patterns under a landing folder.
HVFHV_FILES = "trips/fhvhv_tripdata_*.parquet"
YELLOW_FILES = "trips/yellow_tripdata_*.parquet"
WEATHER_FILES = "weather/*.json"
ZONE_FILES = "reference/taxi_zone_lookup*.csv"

LOADS = "run int, rows_inserted bigint"
METRICS_SCHEMA = "service string, rule string, action string, passed bigint, failed bigint"


class Bronze:
    """Bronze tables and their checkpoints under one root; runs are incremental and repeatable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.wh = Warehouse(spark, root)

    def checkpoint(self, name: str) -> str:
        return self.wh.path(f"_checkpoints/{name}")

    def ingest_trips(self, landing: str, pattern: str, name: str, known: StructType | None = None) -> StructType:
        """Append new trip files matching ``landing/pattern`` to Bronze table ``name``."""
        return self.ingest_files(f"{landing.rstrip('/')}/{pattern}", name, known)

    def ingest_files(self, pattern: str, name: str, known: StructType | None = None) -> StructType:
        """Append new Parquet files matching ``pattern`` to Bronze table ``name``."""
        return ingest.ingest_parquet(self.spark, pattern, self.wh.path(name), self.checkpoint(name), known)

    def ingest_weather(self, landing: str, pattern: str = WEATHER_FILES, name: str = "bronze_weather") -> None:
        ingest.ingest_json_documents(self.spark, f"{landing.rstrip('/')}/{pattern}", self.wh.path(name),
                                     self.checkpoint(name))

    def read(self, name: str) -> DataFrame:
        """Bronze table ``name`` with every column that any file brought, however late."""
        if self.wh.exists(f"_checkpoints/{name}_schema"):
            return ingest.read_ingested(self.spark, self.wh.path(name), self.checkpoint(name))
        return self.wh.read(name)


def ingest_landing(spark: SparkSession, landing: str, root: str) -> Bronze:
    """Land every new trip and weather file of a landing folder into Bronze (both feeds)."""
    session.prepare(spark)
    bronze = Bronze(spark, root)
    bronze.ingest_trips(landing, HVFHV_FILES, "bronze_hvfhv_trips", tables.HVFHV_FILE_SCHEMA)
    bronze.ingest_trips(landing, YELLOW_FILES, "bronze_yellow_trips", tables.YELLOW_FILE_SCHEMA)
    bronze.ingest_weather(landing)
    return bronze


def stream_silver(spark: SparkSession, sources: dict[str, tuple[str, StructType]], wh: Warehouse) -> DataFrame:
    """Validate each feed's Bronze incrementally into clean and quarantine tables.

    ``sources`` maps ``hvfhv`` / ``yellow`` to (file pattern, schema) of its Bronze rows.
    Each feed lands in one table partitioned by status (see :meth:`Lakehouse.clean` and
    :meth:`Lakehouse.quarantine`). Rule counts of the run are appended to ``rule_metrics``.
    Returns both clean tables.
    """
    conformers = {"hvfhv": conform_hvfhv, "yellow": conform_yellow}
    metrics = []
    for service, (pattern, schema) in sources.items():
        metrics += stream_feed(
            spark, service, pattern, schema, conformers[service], wh.path(validated_table(service)),
            wh.path(f"_checkpoints/{validated_table(service)}"),
        )
    if metrics:
        wh.append(spark.createDataFrame(metrics, METRICS_SCHEMA), "rule_metrics")
    lake = Lakehouse(wh)
    return union_services(*[lake.clean(s) for s in sources])


def stream_silver_trips(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Both raw trip tables read as streams, validated into clean and quarantine tables.

    Re-running with the same ``root`` processes nothing new and adds no row.
    """
    session.prepare(spark)
    wh = Warehouse(spark, root or session.work_folder(spark, "stream", uuid.uuid4().hex[:8]))
    sources = {
        svc: (tables.stream_pattern(landing, name), tables.read_table(spark, landing, name).schema)
        for svc, name in (("hvfhv", tables.FHVHV), ("yellow", tables.YELLOW))
    }
    return stream_silver(spark, sources, wh)


def load_runs(rows: DataFrame | None, target: str, runs: int = 2) -> list[tuple[int, int]]:
    """Load rows of unseen files ``runs`` times in a row; (run, rows inserted) of each."""
    return [(run, ingest.load_once(rows, target, f"{target}_staging/{uuid.uuid4().hex[:8]}") if rows is not None else 0)
            for run in range(1, runs + 1)]


def load_zone_files(spark: SparkSession, landing: str, target: str, runs: int = 2) -> DataFrame:
    """Load unseen zone lookup files of a landing folder; one row per run with rows inserted."""
    session.prepare(spark)
    rows = ingest.read_csv_files(spark, f"{landing.rstrip('/')}/{ZONE_FILES}")
    return spark.createDataFrame(load_runs(rows, target, runs), LOADS)


def load_zone_reference(spark: SparkSession, landing: str) -> DataFrame:
    """Load the landed zone lookup rows twice, file by file: the second run inserts nothing."""
    session.prepare(spark)
    target = session.work_folder(spark, "reference", uuid.uuid4().hex[:8], "ref_taxi_zone")
    return spark.createDataFrame(load_runs(tables.read_table(spark, landing, tables.ZONES), target), LOADS)


def _ingest_table(spark: SparkSession, landing: str, table: str, name: str, known: StructType) -> DataFrame:
    """A raw table streamed into Bronze, twice to show that a re-run adds nothing; columns as declared."""
    session.prepare(spark)
    bronze = Bronze(spark, session.work_folder(spark, "bronze", uuid.uuid4().hex[:8]))
    for _ in range(2):
        bronze.ingest_files(tables.stream_pattern(landing, table), name, known)
    stored = tables.as_declared(bronze.read(name), known)
    return stored.select(*known.fieldNames(), "_source_file", "_ingest_ts")


def ingest_hvfhv_files(spark: SparkSession, landing: str) -> DataFrame:
    """Every delivered ride-hail row in Bronze exactly once, with its file's name."""
    return _ingest_table(spark, landing, tables.FHVHV, "bronze_hvfhv_trips", tables.HVFHV_FILE_SCHEMA)


def ingest_yellow_files(spark: SparkSession, landing: str) -> DataFrame:
    """Every delivered taxi row in Bronze exactly once, with its file's name."""
    return _ingest_table(spark, landing, tables.YELLOW, "bronze_yellow_trips", tables.YELLOW_FILE_SCHEMA)


def ingest_weather_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Every fetched weather document in Bronze exactly once, its results kept as raw text."""
    return _ingest_table(spark, landing, tables.WEATHER_DOCS, "bronze_weather", tables.WEATHER_DOC_SCHEMA)


def stream_rule_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Rule pass/fail counts observed while both raw trip tables are validated as streams.

    They are the same counts a batch pass computes over all conformed rows.
    """
    session.prepare(spark)
    root = session.work_folder(spark, "stream", uuid.uuid4().hex[:8])
    stream_silver_trips(spark, landing, root)
    return Warehouse(spark, root).read("rule_metrics")
