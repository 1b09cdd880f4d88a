"""Access to the raw tables of a landing root.

A landing root holds one Parquet table per name (``<root>/<name>.parquet``, a file or a folder
of part files). Trip tables carry their landed file name in ``source_file`` and the landing
instant in ``ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

FHVHV = "fhvhv_trips"
YELLOW = "yellow_trips"
ZONES = "taxi_zones"
WEATHER_DOCS = "weather_docs"
WEATHER_WIDE = "weather_wide"
LANDED_FILES = "landed_files"
FILE_MANIFEST = "file_manifest"
RECONCILIATION = "reconciliation"
RELEASE_LOG = "release_log"
ENTITLEMENTS = "entitlements"


# Declared column types of delivered trip files (the widest type each column arrives in), so
# files that disagree, such as an int and a bigint duration, are still read into one type.
_TYPES = {"string": StringType(), "ntz": TimestampNTZType(), "int": IntegerType(), "bigint": LongType(),
          "double": DoubleType()}


def _declared(*columns: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind]) for name, kind in columns])


HVFHV_FILE_SCHEMA = _declared(
    ("hvfhs_license_num", "string"), ("dispatching_base_num", "string"), ("request_datetime", "ntz"),
    ("on_scene_datetime", "ntz"), ("pickup_datetime", "ntz"), ("dropoff_datetime", "ntz"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("trip_miles", "double"), ("trip_time", "bigint"),
    ("base_passenger_fare", "double"), ("tips", "double"), ("driver_pay", "double"),
    ("cbd_congestion_fee", "double"),
)
YELLOW_FILE_SCHEMA = _declared(
    ("VendorID", "int"), ("tpep_pickup_datetime", "ntz"), ("tpep_dropoff_datetime", "ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("fare_amount", "double"), ("tip_amount", "double"), ("cbd_congestion_fee", "double"),
)
WEATHER_DOC_SCHEMA = _declared(*[(name, "string") for name in ("station", "start", "end", "fetched_at", "results")])


def as_declared(feed: DataFrame, schema: StructType) -> DataFrame:
    """``feed`` with every column of ``schema``; those its files were delivered without are NULL."""
    absent = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in feed.columns}
    return feed.withColumns(absent) if absent else feed


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table."""
    return spark.read.parquet(table_path(root, name))


def stream_pattern(root: str, name: str) -> str:
    """A file-stream source pattern matching exactly the table's file or folder of part files.

    File streams need a folder or a glob; a character class turns the table path into a glob
    that matches no other name, and works the same on any file system.
    """
    head, tail = table_path(root, name).rsplit(".", 1)
    return f"{head}[.]{tail}"
