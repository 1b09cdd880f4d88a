"""Tables that change together, day by day, and that readers only ever see complete.

A version names the folders that make up each of its tables. A refresh writes new folders beside
those in use and publishes them with one small file at its end, so readers keep the former version
until then, and also when the refresh fails. Days that did not change stay where they are. Folders are
never overwritten or removed: whoever has an older version open can go on reading it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cordon.sources.storage import Warehouse

FOLDERS = "version int, table_name string, columns string, day date, folder string"


@dataclass(frozen=True)
class StoredTable:
    """Columns of a table and the folder of each of its days, or of all its rows under ``None``."""

    columns: StructType
    folders: dict[dt.date | None, str]


@dataclass(frozen=True)
class Version:
    """One complete state of all tables; number 0 has none."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def read(self, name: str, days: Collection[dt.date] | None = None) -> DataFrame:
        """The table ``name``, or only its rows of ``days``."""
        table = self.tables[name]
        folders = [f for day, f in table.folders.items() if days is None or day in days]
        if not folders:
            return self.spark.createDataFrame([], table.columns)
        reader = self.spark.read.schema(table.columns).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*[f"{self.root}/{name}/{f}" for f in folders]).select(*table.columns.names)

    def having(self, tables: dict[str, StoredTable]) -> Version:
        """This version with ``tables`` in place of its own, to read them before they are published."""
        return replace(self, tables=self.tables | tables)

    def days_unlike(self, other: Version, name: str) -> set[dt.date]:
        """Days of the table ``name`` that either version stores and the other does not share."""
        return {day for day, _ in self.tables[name].folders.items() ^ other.tables[name].folders.items()}


class VersionedTables:
    """The versions of the tables under ``root``. One refresh at a time may write them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.wh = spark, Warehouse(spark, root)

    def latest(self) -> Version:
        rows = self.wh.read("versions", FOLDERS)
        rows = rows.join(rows.agg(F.max("version").alias("version")), "version", "left_semi").collect()
        tables: dict[str, StoredTable] = {}
        for r in rows:
            table = tables.setdefault(r.table_name, StoredTable(StructType.fromJson(json.loads(r.columns)), {}))
            if r.folder is not None:
                table.folders[r.day] = r.folder
        return Version(self.spark, self.wh.root, rows[0].version if rows else 0, tables)

    def store(self, rows: DataFrame, name: str) -> StoredTable:
        """``rows`` as the whole table ``name`` of a version to come."""
        folder = _new_folder()
        self.wh.write(rows, f"{name}/{folder}")
        return StoredTable(rows.schema, {None: folder})

    def store_days(self, rows: DataFrame, name: str, day: str, cluster_by: Sequence[str] = ()) -> StoredTable:
        """``rows`` in a folder for each value of their date column ``day``, which may not be NULL.

        ``cluster_by`` sorts them into files as in :meth:`Warehouse.write`; without it each task writes its own rows.
        """
        folder = _new_folder()
        self.wh.write(rows, f"{name}/{folder}", partition_by=(day,), cluster_by=cluster_by)
        stored = self.spark.read.schema(rows.schema).parquet(self.wh.path(f"{name}/{folder}"))
        days = [r[day] for r in stored.select(day).distinct().collect()]
        return StoredTable(rows.schema, {d: f"{folder}/{day}={d}" for d in days})

    def publish(self, tables: dict[str, StoredTable]) -> Version:
        """Make ``tables`` the latest version: readers find it once its single file is in place."""
        version = self.latest().number + 1
        rows = [(version, name, table.columns.json(), day, folder) for name, table in tables.items()
                for day, folder in (table.folders or {None: None}).items()]
        self.wh.append(self.spark.createDataFrame(rows, FOLDERS).coalesce(1), "versions")
        return Version(self.spark, self.wh.root, version, tables)


def with_days(old: StoredTable | None, new: StoredTable, days: Collection[dt.date]) -> StoredTable:
    """``old`` with ``days`` as they are in ``new``, also where a day has no rows any more."""
    kept = {d: f for d, f in old.folders.items() if d not in days} if old else {}
    return StoredTable(new.columns, kept | {d: f for d, f in new.folders.items() if d in days})


def _new_folder() -> str:
    return f"load=at-{uuid.uuid4().hex}"
