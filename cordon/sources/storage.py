"""Stored tables: replace, append and read back plain Parquet tables under one root.

There is no transactional table format here, so the rules are simple: a refresh replaces a
table by overwriting its folder with a full recomputation, an audit append adds files, and a job
never overwrites a folder that its own plan is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Warehouse:
    """A root folder holding named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table; a missing table reads as an empty frame of ``schema``."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        ranges: int | None = None,
    ) -> DataFrame:
        """Overwrite ``name`` with ``df`` (see :meth:`write`) and return the stored table read back."""
        self.write(df, name, partition_by, cluster_by, sort_by, ranges)
        return self.spark.read.parquet(self.path(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        ranges: int | None = None,
    ) -> None:
        """Overwrite ``name`` with ``df``.

        ``cluster_by`` range-partitions and sorts rows so each file covers a narrow key range and
        Parquet min/max statistics let readers skip files; trailing columns let the ranges split
        even one very busy leading value. ``ranges`` sets their number, which Spark else chooses by
        compressed bytes. ``partition_by`` writes one folder per value so
        filters on those columns prune whole folders. With ``partition_by`` alone nothing is
        shuffled: each task writes its own rows into the folders they belong to, so one busy
        value is written by many tasks rather than one. ``sort_by`` only sorts rows within the
        partitions the plan already has (no shuffle): enough for small aggregates, whose few
        output partitions adaptive execution has already coalesced.
        """
        out = df
        if cluster_by:
            out = out.repartitionByRange(*([ranges] if ranges else []), *cluster_by).sortWithinPartitions(*cluster_by)
        elif sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite").option("compression", "zstd")  # halves tables with hex keys
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
        """Append typed rows to ``name`` (created on first use) and return the appended rows."""
        rows = df if schema is None else df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        rows.write.mode("append").parquet(self.path(name))
        return rows

    def layout_stats(self, name: str) -> DataFrame:
        """File count and total bytes of a stored table, from the files' own metadata."""
        return layout_stats(self.spark, self.path(name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path`` (resolving it lists the folder only)."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        # A missing folder, or one without data files yet (such as a stream sink that has
        # committed nothing), holds no table.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134"):
            return False
        raise
    return True


def layout_stats(spark: SparkSession, path: str) -> DataFrame:
    """Number of Parquet data files under ``path`` and their total size in bytes.

    The binary-file source lists files with their sizes; the content column is never selected,
    so no file is opened.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return files.agg(
        F.count("*").cast("bigint").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")
    )
