"""Incremental ingestion of landed files into Bronze tables, each file exactly once.

Every ingest is a Structured Streaming query with a checkpoint, run with ``availableNow``: it
processes every file not yet committed, then stops. The checkpoint records which files were
processed. Trip files may differ in their columns, so their stream carries file names, and each
batch reads its files group by group, fits them to one schema and replaces its own folder of the
table. A re-run, or a restart after a crash at any point, thus adds no row.

Bronze keeps rows as delivered, plus lineage: ``_source_file`` (the file's base name) and
``_ingest_ts`` (when the batch ran). What does not fit its column stands beside it in
``_rescued_data``.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, TimestampType

from cordon.sources.schema import RESCUED, rescue_mismatches
from cordon.sources.storage import table_exists

# One fetched weather document: header fields first, the results array last.
WEATHER_DOC_FIELDS = ("station", "start", "end", "fetched_at")
LINEAGE = ("_source_file", "_ingest_ts")
# One row per ingested file: how many rows it brought, and the columns of its batch as JSON.
RECORD = "source_file string, rows bigint, schema string, batch bigint"


def add_lineage(df: DataFrame) -> DataFrame:
    """``_source_file`` (base name of the file a row came from) and ``_ingest_ts``.

    Rows of a table that already names each row's delivered file in ``source_file`` keep that
    name; the table's own landing time gives way to the new one.
    """
    delivered = F.col("source_file") if "source_file" in df.columns else F.col("_metadata.file_name")
    marked = df.withColumn("_source_file", delivered).withColumn("_ingest_ts", F.current_timestamp())
    return marked.drop("source_file", "ingest_ts")


# In each line a type holds every value of the types before it.
WIDENING = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)


def wider_type(known: DataType, found: DataType) -> DataType:
    """The one of two types that holds the values of both; ``known`` where neither does.

    A file that cannot be read in the type chosen stops the ingest with an error.
    """
    names = known.simpleString(), found.simpleString()
    for line in WIDENING:
        if set(names) <= set(line):
            return max(known, found, key=lambda t: line.index(t.simpleString()))
    return known


def union_schema(known: StructType, found: StructType) -> StructType:
    """Every column of both schemas, in the wider of its types.

    A column that ``known`` spells in another case adds nothing: it is a misfit, not a new column.
    """
    types = {f.name: f.dataType for f in known}
    spelled = {name.lower() for name in types}
    for f in found:
        if f.name in types:
            types[f.name] = wider_type(types[f.name], f.dataType)
        elif f.name.lower() not in spelled:
            types[f.name] = f.dataType
            spelled.add(f.name.lower())
    return StructType([StructField(name, kind) for name, kind in types.items()])


def same_shape(spark: SparkSession, files: list[str]) -> list[tuple[list[str], StructType]]:
    """``files`` in groups that Spark can read with one schema each, from their footers alone.

    Spark merges footers in parallel but refuses files that disagree on a type. The list is then
    halved until each part agrees.
    """
    try:
        return [(files, spark.read.option("mergeSchema", "true").parquet(*files).schema)]
    except Py4JJavaError as err:  # Spark has no Python class for this error
        if len(files) == 1 or "CANNOT_MERGE" not in str(err):
            raise
    half = len(files) // 2
    return same_shape(spark, files[:half]) + same_shape(spark, files[half:])


def recorded_schema(spark: SparkSession, record: str) -> StructType | None:
    """The union of the columns of every batch so far, in their order of arrival; None before the first."""
    if not table_exists(spark, record):
        return None
    united = StructType()
    rows = spark.read.schema(RECORD).parquet(record).groupBy("schema").agg(F.min("batch").alias("batch"))
    for row in rows.orderBy("batch", "schema").collect():  # one row per different schema
        united = union_schema(united, StructType.fromJson(json.loads(row.schema)))
    return united


def declared_first(known: StructType | None, *found: StructType) -> StructType:
    """Declared columns in their types, then any others in the widest type that they arrive in."""
    declared = {f.name.lower() for f in known or ()}
    others = StructType()
    for schema in found:
        others = union_schema(others, StructType([f for f in schema if f.name.lower() not in declared]))
    return StructType([*(known or ()), *others])


def _replace_batch(rows: DataFrame, target: str, by: str) -> None:
    """Write a batch into its own folder of ``target``, in place of what a failed attempt may have left."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy(by).parquet(target)


def land_files(files: DataFrame, batch: int, target: str, record: str, known: StructType | None) -> None:
    """Add the Parquet files named in ``files`` (path, at) to ``target``, each row in the table's columns."""
    spark = files.sparkSession  # the stream's own session
    spark.conf.set("spark.sql.caseSensitive", "true")
    landed = sorted(files.collect())  # names of new files only
    if not landed:
        return
    shapes = same_shape(spark, [f.path for f in landed])
    contract = declared_first(known, recorded_schema(spark, record) or StructType(), *[schema for _, schema in shapes])
    fitted = None
    for paths, schema in shapes:
        rows = add_lineage(spark.read.schema(schema).parquet(*paths)).withColumn("_ingest_ts", F.timestamp_micros(F.lit(landed[0].at)))
        delivered = StructType([f for f in contract if f.name in rows.columns and f.name not in (*LINEAGE, RESCUED)])
        part = rescue_mismatches(rows, delivered, keep=LINEAGE)
        fitted = part if fitted is None else fitted.unionByName(part, allowMissingColumns=True)
    _replace_batch(fitted, target, "_ingest_ts")
    stored = spark.read.schema(fitted.schema).parquet(target).where(F.col("_ingest_ts") == F.timestamp_micros(F.lit(landed[0].at)))
    counts = stored.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("rows"), F.count(RESCUED).alias("rescued")).collect()  # one row per file
    columns = [f for f in fitted.schema if f.name not in LINEAGE and (f.name != RESCUED or any(r.rescued for r in counts))]
    made = StructType(columns).json()
    _replace_batch(spark.createDataFrame([(r.source_file, r.rows, made, batch) for r in counts], RECORD), record, "batch")


def run_available(df: DataFrame, target: str, checkpoint: str, query_name: str | None = None,
                  partition_by: tuple[str, ...] = ()) -> list[dict]:
    """Write a streaming frame to a Parquet table until no input is left; returns the run's progress.

    The file sink commits each batch in its own log; readers of ``target`` see only committed
    files, so a failed batch leaves nothing behind. No limit on files is set, so a run is one
    batch (two after a crash), however much has landed.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return list(q.recentProgress or [])


def ingest_parquet(spark: SparkSession, pattern: str, target: str, checkpoint: str,
                   known: StructType | None = None) -> StructType | None:
    """Append every new Parquet file matching ``pattern`` to ``target``, with lineage; returns its columns so far.

    Columns may come, go and change from file to file. The table has every column that any file
    brought, in the type that ``known`` declares or else the widest delivered; rows of files without
    it read NULL. A value that its column cannot hold, and a column whose name differs from the
    table's in case only, go to ``_rescued_data``, a column that appears with the first of them.
    Read ``target`` with :func:`read_ingested`. While no file has landed nothing runs.
    """
    record = f"{checkpoint}_schema"
    if table_exists(spark, pattern):
        listed = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
        # The content is never read. A batch that is repeated after a failure keeps its time.
        files = listed.load(pattern).select("path", F.unix_micros(F.current_timestamp()).alias("at"))
        query = (files.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
                 .foreachBatch(lambda new, batch: land_files(new, batch, target, record, known)).start())
        query.awaitTermination()
    return recorded_schema(spark, record)


def read_ingested(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """A table filled by :func:`ingest_parquet` with every column that any of its files has."""
    schema = recorded_schema(spark, f"{checkpoint}_schema")
    lineage = [StructField("_source_file", StringType()), StructField("_ingest_ts", TimestampType())]
    return spark.read.schema(StructType([*schema, *lineage])).parquet(target)


def ingested_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(source_file, rows) of every file ingested so far, counted once when it landed."""
    return spark.read.schema(RECORD).parquet(f"{checkpoint}_schema").groupBy("source_file").agg(F.sum("rows").alias("rows"))


def _results_text(doc: Column, valid: Column) -> Column:
    """The raw text after ``"results":``; a complete document also loses its closing brace."""
    tail = F.regexp_extract(doc, r'"results"\s*:\s*([\s\S]*)$', 1)
    return F.when(valid, F.regexp_replace(tail, r"\s*\}\s*$", "")).otherwise(tail)


def parse_weather_documents(docs: DataFrame) -> DataFrame:
    """Whole-file text rows (``value``) to the Bronze weather columns.

    Header fields are parsed as JSON text; ``results`` is kept exactly as it arrived, byte for
    byte, including a truncated or empty array. A document that is not valid JSON never fails
    the job: its header is read from the part before ``results``.
    """
    doc = F.col("value")
    valid = F.try_parse_json(doc).isNotNull()
    header_text = F.regexp_replace(doc, r',?\s*"results"\s*:[\s\S]*$', "}")
    header_schema = StructType([StructField(n, StringType()) for n in WEATHER_DOC_FIELDS])
    header = F.from_json(header_text, header_schema)
    return docs.select(
        *[header[n].alias(n) for n in WEATHER_DOC_FIELDS],
        _results_text(doc, valid).alias("results"),
        F.col("_metadata.file_name").alias("_source_file"),
        F.current_timestamp().alias("_ingest_ts"),
    )


def ingest_json_documents(spark: SparkSession, pattern: str, target: str, checkpoint: str) -> None:
    """Append every new JSON document file (one document per file) to ``target``."""
    stream = spark.readStream.format("text").option("wholetext", "true").load(pattern)
    run_available(parse_weather_documents(stream), target, checkpoint)


def read_csv_files(spark: SparkSession, pattern: str) -> DataFrame | None:
    """Rows of CSV files (header, inferred types) with their file's name in ``source_file``; None without a file."""
    try:
        rows = spark.read.option("header", "true").option("inferSchema", "true").csv(pattern)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows.withColumn("source_file", F.col("_metadata.file_name"))


def load_once(rows: DataFrame, target: str, staging: str) -> int:
    """Append the rows of files (named by ``source_file``) that were never loaded before.

    Returns the number of rows inserted; a re-run inserts 0. Already loaded names come from the
    target itself. New rows are first written to ``staging`` (a fresh folder), so the count
    reported is exactly what is appended even if another file lands meanwhile.
    """
    spark = rows.sparkSession
    if table_exists(spark, target):
        loaded = spark.read.parquet(target).select(F.col("source_file").alias("_loaded")).distinct()
        rows = rows.join(loaded, F.col("source_file").eqNullSafe(F.col("_loaded")), "left_anti")
    rows.write.parquet(staging)
    staged = spark.read.parquet(staging)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(target)
    return n
