"""Profiles of the raw feeds, used to choose and justify the validation thresholds.

Each profile is a single aggregation pass: every percentage is a ``count_if`` over a named
predicate, divided by the row count at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cordon.functions.numeric import ratio, round_half_up
from cordon.sources.schema import RESCUED
from cordon.sources.tables import as_declared

# Accuracy of the quantile sketches (rank error at most count / accuracy).
QUANTILE_ACCURACY = 100_000


def _pct_profile(df: DataFrame, predicates: Sequence[tuple[str, Column, int]]) -> DataFrame:
    """One row: ``rows`` and, per (name, predicate, digits), 100 x share meeting it.

    A NULL predicate counts as not met; every share is NULL when there are no rows.
    """
    aggs = [F.count("*").alias("rows")] + [F.count_if(p).alias(f"_{n}") for n, p, _ in predicates]
    g = df.agg(*aggs)
    return g.select(
        F.col("rows").cast("bigint").alias("rows"),
        *[round_half_up(ratio(F.col(f"_{n}") * 100.0, F.col("rows")), d).alias(n) for n, _, d in predicates],
    )


def profile_hvfhv(raw: DataFrame) -> DataFrame:
    """Row count and the percentages of conditions the ride-hail rules act on."""
    c = F.col
    return _pct_profile(
        raw,
        [
            ("pct_null_request", c("request_datetime").isNull(), 3),
            ("pct_null_on_scene", c("on_scene_datetime").isNull(), 3),
            ("pct_under_60s", c("trip_time") < 60, 3),
            ("pct_over_6h", c("trip_time") > 21600, 4),
            ("pct_over_200mi", c("trip_miles") > 200, 4),
            ("pct_dropoff_not_after_pickup", c("dropoff_datetime") <= c("pickup_datetime"), 4),
            ("pct_negative_fare", c("base_passenger_fare") < 0, 4),
            ("pct_negative_wait", c("pickup_datetime") < c("request_datetime"), 4),
            ("pct_unknown_zone", c("PULocationID").isin(264, 265) | c("DOLocationID").isin(264, 265), 3),
        ],
    )


def profile_yellow(raw: DataFrame) -> DataFrame:
    """Row count and percentages of negative fares, zero distance, short trips, unknown zones and
    missing passenger counts in the taxi feed."""
    c = F.col
    return _pct_profile(
        raw,
        [
            ("pct_negative_fare", c("fare_amount") < 0, 3),
            ("pct_zero_distance", c("trip_distance") == 0, 3),
            ("pct_under_60s", F.timestamp_diff("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") < 60, 3),
            ("pct_unknown_pu_zone", c("PULocationID").isin(264, 265), 3),
            ("pct_null_passengers", c("passenger_count").isNull(), 3),
        ],
    )


def rows_per_file(raw: DataFrame, dataset: str) -> DataFrame:
    """Rows per landed file of one raw table."""
    lineage = F.col("_source_file") if "_source_file" in raw.columns else F.col("source_file")
    return raw.groupBy(lineage.alias("_source_file")).agg(F.count("*").alias("bronze_rows")).select(
        F.lit(dataset).alias("dataset"), "_source_file", "bronze_rows"
    )


def value_counts(df: DataFrame, col: str, count_name: str = "trips") -> DataFrame:
    """Rows per value of ``col`` (NULL its own value), most first."""
    return df.groupBy(col).agg(F.count("*").alias(count_name)).orderBy(F.col(count_name).desc(), F.col(col))


def column_quantiles(df: DataFrame, spec: dict[str, tuple[str, Sequence[float], str]]) -> DataFrame:
    """One row of quantile arrays: ``spec`` maps output name to (column, probabilities, type).

    Uses mergeable sketches, so the whole table is summarised in one pass with partial
    aggregation per task.
    """
    return df.agg(
        *[
            F.percentile_approx(F.col(col), list(probs), QUANTILE_ACCURACY).cast(f"array<{typ}>").alias(name)
            for name, (col, probs, typ) in spec.items()
        ]
    )


def out_of_period(raw: DataFrame, dataset: str, pickup_col: str) -> DataFrame:
    """Rows whose pickup month differs from the month in their file's name."""
    lineage = F.col("_source_file") if "_source_file" in raw.columns else F.col("source_file")
    file_month = F.regexp_extract(lineage, r"_tripdata_(\d{4}-\d{2})", 1)
    rows = raw.filter(F.col(pickup_col).isNotNull()).select(
        lineage.alias("_source_file"),
        F.date_format(F.col(pickup_col), "yyyy-MM").alias("pickup_month"),
        file_month.alias("_file_month"),
    )
    return (
        rows.filter(~F.col("pickup_month").eqNullSafe(F.col("_file_month")))
        .groupBy("_source_file", "pickup_month")
        .agg(F.count("*").alias("trips"))
        .select(F.lit(dataset).alias("dataset"), "_source_file", "pickup_month", "trips")
    )


def duplicate_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows minus distinct key tuples without a NULL part.

    Rows with a NULL key part therefore all count as duplicates (a multi-column distinct count
    skips such tuples). The distinct count is exact: the key is shuffled once, de-duplicated
    partially inside each task first.
    """
    distinct = F.count_distinct(*[F.col(k) for k in key])
    return df.agg((F.count("*") - distinct).cast("bigint").alias("duplicate_rows"))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Row count beside the number of distinct non-NULL key values."""
    return df.agg(F.count("*").alias("rows"), F.count_distinct(F.col(key)).alias("distinct_ids"))


def kept_and_rescued(stored: DataFrame, declared: StructType) -> DataFrame:
    """Per file and declared column of an ingested table: rows, values in the column, and values rescued for it.

    A value may be rescued under a name that differs from the column's in case. Kept and rescued
    values add up to those delivered.
    """
    stored = as_declared(stored, declared)
    text = F.col(RESCUED) if RESCUED in stored.columns else F.lit(None).cast("string")
    marked = stored.withColumn("_names", F.transform(F.json_object_keys(text), F.lower))
    counts = marked.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("row_count"),
        *[F.struct(F.count(f"`{name}`").alias("kept"), F.count_if(F.array_contains("_names", name.lower())).alias("rescued")).alias(f"_{i}")
          for i, name in enumerate(declared.names)])
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_{i}").alias("n")) for i, name in enumerate(declared.names)])
    return counts.select("source_file", "row_count", F.explode(columns).alias("c")).select(
        "source_file", "c.column_name", "row_count", "c.n.kept", "c.n.rescued")
