"""Global de-duplication of clean trips into Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cordon.config import TRIP_COLUMNS, TRIP_KEY
from cordon.operators.conform import trip_columns_from_others

# Columns outside the key that decide which copy survives, in priority order: the earliest file
# name, then the smallest tips, driver pay, fee, request time and duration, NULLs last. Every
# other column is a function of these and the key, so the survivor is fully fixed.
SURVIVOR_ORDER = ("_source_file", "tips", "driver_pay", "cbd_congestion_fee", "request_ts", "trip_time_s")

# Copies of one key from which they are combined before a sort puts them into one task, and the
# share of rows in which such keys are looked for. Both change speed only, never results.
FREQUENT_COPIES = 100_000
SAMPLED_SHARE = 0.01

# Trips that one task sorts. So many fit into the memory of a small executor, where sorting writes nothing to
# disk. Up to STREAMED_RANGES, Spark passes rows straight to the files of their ranges; with more it
# holds them in memory first, so ranges then grow up to LARGE_RANGE trips before there are more of them.
RANGE, LARGE_RANGE, STREAMED_RANGES = 500_000, 2_000_000, 200


def union_services(*frames: DataFrame) -> DataFrame:
    """Bag union of conformed frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def deduplicate(
    trips: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    survivor_order: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """One row per key (NULL equal to NULL), keeping the first copy by ``survivor_order``.

    This is an aggregation, not a window: each task first reduces its own copies of a key
    (partial aggregation), so even a key whose copies make up a large share of all rows
    shuffles at most one row per task. The survivor is the minimum of a struct that orders
    non-NULL before NULL for each column, then carries the remaining columns along. Those that
    follow from the others, such as the long row key, are not shuffled but derived again.
    """
    derived = trip_columns_from_others() if set(TRIP_COLUMNS) <= set(trips.columns) else {}
    rest = [c for c in trips.columns if c not in key and c not in survivor_order and c not in derived]
    ordering = []
    for c in survivor_order:
        ordering += [F.col(c).isNull().alias(f"n__{c}"), F.col(c).alias(f"v__{c}")]
    carried = [F.col(c).alias(f"r__{c}") for c in rest]
    best = F.min(F.struct(*ordering, *carried)).alias("s")
    grouped = trips.groupBy(*key).agg(best)
    cols = {c: F.col(c) for c in key}
    cols.update({c: F.col(f"s.v__{c}") for c in survivor_order})
    cols.update({c: F.col(f"s.r__{c}") for c in rest})
    return grouped.select(*[col.alias(c) for c, col in cols.items()]).withColumns(derived).select(*trips.columns)


def sorted_ranges(rows: int) -> int:
    """Into how many ranges to deal ``rows`` trips so that each is sorted in memory.

    Spark would choose by compressed bytes, which say little about the memory that rows take.
    """
    return max(1, min(-(-rows // RANGE), STREAMED_RANGES), -(-rows // LARGE_RANGE))


def deduplicate_sorted(
    trips: DataFrame,
    cluster_by: Sequence[str],
    key: Sequence[str] = TRIP_KEY,
    survivor_order: Sequence[str] = SURVIVOR_ORDER,
    frequent: int = FREQUENT_COPIES,
    share: float = SAMPLED_SHARE,
) -> DataFrame:
    """The rows of :func:`deduplicate`, range-partitioned and sorted by ``cluster_by``.

    Copies of a trip agree in ``cluster_by``, which holds columns that the key fixes, so one
    shuffle brings them together and lays the rows out for readers. A key with ``frequent`` copies
    or more is combined by :func:`deduplicate` first, so that they do not meet in one task. Columns
    that follow from the others are not shuffled but derived again.
    """
    derived = {c: col for c, col in trip_columns_from_others().items() if c not in cluster_by}
    derived = derived if set(TRIP_COLUMNS) <= set(trips.columns) else {}
    rows = _combine_frequent(trips, key, survivor_order, frequent, share).drop(*derived)
    rest = [c for c in rows.columns if c not in key and c not in survivor_order and c not in cluster_by]
    copies = Window.partitionBy(*cluster_by, *[c for c in key if c not in cluster_by]).orderBy(
        *[part for c in survivor_order for part in (F.col(c).isNull(), F.col(c))], *rest)
    ranges = sorted_ranges(trips.count())
    first = rows.repartitionByRange(ranges, *cluster_by).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    zeros = {c: F.col(c) + F.lit(0.0) for c, kind in trips.dtypes if c in key and kind == "double"}  # -0.0 is 0.0
    return first.withColumns(zeros).withColumns(derived).select(*trips.columns)


def _combine_frequent(trips: DataFrame, key: Sequence[str], survivor_order: Sequence[str], frequent: int,
                      share: float) -> DataFrame:
    """``trips`` with one row left of each key that a sample finds to have ``frequent`` copies or so."""
    mark: Column = F.xxhash64(*key)
    sampled = trips.select(mark.alias("mark")).sample(share, seed=1).groupBy("mark").count()
    marks = [r.mark for r in sampled.where(F.col("count") >= max(2, frequent * share)).collect()]
    if not marks:
        return trips
    return trips.where(~mark.isin(marks)).unionByName(deduplicate(trips.where(mark.isin(marks)), key, survivor_order))
