"""Gap-free numbering of rows within groups, robust to a group holding most of the rows.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` puts every row of a group into one
task, so one busy group (a platform with a third of all trips) becomes one huge sorted
partition. Here the work is split by key range instead:

1. Range-partition and sort by (group, order). Ranges are sampled from the data, so a busy
   group is spread over many partitions, each holding a contiguous slice of its order.
2. Within a partition, rows already sit in final order; ``monotonically_increasing_id`` gives
   each row its position there (partition index in the high bits).
3. A small table of (partition, group) -> (first position, row count) yields, per group, the
   number of its rows in earlier partitions.
4. Joining that small table back gives ``seq = position - first + 1 + rows before``.

The numbered rows and the offsets are checkpointed to the shared checkpoint folder, so the
positions are computed once and a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cordon import session
from cordon.config import DEFAULT
from cordon.operators.joins import small_side

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "seq",
    max_broadcast_rows: int = DEFAULT.broadcast_max_rows,
) -> DataFrame:
    """``df`` plus ``out`` = 1, 2, ... within each group (NULL a group of its own) by ``order``.

    ``order`` must be a total order within each group for the numbering to be deterministic.
    """
    session.checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _PART_SHIFT)
    stats = numbered.groupBy(part.alias("_part"), *[F.col(g).alias(f"_g_{g}") for g in group]).agg(
        F.min("_pos").alias("_first"), F.count("*").alias("_n")
    )
    earlier = Window.partitionBy(*[F.col(f"_g_{g}") for g in group]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        "_part", *[f"_g_{g}" for g in group], "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    ).checkpoint(eager=True)
    # At most (partitions + groups) rows: checked before it is broadcast, computed once.
    offsets = small_side(offsets, max_broadcast_rows)
    cond = part == offsets["_part"]
    for g in group:
        cond = cond & numbered[g].eqNullSafe(offsets[f"_g_{g}"])
    joined = numbered.join(offsets, cond, "inner")
    seq = (F.col("_pos") - F.col("_first") + F.lit(1) + F.col("_before")).cast("bigint")
    return joined.select(*[numbered[c] for c in df.columns], seq.alias(out))
