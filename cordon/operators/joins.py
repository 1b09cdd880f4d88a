"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT


def small_side(df: DataFrame, max_rows: int = DEFAULT.broadcast_max_rows) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Dimension-like sides (zones, a zone list, a weather series, one reader's entitlements) are
    small by nature, but their size comes from data, so it is measured rather than assumed.
    Beyond the limit the join falls back to a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
