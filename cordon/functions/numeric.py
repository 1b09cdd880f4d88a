"""Rounding and ratios with the conventions the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round half up on the value's shortest decimal form (``round(0.285, 2)`` is 0.29)."""
    return F.round(c, digits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def pct_change(after: Column, before: Column) -> Column:
    """100 x (after / before - 1); NULL when either side is NULL or ``before`` is 0."""
    return (ratio(after, before) - F.lit(1.0)) * F.lit(100.0)
