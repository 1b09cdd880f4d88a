"""The business key of a trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cordon.config import TRIP_KEY


def row_key(cols: Sequence[str] = TRIP_KEY) -> Column:
    """Lowercase hex SHA-256 of the key columns as text, joined by '|', NULL parts skipped.

    Skipping NULLs means (NULL, 5) and (5, NULL) hash alike; de-duplication therefore groups
    on the typed key columns themselves and uses this hash only as a stable label.
    """
    return F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]), 256)
