"""Schema contracts for delivered files: keep what does not fit instead of losing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DecimalType, IntegralType, StringType, StructType, TimestampNTZType,
)

RESCUED = "_rescued_data"


def converted_whole(value: Column, delivered: DataType, kind: DataType) -> Column:
    """``value`` of type ``delivered`` in type ``kind``, NULL where the value would lose anything.

    A value is whole if casting it back gives what was delivered. Text may spell one value in
    many ways, so it is compared as the finest type of its kind: a date as a timestamp, a whole
    or decimal number as a wide decimal.
    """
    if delivered == kind:
        return value
    if isinstance(delivered, StringType):
        exact = isinstance(kind, (IntegralType, DecimalType))
        delivered = TimestampNTZType() if isinstance(kind, DateType) else DecimalType(38, 10) if exact else kind
    converted = value.try_cast(kind)
    return F.when(converted.try_cast(delivered).eqNullSafe(value.try_cast(delivered)), converted)


def rescue_mismatches(df: DataFrame, contract: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows shaped to ``contract`` plus ``_rescued_data``, a JSON object of what did not fit.

    * A column whose name matches exactly is cast to the contract type; a non-NULL value that
      does not survive the cast whole (text that is no number, 1.7 for an integer, a time of day
      for a date) becomes NULL and its original text is rescued under the column name.
    * A column whose name matches only ignoring case is not used; its values are rescued
      under the name they arrived with. It may stand beside the column that matches exactly.
    * A column the contract does not name is rescued as text.

    ``_rescued_data`` is NULL when nothing was rescued. Columns in ``keep`` (lineage) pass
    through unchanged.
    """
    arrived = dict(reversed([(f.name, (f"_{i}", f.dataType)) for i, f in enumerate(df.schema)]))
    df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])  # names that differ in case only would clash
    declared = {f.name: f.dataType for f in contract}
    fitted = {name: converted_whole(F.col(at), kind, declared[name]) for name, (at, kind) in arrived.items() if name in declared}
    rescued = []
    for name, (at, kind) in sorted(arrived.items(), key=lambda column: int(column[1][0][1:])):
        if name not in keep and (name not in declared or kind != declared[name]):
            text = F.col(at).cast("string")
            rescued.append(F.struct(F.lit(name).alias("k"), (
                F.when(fitted[name].isNull(), text) if name in fitted else text).alias("v")))
    cols = [fitted.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in contract]
    rescued_json = F.lit(None).cast("string")
    if rescued:
        entries = F.filter(F.array(*rescued), lambda e: e["v"].isNotNull())
        rescued_json = F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries)))
    return df.select(*cols, *[F.col(arrived[k][0]).alias(k) for k in keep if k in arrived], rescued_json.alias(RESCUED))
