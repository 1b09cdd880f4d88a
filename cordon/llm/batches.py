"""Small helpers for Python functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cordon import session

SLICE_ROWS = 256  # rows turned into Python objects at a time, so a batch of long texts stays small


def map_slices(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], dict[str, Iterable]]) -> DataFrame:
    """``df`` through ``work``, which turns a few hundred rows into output columns by name.

    The output may have any number of rows; its columns are Arrow arrays or sequences.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                made = work(batch.slice(start, SLICE_ROWS))
                yield pa.RecordBatch.from_arrays([_array(made[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def _array(values: Iterable, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_rows(df: DataFrame, schema: str, work: Callable[[dict[str, list]], dict[str, Iterable]]) -> DataFrame:
    """Like ``map_slices``, for work on lists of Python values by column name."""
    return map_slices(df, schema, lambda rows: work(rows.to_pydict()))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where any executor can read it."""
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
