"""Streaming validation: Bronze trips to clean and quarantine tables, per feed.

The row logic is the batch logic (conform, lineage guard, drop rules), applied to a streaming
read of each Bronze table. Clean and quarantine rows go to one native Parquet sink partitioned
by status, with one checkpoint, so each input row is read once and lands in exactly one part
exactly once, both parts commit together, and a restart repeats nothing. Rule pass/fail counts are observed on the stream and appended to a metrics
table after each run. A row without file lineage fails the batch before anything is committed.

There is no watermark and no streaming state: de-duplication needs all history and runs in
batch afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cordon import session
from cordon.config import DEFAULT, StudyConfig
from cordon.functions.rules import ALL_RULES
from cordon.operators import quality
from cordon.streaming.ingest import run_available


def observe_rules(df: DataFrame, name: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``df`` with per-rule pass counts attached as observed metrics under ``name``."""
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count_if(r.holds(cfg)).alias(r.name) for r in ALL_RULES]
    return df.observe(name, *metrics)


def stream_feed(
    spark: SparkSession,
    service: str,
    source: str,
    schema: StructType,
    conform: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    cfg: StudyConfig = DEFAULT,
) -> list[tuple]:
    """Validate one feed incrementally into ``target``; returns metric rows
    (service, rule, action, passed, failed).

    Every new Bronze row is read once and written with its failed rule names into a table
    partitioned by status: its ``clean`` and ``quarantine`` parts commit in the same batch.
    """
    bronze = spark.readStream.schema(schema).parquet(source)
    conformed = quality.require_source_file(conform(bronze))
    observed = observe_rules(conformed, f"rules_{service}", cfg)
    with session.open_folders(spark, quality.STATUSES):
        progress = run_available(quality.validate_trips(observed, cfg), target, checkpoint,
                                 partition_by=(quality.STATUS,))
    totals = {"rows": 0, **{r.name: 0 for r in ALL_RULES}}
    for batch in progress:
        seen = (batch.get("observedMetrics") or {}).get(f"rules_{service}")
        for k in totals:
            totals[k] += int(seen[k]) if seen else 0
    rows = totals["rows"]
    return [(service, r.name, r.action, totals[r.name], rows - totals[r.name]) for r in ALL_RULES]
