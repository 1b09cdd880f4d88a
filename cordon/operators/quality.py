"""Validation of conformed trips: clean rows, quarantine, rule metrics and the lineage guard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT, TRIP_COLUMNS, StudyConfig
from cordon.functions.rules import ALL_RULES, FAIL_RULES, failed_drop_rules, passes_drop_rules
from cordon.operators.conform import trip_columns_from_others


def clean_trips(conformed: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows passing every drop rule; a NULL rule outcome fails."""
    return conformed.filter(passes_drop_rules(cfg))


def quarantine_trips(conformed: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The exact complement of :func:`clean_trips`, with the names of the failed rules."""
    return conformed.filter(~passes_drop_rules(cfg)).withColumn("quarantine_reasons", failed_drop_rules(cfg))


# Column that splits validated rows into the clean and quarantine tables.
STATUS = "_status"
STATUSES = 2  # clean and quarantine


def validate_trips(conformed: DataFrame, cfg: StudyConfig = DEFAULT, status_col: str = STATUS) -> DataFrame:
    """Every row with its failed drop rules and a status, ``clean`` or ``quarantine``.

    :func:`clean_part` and :func:`quarantine_part` give exactly :func:`clean_trips` and
    :func:`quarantine_trips`, so both can be stored from one pass over the input. Columns that follow
    from the others are left out: they are derived on reading, and the row key alone would take more
    room than all else.
    """
    reasons = failed_drop_rules(cfg)
    return conformed.drop(*trip_columns_from_others()).select(
        "*",
        reasons.alias("quarantine_reasons"),
        F.when(passes_drop_rules(cfg), F.lit("clean")).otherwise(F.lit("quarantine")).alias(status_col),
    )


def clean_part(validated: DataFrame) -> DataFrame:
    """The clean rows of a validated table, as conformed (partition pruning on the status)."""
    return validated.filter(F.col(STATUS) == "clean").withColumns(trip_columns_from_others()).select(*TRIP_COLUMNS)


def quarantine_part(validated: DataFrame) -> DataFrame:
    """The quarantined rows of a validated table, with the failed rule names."""
    rows = validated.filter(F.col(STATUS) == "quarantine").withColumns(trip_columns_from_others())
    return rows.select(*TRIP_COLUMNS, "quarantine_reasons")


def expectation_metrics(conformed: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Passed and failed row counts per service and rule, over every conformed row.

    One aggregation pass computes all counts (partial aggregation per task, then one tiny
    shuffle per service); the result is then unpivoted to one row per rule.
    """
    aggs = [F.count("*").alias("_rows")]
    for rule in ALL_RULES:
        aggs.append(F.count_if(rule.holds(cfg)).alias(f"p__{rule.name}"))
    wide = conformed.groupBy("service").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule.name).alias("rule"),
                    F.lit(rule.action).alias("action"),
                    F.col(f"p__{rule.name}").alias("passed"),
                )
                for rule in ALL_RULES
            ]
        )
    ).alias("m")
    return wide.select("service", "_rows", stacked).select(
        "service",
        F.col("m.rule").alias("rule"),
        F.col("m.action").alias("action"),
        F.col("m.passed").cast("bigint").alias("passed"),
        (F.col("_rows") - F.col("m.passed")).cast("bigint").alias("failed"),
    )


def require_source_file(conformed: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail the job if any row lacks ``_source_file``.

    The check is a filter predicate that raises, so column pruning cannot remove it even when
    later steps select no lineage column.
    """
    out = conformed
    for rule in FAIL_RULES:
        guard = F.when(
            rule.holds(), F.lit(True)
        ).otherwise(F.raise_error(F.lit(f"expectation {rule.name} violated: a row has no file lineage")))
        out = out.filter(guard)
    return out
