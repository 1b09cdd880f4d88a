"""Per-reader extracts of the marts and entitlement changes, each taking ``(spark, landing)``.

The reader is a parameter; marts are always built from unfiltered, unmasked trips, and
policies apply only when a reader reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon import session
from cordon.operators import policies
from cordon.plans.lakehouse import lakehouse_for
from cordon.sources import tables
from cordon.sources.storage import Warehouse

# Reader used when none is given: a partner entitled to one platform without the money right.
DEFAULT_READER = "partner.five@example.com"
# A reader with no entitlement row yet, used by the seeding job.
NEW_READER = "new.analyst@example.com"


def _entitlements(spark: SparkSession, landing: str) -> DataFrame:
    return tables.read_table(spark, landing, tables.ENTITLEMENTS)


def _tagged(spark: SparkSession, landing: str, mart: str) -> DataFrame:
    """A mart with its column tags applied from configuration on every read."""
    return policies.tag_columns(lakehouse_for(spark, landing).table(mart), policies.MART_TAGS.get(mart, {}), policies.DIRECT_RULES.get(mart, ()))


def governed_platform_daily(spark: SparkSession, landing: str, user: str = DEFAULT_READER) -> DataFrame:
    """The daily platform mart as ``user`` sees it: own platforms only, money masked without the right."""
    mart = lakehouse_for(spark, landing).table("gold_platform_daily")
    return policies.governed_platform_daily(mart, _entitlements(spark, landing), user)


def governed_daily_segment(spark: SparkSession, landing: str, user: str = DEFAULT_READER) -> DataFrame:
    """Tag-driven policies on the daily segment mart."""
    return policies.apply_tag_policies(_tagged(spark, landing, "gold_daily_segment"), _entitlements(spark, landing), user)


def governed_fee_summary(spark: SparkSession, landing: str, user: str = DEFAULT_READER) -> DataFrame:
    """Tag-driven policies on the fee summary mart."""
    return policies.apply_tag_policies(_tagged(spark, landing, "gold_fee_summary"), _entitlements(spark, landing), user)


def governed_wait_era(spark: SparkSession, landing: str, user: str = DEFAULT_READER) -> DataFrame:
    """Visible rows of the era wait mart per platform code."""
    visible = policies.apply_tag_policies(_tagged(spark, landing, "gold_wait_era"), _entitlements(spark, landing), user)
    return visible.groupBy("platform_code").agg(F.count("*").alias("rows_visible"))


def reader_access_report(spark: SparkSession, landing: str) -> DataFrame:
    """What each entitled reader gets from the tagged marts, per platform and fee era."""
    daily, fees = (_tagged(spark, landing, mart) for mart in ("gold_daily_segment", "gold_fee_summary"))
    return policies.reader_access(daily, fees, _entitlements(spark, landing))


def governed_rollup(spark: SparkSession, landing: str, user: str = DEFAULT_READER) -> DataFrame:
    """A reader's rollup of the governed daily platform mart: days, trips and pay per platform."""
    governed = governed_platform_daily(spark, landing, user)
    return policies.governed_rollup(
        governed, "platform_code",
        {"days": ("count", "*"), "trips": ("sum", "trips"), "driver_pay": ("sum", "total_driver_pay")},
    ).select("platform_code", "days", F.col("trips").cast("bigint").alias("trips"), "driver_pay")


def column_tag_listing(spark: SparkSession, landing: str) -> DataFrame:
    """Every tagged mart column with its tag and how much data it governs.

    One row per (table, column, tag): ``rows`` in the mart and ``non_null_values`` of the
    column, counted from the stored marts with one aggregation per mart. Tags are read back
    from each mart's schema metadata after tagging, so the listing shows what policies will
    act on.
    """
    lake = lakehouse_for(spark, landing)
    parts = []
    for mart, tags in policies.MART_TAGS.items():
        tagged = policies.tag_columns(lake.table(mart), tags)
        fields = [f for f in tagged.schema.fields if f.metadata.get("tags")]
        counts = tagged.agg(F.count("*").alias("rows"), *[F.count(f.name).alias(f"n_{f.name}") for f in fields])
        for f in fields:
            for name, value in f.metadata["tags"].items():
                parts.append(counts.select(
                    F.lit(mart).alias("table_name"), F.lit(f.name).alias("column_name"),
                    F.lit(name).alias("tag_name"), F.lit(value).alias("tag_value"),
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col(f"n_{f.name}").cast("bigint").alias("non_null_values"),
                ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _snapshot(spark: SparkSession, df: DataFrame) -> DataFrame:
    wh = Warehouse(spark, session.work_folder(spark, "entitlements", uuid.uuid4().hex[:8]))
    return wh.replace(df, "entitlements")


def seed_entitlement(spark: SparkSession, landing: str, user: str = NEW_READER) -> DataFrame:
    """The entitlements snapshot after giving ``user`` full access, if they had no row."""
    session.prepare(spark)
    return _snapshot(spark, policies.seed_entitlement(_entitlements(spark, landing), user))


def update_entitlement(spark: SparkSession, landing: str, user: str = DEFAULT_READER, scope: str = "HV0003",
                       sensitive: bool = True) -> DataFrame:
    """The entitlements snapshot after setting ``user``'s scope and sensitive flag."""
    session.prepare(spark)
    return _snapshot(spark, policies.update_entitlement(_entitlements(spark, landing), user, scope, sensitive))
