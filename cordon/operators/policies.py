"""Row filters, column masks and column tags for per-reader extracts of the marts.

A reader's rights come from the entitlements table: rows of (user_email, scope_value,
can_see_sensitive). A mart row is visible when one of the reader's rows has scope ``*`` or the
row's platform code; money columns are visible when one of the reader's rows has the
sensitive flag set (a NULL flag is not set). The e-mail must match exactly.

Filters and masks are written as subqueries over the reader's entitlement rows, so Catalyst
turns them into an existence join against a tiny broadcast side and a once-evaluated scalar.
A filter never adds or repeats rows, and masks apply before any aggregation by the reader.

These policies shape extracts; they are not a security boundary for readers with file access.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import DEFAULT
from cordon.operators.joins import small_side

WILDCARD = "*"

# Allowed tags: sensitivity (financial, restricted, location) and access_scope (partner).
ALLOWED_TAGS = {"sensitivity": ("financial", "restricted", "location"), "access_scope": ("partner",)}

# Tags on the marts: partner-scoped platform codes and financial money columns. The daily
# platform mart carries direct policies instead, since a column may not have both.
MART_TAGS = {
    "gold_daily_segment": {
        "platform_code": ("access_scope", "partner"),
        "total_driver_pay": ("sensitivity", "financial"),
    },
    "gold_fee_summary": {
        "platform_code": ("access_scope", "partner"),
        "total_driver_pay": ("sensitivity", "financial"),
        "avg_driver_share": ("sensitivity", "financial"),
    },
    "gold_wait_times": {"platform_code": ("access_scope", "partner")},
    "gold_wait_era": {"platform_code": ("access_scope", "partner")},
}

# Direct policies of the daily platform mart: row filter on the platform code, masked money.
PLATFORM_DAILY_SCOPE = "platform_code"
PLATFORM_DAILY_MASKED = ("total_driver_pay", "avg_driver_share")
DIRECT_RULES = {"gold_platform_daily": (PLATFORM_DAILY_SCOPE, *PLATFORM_DAILY_MASKED)}


def user_rows(entitlements: DataFrame, user: str) -> DataFrame:
    """The reader's own entitlement rows (exact e-mail match), broadcast after a size check."""
    mine = entitlements.filter(F.col("user_email") == F.lit(user)).select("scope_value", "can_see_sensitive")
    return small_side(mine, DEFAULT.broadcast_max_rows)


def row_visible(scope_col: str, mine: DataFrame) -> Column:
    """TRUE when the reader holds ``*`` or the row's scope value."""
    wildcard = mine.filter(F.col("scope_value") == WILDCARD).exists()
    scoped = mine.filter(F.col("scope_value") == F.col(scope_col).outer()).exists()
    return wildcard | scoped


def money_visible(mine: DataFrame) -> Column:
    """TRUE when any of the reader's rows carries the sensitive right."""
    return mine.filter(F.col("can_see_sensitive")).exists()


def row_filter(df: DataFrame, scope_col: str, entitlements: DataFrame, user: str) -> DataFrame:
    """Rows of ``df`` the reader may see; an unknown reader sees nothing."""
    return df.filter(row_visible(scope_col, user_rows(entitlements, user)))


def mask_columns(df: DataFrame, cols: Iterable[str], entitlements: DataFrame, user: str) -> DataFrame:
    """``cols`` set to NULL unless the reader may see money."""
    visible = money_visible(user_rows(entitlements, user))
    masked = set(cols)
    return df.select(*[F.when(visible, F.col(c)).alias(c) if c in masked else F.col(c) for c in df.columns])


def govern(df: DataFrame, scope_cols: Sequence[str], masked_cols: Sequence[str], entitlements: DataFrame,
           user: str) -> DataFrame:
    """Row filter on each scope column, then masks on the money columns."""
    mine = user_rows(entitlements, user)
    out = df
    for scope in scope_cols:
        out = out.filter(row_visible(scope, mine))
    if masked_cols:
        visible = money_visible(mine)
        masked = set(masked_cols)
        out = out.select(*[F.when(visible, F.col(c)).alias(c) if c in masked else F.col(c) for c in out.columns])
    return out


def governed_platform_daily(mart: DataFrame, entitlements: DataFrame, user: str) -> DataFrame:
    """The daily platform mart as the reader sees it (direct filter and masks)."""
    return govern(mart, [PLATFORM_DAILY_SCOPE], list(PLATFORM_DAILY_MASKED), entitlements, user)


# ---- tags -------------------------------------------------------------------------------------


def tag_columns(df: DataFrame, tags: dict[str, tuple[str, str]], direct: Iterable[str] = ()) -> DataFrame:
    """``df`` with each tag stored in its column's metadata under ``tags``.

    Columns in ``direct`` have a rule of their own already. A tag would add a second one, so it is refused.
    """
    for column, (name, value) in tags.items():
        if column in direct:
            raise ValueError(f"column {column} has a direct rule, so it can't have the tag {name}={value} too")
        if value not in ALLOWED_TAGS.get(name, ()):
            raise ValueError(f"tag {name}={value} is not allowed")
        if column in df.columns:
            meta = dict(df.schema[column].metadata)
            meta.setdefault("tags", {})
            meta["tags"] = {**meta["tags"], name: value}
            df = df.withMetadata(column, meta)
    return df


def column_tags(spark: SparkSession, tags: dict[str, dict[str, tuple[str, str]]] = MART_TAGS) -> DataFrame:
    """The tag listing: ``table_name, column_name, tag_name, tag_value``."""
    rows = [(t, c, n, v) for t, cols in tags.items() for c, (n, v) in cols.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, tag_name string, tag_value string")


def apply_tag_policies(df: DataFrame, entitlements: DataFrame, user: str) -> DataFrame:
    """Policies driven by column tags: partner-scoped columns filter rows, financial ones are masked.

    Works for any tagged table, present or future, because it reads the tags from the schema.
    """
    return govern(df, _tagged(df, "access_scope", "partner"), _tagged(df, "sensitivity", "financial"), entitlements, user)


def _tagged(df: DataFrame, name: str, value: str) -> list[str]:
    return [f.name for f in df.schema.fields if f.metadata.get("tags", {}).get(name) == value]


def for_every_reader(df: DataFrame, entitlements: DataFrame) -> DataFrame:
    """What every entitled reader sees of a tagged table with one partner-scoped column: ``user_email``, then its columns.

    All readers are served by one join. A reader's rights are combined first, and a wildcard
    replaces their other scopes, so a row reaches a reader once however many rows entitle them.
    """
    (scope,), masked = _tagged(df, "access_scope", "partner"), _tagged(df, "sensitivity", "financial")
    wildcard = F.col("scope_value") == WILDCARD
    readers = entitlements.groupBy("user_email").agg(
        F.max(F.coalesce("can_see_sensitive", F.lit(False))).alias("_money"), F.max(F.coalesce(wildcard, F.lit(False))).alias("_all"))
    rights = entitlements.select("user_email", "scope_value").distinct().join(readers, "user_email").where(~F.col("_all") | wildcard)
    offered = df.withColumn("scope_value", F.explode(F.array(F.lit(WILDCARD), F.col(scope))))
    return offered.join(rights, "scope_value").select(
        "user_email", *[F.when(F.col("_money"), F.col(c)).alias(c) if c in masked else F.col(c) for c in df.columns])


def reader_access(daily: DataFrame, fees: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Trips, driver pay and greatest driver share that each reader gets per platform and fee era, from both tagged marts."""
    none = F.lit(None)
    trips = for_every_reader(daily, entitlements).withColumn("avg_driver_share", none.cast("double"))
    shares = for_every_reader(fees, entitlements).withColumns({"trips": none.cast("bigint"), "total_driver_pay": none.cast("double")})
    columns = ["user_email", "platform_code", "fee_era", "trips", "total_driver_pay", "avg_driver_share"]
    return trips.select(columns).unionByName(shares.select(columns)).groupBy(*columns[:3]).agg(
        F.sum("trips").alias("trips"), F.sum("total_driver_pay").alias("driver_pay"), F.max("avg_driver_share").alias("max_driver_share"))


def governed_rollup(governed: DataFrame, key: str, measures: dict[str, tuple[str, str]]) -> DataFrame:
    """A reader's own aggregation of a governed mart; masked values stay NULL in sums.

    ``measures`` maps output name to (function, column); ``days`` style counts use ``count``.
    """
    funcs = {"sum": F.sum, "max": F.max, "count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c)}
    aggs = [funcs[fn](col).alias(name) for name, (fn, col) in measures.items()]
    return governed.groupBy(key).agg(*aggs).orderBy(F.col(key).asc_nulls_first())


# ---- entitlement changes ----------------------------------------------------------------------


def seed_entitlement(entitlements: DataFrame, user: str) -> DataFrame:
    """Add (user, '*', true) only when the user has no entitlement row."""
    spark = entitlements.sparkSession
    candidate = spark.createDataFrame([(user, WILDCARD, True)], "user_email string, scope_value string, "
                                                                "can_see_sensitive boolean")
    existing = entitlements.select("user_email").filter(F.col("user_email") == F.lit(user))
    new = candidate.join(existing, "user_email", "left_anti")
    return entitlements.select("user_email", "scope_value", "can_see_sensitive").unionByName(new)


def update_entitlement(entitlements: DataFrame, user: str, scope: str, sensitive: bool) -> DataFrame:
    """Set scope and flag on every row of ``user``; other rows and the row count are unchanged."""
    mine = F.col("user_email") == F.lit(user)
    return entitlements.select(
        "user_email",
        F.when(mine, F.lit(scope)).otherwise(F.col("scope_value")).alias("scope_value"),
        F.when(mine, F.lit(sensitive)).otherwise(F.col("can_see_sensitive")).alias("can_see_sensitive"),
    )
