"""Published trip tables that a late file changes only on the days it touches.

A file that lands late brings trips of some days, may hold better copies of trips already
published, and may change which zones count as charged, and with them the segment of trips on any other day.
Each refresh finds those days, computes them again and publishes them together with everything it left as
it was, so the tables always equal a build from scratch on the files landed so far.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig
from cordon.operators import marts, quality
from cordon.operators.conform import conform_hvfhv, conform_yellow
from cordon.operators.dedup import deduplicate_sorted, union_services
from cordon.operators.zones import infer_toll_zones, tag_segments, zone_dimension
from cordon.plans.lakehouse import SILVER_CLUSTER, run_together
from cordon.sources.versions import StoredTable, Version, VersionedTables, with_days

CONFORM = {"hvfhv": conform_hvfhv, "yellow": conform_yellow}
GROUP = ("service_date", "service", "crz_segment")


class PublishedTrips:
    """Silver trips, the toll zone list and the trip marts under ``root``, kept in line with landed files.

    Readers take ``tables.latest()``: a complete state, the former one while a refresh runs or after it failed.
    """

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame, cfg: StudyConfig = DEFAULT):
        self.zones, self.cfg = zone_dimension(zones), cfg
        self.tables = VersionedTables(spark, root)

    def refresh(self, feeds: dict[str, DataFrame]) -> Version:
        """Publish the trips of every file in ``feeds`` that was not published before.

        ``feeds`` maps ``hvfhv`` and ``yellow`` to raw trips. A file is known by its name and taken once.
        """
        before = self.tables.latest()
        landed = before.read("landed_files") if before.tables else None
        trips = union_services(*[CONFORM[service](rows, self.cfg) for service, rows in feeds.items()])
        names = quality.require_source_file(trips).select("_source_file").distinct()
        fresh = names if landed is None else names.join(landed, "_source_file", "left_anti")
        files = [r[0] for r in fresh.collect()]
        if before.tables and not files:
            return before
        arrived = quality.clean_trips(trips.where(F.col("_source_file").isin(files)), self.cfg)
        draft, changed = self._merge(before, arrived, files)
        draft, retagged = self._learn_zones(before, draft)
        draft = self._roll_up(draft, changed | retagged)
        listing = names if landed is None else names.union(landed).distinct()
        return self.tables.publish(draft.tables | {"landed_files": self.tables.store(listing, "landed_files")})

    def _merge(self, before: Version, arrived: DataFrame, files: list[str]) -> tuple[Version, set[dt.date]]:
        """Silver trips with those that ``arrived`` from ``files``, and the days on which that changes them.

        Copies of a trip share their pickup time, and the best of all copies is the best of the
        published one and the new ones. So only published trips of the same days are read.
        """
        old = before.tables.get("silver_trips")
        if old is not None:
            arrived = arrived.unionByName(before.read("silver_trips", _days(arrived)))
        stored = self.tables.store_days(deduplicate_sorted(arrived, SILVER_CLUSTER), "silver_trips", "pickup_date")
        kept = before.having({"silver_trips": stored}).read("silver_trips").where(F.col("_source_file").isin(files))
        changed = _days(kept)
        return before.having({"silver_trips": with_days(old, stored, changed)}), changed

    def _learn_zones(self, before: Version, draft: Version) -> tuple[Version, set[dt.date]]:
        """The zone list learned anew, and the days with a trip that it moves to another segment."""
        silver = draft.read("silver_trips")
        zones = infer_toll_zones(silver, self.zones, self.cfg)
        draft = draft.having({"gold_crz_zones": self.tables.store(zones, "gold_crz_zones")})
        if not before.tables or _charged(before) == _charged(draft):
            return draft, set()
        was = tag_segments(silver, before.read("gold_crz_zones"), self.cfg).withColumnRenamed("crz_segment", "_was")
        now = tag_segments(was, draft.read("gold_crz_zones"), self.cfg)
        return draft, _days(now.where("_was <> crz_segment"))

    def _roll_up(self, draft: Version, days: Collection[dt.date]) -> Version:
        """``draft`` with ``days`` replaced in every daily mart, and the marts of longer periods rolled up again."""
        seg = segments(draft, self.cfg, days)

        def replaced(rows: dict[str, DataFrame], day: str) -> dict[str, StoredTable]:
            by_day = {name: r.repartition(max(1, len(days)), day) for name, r in rows.items()}  # a file a day, written side by side
            stored = run_together([lambda n=name, r=r: self.tables.store_days(r, n, day) for name, r in by_day.items()])
            return {name: with_days(draft.tables.get(name), new, days) for name, new in zip(rows, stored, strict=True)}

        draft = draft.having(replaced({
            "gold_segment_grain": marts.segment_grain(seg),
            "gold_wait_histograms": marts.wait_histograms(seg.where("service = 'hvfhv'")),
        }, "pickup_date"))
        grain = draft.read("gold_segment_grain", days)
        draft = draft.having(replaced({
            "gold_daily_segment": marts.daily_segment(grain),
            "gold_platform_daily": marts.platform_daily(grain),
            "gold_wait_times": marts.wait_times(draft.read("gold_wait_histograms", days)),
        }, "service_date"))
        longer = {
            "gold_fee_summary": marts.fee_summary(draft.read("gold_segment_grain")),
            "gold_wait_era": marts.wait_era(draft.read("gold_wait_histograms")),
        }
        stored = run_together([lambda n=name, r=rows: self.tables.store(r, n) for name, rows in longer.items()])
        return draft.having(dict(zip(longer, stored, strict=True)))


def segments(version: Version, cfg: StudyConfig = DEFAULT, days: Collection[dt.date] | None = None) -> DataFrame:
    """Published trips of the study window (of ``days`` only, if given) with their zone segment."""
    return tag_segments(version.read("silver_trips", days), version.read("gold_crz_zones"), cfg)


def restatement(before: Version, after: Version, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """What readers of ``before`` find changed in ``after``: trips and tips per day, service and segment.

    ``restated`` tells whether any trip of the group differs in any column. Totals come from the daily
    sums; trips are compared only on days that the two versions do not share.
    """
    days = before.days_unlike(after, "gold_segment_grain")
    sides = [segments(version, cfg, days).withColumn("_n", F.lit(n)) for version, n in ((before, -1), (after, 1))]
    rows = sides[0].unionByName(sides[1])
    unlike = rows.groupBy(*[c for c in rows.columns if c != "_n"]).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    restated = unlike.select(F.col("pickup_date").alias("service_date"), *GROUP[1:]).distinct().withColumn("_restated", F.lit(True))

    def totals(version: Version, name: str) -> DataFrame:
        grain = version.read("gold_segment_grain").withColumnRenamed("pickup_date", "service_date")
        return grain.groupBy(*GROUP).agg(F.sum("trips").alias(f"trips_{name}"), F.sum("tips_sum").alias(f"tips_{name}"))

    both = totals(before, "before").join(totals(after, "after"), list(GROUP), "full_outer").join(restated, list(GROUP), "left")
    return both.select(
        *GROUP, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trips_before", "trips_after")],
        "tips_before", "tips_after", F.coalesce("_restated", F.lit(False)).alias("restated"))


def _days(trips: DataFrame) -> set[dt.date]:
    return {r.pickup_date for r in trips.select("pickup_date").distinct().collect()}


def _charged(version: Version) -> set[int]:
    """Zones on the toll zone list, which has a row for each zone of the lookup at most."""
    return {r.zone_id for r in version.read("gold_crz_zones").where("in_crz").collect()}
