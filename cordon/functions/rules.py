"""Row-level data-quality rules over conformed trips.

Each rule is a named predicate with an action:

* ``drop`` rules decide whether a trip is clean or quarantined. A NULL outcome fails, which makes
  clean and quarantine an exact split of the input.
* ``warn`` rules only count violations.
* ``fail`` rules abort the whole update on any violation.

Rules are plain Spark columns, so the same definitions serve batch and streaming reads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cordon.config import DEFAULT, StudyConfig


@dataclass(frozen=True)
class Rule:
    name: str
    action: str  # "drop", "warn" or "fail"
    predicate: Callable[[StudyConfig], Column]

    def holds(self, cfg: StudyConfig = DEFAULT) -> Column:
        """TRUE when the row satisfies the rule; a NULL outcome counts as a failure."""
        return F.coalesce(self.predicate(cfg), F.lit(False))


def _c(name: str) -> Column:
    return F.col(name)


# Drop rules, in declaration order (the order quarantine reasons are listed in).
DROP_RULES = (
    Rule("dropoff_after_pickup", "drop", lambda cfg: _c("dropoff_ts") > _c("pickup_ts")),
    Rule(
        "duration_1_to_360_min",
        "drop",
        lambda cfg: _c("trip_time_s").between(cfg.min_trip_seconds, cfg.max_trip_seconds),
    ),
    Rule("distance_0_to_200_mi", "drop", lambda cfg: _c("trip_miles").between(0, cfg.max_trip_miles)),
)

WARN_RULES = (
    Rule(
        "known_zones",
        "warn",
        lambda cfg: _c("pu_zone_id").between(1, 263) & _c("do_zone_id").between(1, 263),
    ),
    Rule("fare_non_negative", "warn", lambda cfg: _c("passenger_fare") >= 0),
    Rule(
        "wait_non_negative",
        "warn",
        lambda cfg: _c("request_ts").isNull() | (_c("pickup_ts") >= _c("request_ts")),
    ),
)

FAIL_RULES = (Rule("has_source_file", "fail", lambda cfg: _c("_source_file").isNotNull()),)

ALL_RULES = DROP_RULES + WARN_RULES + FAIL_RULES


def passes_drop_rules(cfg: StudyConfig = DEFAULT) -> Column:
    """TRUE exactly for rows that pass every drop rule."""
    out = F.lit(True)
    for rule in DROP_RULES:
        out = out & rule.holds(cfg)
    return out


def failed_drop_rules(cfg: StudyConfig = DEFAULT) -> Column:
    """Names of the drop rules a row fails, in declaration order."""
    return F.array_compact(F.array(*[F.when(~rule.holds(cfg), F.lit(rule.name)) for rule in DROP_RULES]))
