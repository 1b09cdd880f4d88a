"""Study settings shared by every job.

All dates are local wall-clock calendar days; trip timestamps carry no zone and are never
converted. The values describe the congestion-toll study: the toll began on 2025-01-05 and the
analysis covers pickups from November 2024 to February 2025.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Licence code -> platform name of the ride-hail feed. Codes not listed map to NULL.
PLATFORM_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# Columns that identify one trip. Two rows equal in all of them (NULL equal to NULL) are the same
# trip delivered twice. The hex row key hashes them in this order.
TRIP_KEY = (
    "service",
    "platform_code",
    "pickup_ts",
    "dropoff_ts",
    "pu_zone_id",
    "do_zone_id",
    "trip_miles",
    "passenger_fare",
)

# Weather elements kept in the daily weather table, in output column order.
WEATHER_ELEMENTS = ("PRCP", "SNOW", "TMAX", "TMIN")

# Canonical trip columns produced by both conformers, in order.
TRIP_COLUMNS = (
    "service",
    "platform_code",
    "platform",
    "request_ts",
    "pickup_ts",
    "dropoff_ts",
    "pu_zone_id",
    "do_zone_id",
    "trip_miles",
    "trip_time_s",
    "passenger_fare",
    "tips",
    "driver_pay",
    "cbd_congestion_fee",
    "_source_file",
    "pickup_date",
    "pickup_hour",
    "period",
    "fee_era",
    "wait_min",
    "_row_key",
)


@dataclass(frozen=True)
class Window:
    """An inclusive range of calendar days."""

    start: dt.date
    end: dt.date


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class StudyConfig:
    """Every date, threshold and name a job depends on, in one immutable object."""

    toll_start: dt.date = _d("2025-01-05")
    study: Window = Window(_d("2024-11-01"), _d("2025-02-28"))
    # Zone inference looks at the first full toll weeks onwards.
    zone_learning: Window = Window(_d("2025-01-06"), _d("2025-02-28"))
    zone_min_pickups: int = 200
    zone_min_fee_share: float = 0.90
    # Before/after windows of the demand comparison; 1-4 January lie in neither.
    before: Window = Window(_d("2024-11-01"), _d("2024-12-31"))
    after: Window = Window(_d("2025-01-05"), _d("2025-02-28"))
    # The same comparison with the holiday fortnight removed.
    before_no_holidays: Window = Window(_d("2024-11-01"), _d("2024-12-19"))
    after_no_holidays: Window = Window(_d("2025-01-06"), _d("2025-02-28"))
    weather_station: str = "USW00099901"
    wet_prcp_mm: float = 5.0
    gate_max_quarantine_pct: float = 2.0
    gate_expected_borough: str = "Manhattan"
    freshness_grace_minutes: int = 120
    # Trip validation bounds.
    min_trip_seconds: int = 60
    max_trip_seconds: int = 21600
    max_trip_miles: float = 200.0
    # Largest number of rows a side may have to be broadcast to every executor.
    broadcast_max_rows: int = 1_000_000
    platform_names: dict = field(default_factory=lambda: dict(PLATFORM_NAMES))


DEFAULT = StudyConfig()
