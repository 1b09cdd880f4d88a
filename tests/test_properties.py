"""Property tests over generated trip rows (all made up for the tests)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cordon.functions.numeric import round_half_up
from cordon.operators import quality
from cordon.operators.conform import conform_hvfhv
from tests.test_boundaries import HV_SCHEMA, T0, hv_row

seconds = st.one_of(st.none(), st.sampled_from([-5, 0, 59, 60, 61, 600, 21599, 21600, 21601, 40000]))
miles = st.one_of(st.none(), st.sampled_from([-0.1, 0.0, 0.5, 199.9, 200.0, 200.1, 1e4]))
offsets = st.one_of(st.none(), st.integers(min_value=-120, max_value=3600))
row = st.tuples(seconds, miles, offsets)


def _expected_reasons(trip_time, trip_miles, offset):
    reasons = []
    if offset is None or not offset > 0:
        reasons.append("dropoff_after_pickup")
    if trip_time is None or not 60 <= trip_time <= 21600:
        reasons.append("duration_1_to_360_min")
    if trip_miles is None or not 0 <= trip_miles <= 200:
        reasons.append("distance_0_to_200_mi")
    return reasons


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_validation_split_is_exact(spark, rows):
    raw = [
        hv_row(trip_time=t, trip_miles=m,
               dropoff_datetime=None if o is None else T0 + dt.timedelta(seconds=o), base_passenger_fare=float(i))
        for i, (t, m, o) in enumerate(rows)
    ]
    conformed = conform_hvfhv(spark.createDataFrame(raw, HV_SCHEMA))
    got = {r.passenger_fare: r for r in quality.validate_trips(conformed).collect()}
    for i, (t, m, o) in enumerate(rows):
        want = _expected_reasons(t, m, o)
        r = got[float(i)]
        assert list(r.quarantine_reasons) == want
        assert r._status == ("clean" if not want else "quarantine")
    assert quality.clean_trips(conformed).count() == sum(1 for t, m, o in rows if not _expected_reasons(t, m, o))
    assert quality.quarantine_trips(conformed).count() == sum(1 for t, m, o in rows if _expected_reasons(t, m, o))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30),
       st.integers(min_value=0, max_value=4))
def test_rounding_is_half_up_on_shortest_text(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_up(F.col("v"), digits).alias("r")).collect()]
    for v, g in zip(values, got):
        want = float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
        assert g == want, (v, digits, g, want)
