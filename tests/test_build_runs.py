"""Build runs over arriving files, what readers get, and weather revised after a release."""

import contextlib
import datetime as dt

import pytest

from cordon.operators import policies
from cordon.plans import governance
from cordon.sources import tables
from cordon.sources.storage import Warehouse
from tests.compare import same

NOW = dt.datetime(2025, 3, 25, 12, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_readers_at_once_get_what_each_gets_alone(spark, data_dir, folder):
    root, want = f"{data_dir}/{folder}", {}
    for (user,) in tables.read_table(spark, root, tables.ENTITLEMENTS).select("user_email").distinct().collect():
        for r in governance.governed_daily_segment(spark, root, user).collect():
            out = want.setdefault((user, r.platform_code, r.fee_era), [0, None, None])
            out[0] += r.trips
            if r.total_driver_pay is not None:
                out[1] = (out[1] or 0.0) + r.total_driver_pay
        for r in governance.governed_fee_summary(spark, root, user).collect():
            out = want[user, r.platform_code, r.fee_era]
            if r.avg_driver_share is not None:
                out[2] = max(out[2] or 0.0, r.avg_driver_share)
    same(governance.reader_access_report(spark, root), ("user_email", "platform_code", "fee_era"), want)


def test_a_column_with_a_rule_of_its_own_takes_no_tag(spark):
    mart = spark.createDataFrame([("HV0003", 1.0)], "platform_code string, total_driver_pay double")
    with pytest.raises(ValueError, match="direct rule"):
        policies.tag_columns(mart, {"platform_code": ("access_scope", "partner")}, policies.DIRECT_RULES["gold_platform_daily"])
    with pytest.raises(ValueError, match="not allowed"):
        policies.tag_columns(mart, {"platform_code": ("access_scope", "everyone")})


def test_tag_listing_counts_the_values_that_policies_act_on(spark, sf001):
    listed = {(r.table_name, r.column_name): r for r in governance.column_tag_listing(spark, sf001).collect()}
    assert set(listed) == {(mart, column) for mart, tags in policies.MART_TAGS.items() for column in tags}
    fees = governance.lakehouse_for(spark, sf001).table("gold_fee_summary").collect()
    pay = listed["gold_fee_summary", "total_driver_pay"]
    assert (pay.tag_name, pay.tag_value, pay.rows) == ("sensitivity", "financial", len(fees))
    assert pay.non_null_values == sum(r.total_driver_pay is not None for r in fees)


def test_a_reader_rolls_up_only_what_they_see(spark, sf001):
    seen = governance.governed_platform_daily(spark, sf001).collect()
    want = {}
    for r in seen:
        out = want.setdefault((r.platform_code,), [0, 0, None])
        out[0] += 1
        out[1] += r.trips
    assert {r.platform_code for r in seen} == {"HV0005"} and all(r.total_driver_pay is None for r in seen)
    same(governance.governed_rollup(spark, sf001), ("platform_code",), want)


def test_stored_tables_follow_changed_input(spark, data_dir, tmp_path):
    for name in (tables.FHVHV, tables.YELLOW, tables.ZONES, tables.WEATHER_DOCS):
        rows = tables.read_table(spark, f"{data_dir}/sf0.001", name)
        Warehouse(spark, str(tmp_path)).replace(rows, f"{name}.parquet")
    before = governance.lakehouse_for(spark, str(tmp_path))
    assert governance.lakehouse_for(spark, str(tmp_path)) is before
    tables.read_table(spark, f"{data_dir}/odd", tables.YELLOW).write.mode("append").parquet(f"{tmp_path}/{tables.YELLOW}.parquet")
    assert governance.lakehouse_for(spark, str(tmp_path)) is not before
