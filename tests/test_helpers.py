"""Helpers: side-by-side job submission and checked broadcasts."""

import contextlib
import io

import pytest

from cordon import session
from cordon.operators.joins import small_side
from cordon.plans.lakehouse import run_together


def test_run_together_returns_results_in_order_and_raises_failures():
    assert run_together([lambda: 1, lambda: 2, lambda: 3]) == [1, 2, 3]
    assert run_together([]) == []

    def boom():
        raise ValueError("job failed")

    with pytest.raises(ValueError, match="job failed"):
        run_together([lambda: 1, boom])


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_small_side_broadcasts_only_within_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        dim = spark.range(0, 10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(small_side(dim, 10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(small_side(dim, 9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffled_files_go_with_the_write_that_made_them(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllBlocks().mkString(" ").count("shuffle_")
    with session.shuffle_files_removed(spark):
        spark.range(1000).repartition(3, "id").write.parquet(f"{tmp_path}/rows")
    assert disk.getAllBlocks().mkString(" ").count("shuffle_") <= before
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 1000
