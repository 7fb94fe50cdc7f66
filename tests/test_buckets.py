"""Rows in buckets by order are deduplicated, joined and rolled up where they lie."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.operators import dedupe_latest
from starmart.plans.layers import RunLayers
from starmart.sources import bucket_count, first_delivery, in_buckets, new_work_dir, write_buckets


@pytest.fixture
def shuffled_joins(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_stored_run_joins_and_rolls_up_lines_without_a_shuffle(spark, sf0001, shuffled_joins):
    stored = RunLayers(spark, first_delivery(sf0001), materialize_to=new_work_dir(spark, "test-buckets"))
    lazy = RunLayers(spark, first_delivery(sf0001))
    for name in ("int_sales", "int_orders", "stg_lineitems", "stg_orders"):
        kept, computed = getattr(stored, name), getattr(lazy, name)
        assert "Exchange" not in _plan(kept)
        assert kept.dtypes == computed.dtypes
        assert kept.exceptAll(computed).isEmpty() and computed.exceptAll(kept).isEmpty()


def test_repeated_and_null_keys_keep_one_row_each(spark, shuffled_joins):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (None, 1, "a"), (None, 1, "c"), (2, 1, None)], "k long, n int, v string")
    with in_buckets(rows, "k", 3) as dealt:
        latest = dedupe_latest(dealt, ["k", "n"], ["v"])
        assert "Exchange" not in _plan(latest)
        assert {tuple(r) for r in latest.collect()} == {(1, 1, "b"), (1, 2, "a"), (None, 1, "c"), (2, 1, None)}
        folder = Path(dealt.inputFiles()[0].removeprefix("file:")).parent
        assert folder.exists()
    assert not folder.exists()


def test_buckets_grow_with_the_rows(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    assert bucket_count(spark.range(10)) == cores
    monkeypatch.setattr("starmart.sources.buckets.ROWS_PER_BUCKET", 10)
    assert bucket_count(spark.range(1001)) == 101


def test_stored_buckets_are_plain_files(spark):
    path = new_work_dir(spark, "test-buckets")
    write_buckets(spark.range(50).withColumn("v", F.col("id") * 2), path, "id", 4)
    assert spark.read.parquet(path).where("v = 2 * id").count() == 50
