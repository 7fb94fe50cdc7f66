"""Merges and monthly parts move few bytes and give the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import surrogate_key
from starmart.operators import upsert
from starmart.plans import marts
from starmart.plans.build import fact_changes
from starmart.plans.quality import quality_report
from starmart.sources import Part, StateLocation, new_work_dir


@pytest.fixture
def state(spark):
    return StateLocation(new_work_dir(spark, "test-merge"))


def test_a_large_batch_of_new_keys_leaves_the_target_unshuffled(spark, state):
    target = state.write("target", spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("k"), F.lit(1).alias("v")))
    batch = spark.range(19_990, 40_000).select(F.md5(F.col("id").cast("string")).alias("k"), F.lit(2).alias("v"))
    batch = state.write("batch", batch)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        merged = upsert(target, batch, ["k"], state.write)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        counts = {r.v: r["count"] for r in merged.groupBy("v").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert counts == {1: 19_990, 2: 20_010}


def test_lines_without_order_or_ship_date_wait(spark, state):
    day = dt.date(2024, 1, 1)
    lines = spark.createDataFrame(
        [(1, 1, day), (1, 2, None), (2, 1, day), (2, 2, day), (None, 1, day)], "order_id long, line_number long, ship_date date"
    )
    orders = spark.createDataFrame([(1,), (3,), (None,)], "order_id long")
    waiting = marts.unsettled_lines(lines, orders, state.write)
    assert waiting.columns == lines.columns
    assert {r[:2] for r in waiting.collect()} == {(1, 2), (2, 1), (2, 2), (None, 1)} and waiting.count() == 4


def test_parts_keep_hashed_and_derived_columns(spark, state):
    rows = spark.range(100).select(
        F.col("id").alias("order_id"), F.when(F.col("id") % 3 > 0, F.md5(F.col("id").cast("string"))).alias("customer_scd_key")
    )
    rows = rows.select(surrogate_key(rows, "order_id").alias("order_fact_key"), "*")
    stored = state.write_parts("fact", rows, (F.col("order_id") % 4).cast("string"), hashed=["customer_scd_key"],
                               derived={"order_fact_key": surrogate_key(rows, "order_id")})
    assert stored.dtypes == rows.dtypes
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 100


def test_unique_check_counts_hashed_and_other_text_keys(spark):
    key = "0cc175b9c0f1b6a831c399e269772661"
    keys = [key, key, key.upper(), "ab", "AB", "abc", "0abc", "x", "x", None, None]
    dim = spark.createDataFrame([(k, 1, 1, True) for k in keys], "geo_scd_key string, nation_id int, region_id int, is_current boolean")
    report = quality_report({"dim_geography": dim}, "2024-07-01 00:00:00")
    assert report.where("check_name = 'unique'").first().failures == 2


def test_keys_with_equal_hashes_replace_nothing(spark, state, monkeypatch):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7))  # every key has the same hash
    merged = upsert(target, batch, ["k"], state.write)
    assert {r.k for r in spark.read.parquet(state.relation_path("replaced_keys")).collect()} == {"b", "c"}
    assert {tuple(r) for r in merged.collect()} == {("a", 1), (None, 1), ("b", 2), ("c", 2)} and merged.count() == 4


def test_facts_are_compared_without_moving_earlier_values(spark):
    """A value that changes places with a NULL is a change."""
    schema = "id int, net_amount decimal(18,2), customer_scd_key string, geo_scd_key string, order_status string, order_priority string"

    def stored(rows):
        state, df = StateLocation(new_work_dir(spark, "test-changes")), spark.createDataFrame(rows, schema)
        for name, key in (("fact_sales", "sales_line_key"), ("fact_orders", "order_fact_key")):
            keyed = df.withColumnRenamed("id", "order_id").withColumn(key, F.md5(F.col("order_id").cast("string")))
            state.write(name, keyed.withColumn("updated_at", F.lit(len(rows))))
            state.refer(name, [Part(None, state.relation_path(name), 0)])
        return state

    customer = "0cc175b9c0f1b6a831c399e269772661"
    same = (1, None, customer, None, "A", None)
    before = stored([same, (2, None, customer, None, "A", None)])
    after = stored([same, (2, None, customer, None, None, "A"), (3, None, None, customer, "A", "A")])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = fact_changes(before, after, spark)
        plan = changes._jdf.queryExecution().executedPlan().toString()
        found = {(r.fact_name, r.order_id): r for r in changes.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(row_key" in plan and "_line_key#" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)
    assert {k: r.change for k, r in found.items()} == {
        (name, i): change for name in ("fact_sales", "fact_orders") for i, change in ((1, "same"), (2, "changed"), (3, "added"))
    }
    assert found["fact_sales", 1].customer_scd_key == customer and found["fact_sales", 1].geo_scd_key is None
