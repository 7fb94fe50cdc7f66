"""Whole runs: stored state, the second run, restart after a stop, and the streaming loads."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.jobs import checks, streams, warehouse
from starmart.plans.build import WarehouseRun
from starmart.sources import (
    StateLocation,
    discard_work_dir,
    first_delivery,
    new_work_dir,
    read_source,
    second_delivery,
    shared_root,
)
from starmart.streaming import StreamingCustomerHistory, streaming_revenue_by_region


def _counts(df):
    return {r.relation: r.row_count for r in df.collect()}


def test_build_then_incremental_matches_relation_jobs(spark, sf0001):
    first_dir = new_work_dir(spark, "test-state")
    first = _counts(WarehouseRun(spark, first_delivery(sf0001), first_dir).run())
    assert first["fact_sales"] == warehouse.fact_sales_initial(spark, sf0001).count()
    assert first["fact_orders"] == warehouse.fact_orders_initial(spark, sf0001).count()
    assert first["customer_history"] == warehouse.customer_history_initial(spark, sf0001).count()

    second_dir = new_work_dir(spark, "test-state")
    second = _counts(WarehouseRun(spark, second_delivery(sf0001), second_dir, previous=first_dir).run())
    expected_sales = warehouse.fact_sales_incremental(spark, sf0001)
    stored_sales = StateLocation(second_dir).read(spark, "fact_sales")
    assert second["fact_sales"] == expected_sales.count()
    assert stored_sales.drop("updated_at").exceptAll(expected_sales.drop("updated_at")).count() == 0
    assert second["dim_date"] == stored_sales.sparkSession.read.parquet(f"{second_dir}/dim_date").count()

    # Repeating the second run from the same first-build state stores the same rows.
    again_dir = new_work_dir(spark, "test-state")
    WarehouseRun(spark, second_delivery(sf0001), again_dir, previous=first_dir).run()
    again = StateLocation(again_dir).read(spark, "fact_sales")
    assert again.exceptAll(stored_sales).count() == 0 and stored_sales.exceptAll(again).count() == 0

    report = StateLocation(second_dir).read(spark, "quality_report")
    assert report.count() == 63


def test_only_own_unfinished_folders_are_discarded(spark, tmp_path):
    with pytest.raises(ValueError, match="wasn't made here"):
        discard_work_dir(spark, str(tmp_path))
    out = new_work_dir(spark, "test-state")
    StateLocation(out).commit(spark, spark.createDataFrame([("a", 1)], "relation string, row_count long"))
    with pytest.raises(ValueError, match="is complete"):
        discard_work_dir(spark, out)
    assert tmp_path.exists() and StateLocation(out).is_committed(spark)


def test_uncommitted_state_is_not_readable(spark, sf0001):
    out = new_work_dir(spark, "test-state")
    run = WarehouseRun(spark, first_delivery(sf0001), out)
    for step in run.steps():
        if step == "customer_history":
            break
    assert not StateLocation(out).is_committed(spark)


def test_streaming_loads_equal_batch_runs(spark, sf0001):
    streamed = streams.streaming_sales_upsert(spark, sf0001)
    batch = warehouse.fact_sales_incremental(spark, sf0001).select(streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    history = streams.streaming_customer_history(spark, sf0001)
    expected = warehouse.customer_history_update(spark, sf0001).select(history.columns)
    assert history.exceptAll(expected).count() == 0 and expected.exceptAll(history).count() == 0


def test_waiting_extracts_are_applied_one_by_one_and_a_restart_repeats_none(spark, sf0001):
    runs, work = [first_delivery(sf0001), second_delivery(sf0001)], new_work_dir(spark, "test-backlog")
    waiting = StreamingCustomerHistory(spark, runs.__getitem__, work)
    for i, table in enumerate(("src_customer", "src2_customer")):
        waiting.land(read_source(spark, sf0001, "customer", table), i)
    waiting.process()
    expected = warehouse.customer_history_update(spark, sf0001)
    found = waiting.history(1).select(expected.columns)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0

    files = sorted(waiting.history(1).inputFiles())
    restarted = StreamingCustomerHistory(spark, runs.__getitem__, work)
    restarted.process()
    assert sorted(restarted.history(1).inputFiles()) == files


def test_revenue_stream_restarts_with_nothing_new(spark):
    work = new_work_dir(spark, "test-revenue")
    lines = spark.createDataFrame([("g", "1.50"), ("g", "2.00"), ("x", "9.00")], "geo_scd_key string, net_amount string")
    lines.withColumn("net_amount", F.col("net_amount").cast("decimal(18,2)")).write.parquet(f"{work}/fact")
    geo = spark.createDataFrame([("g", "ASIA")], "geo_scd_key string, region_name string")
    for _ in range(2):
        row = streaming_revenue_by_region(spark, f"{work}/fact", geo, work).collect()
        assert [(r.region_name, float(r.revenue), r.lines) for r in row] == [("ASIA", 3.5, 2)]


def test_streaming_revenue_equals_batch_aggregate(spark, sf0001):
    streamed = {r.region_name: (r.revenue, r.lines) for r in streams.streaming_revenue_by_region(spark, sf0001).collect()}
    fact = warehouse.fact_sales_incremental(spark, sf0001)
    geo = warehouse.dim_geography(spark, sf0001).select("geo_scd_key", "region_name")
    batch = fact.join(geo, "geo_scd_key").groupBy("region_name").agg(F.sum("net_amount"), F.count(F.lit(1))).collect()
    assert streamed == {r[0]: (r[1], r[2]) for r in batch}


def test_history_laws_after_second_run(spark, sf0001):
    assert checks.multiple_current_versions(spark, sf0001).count() == 0
    assert checks.history_interval_overlaps(spark, sf0001).count() == 0
