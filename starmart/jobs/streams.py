"""Streaming jobs: the two line deliveries and customer extracts arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.context import TwoRuns
from starmart.sources import first_delivery, new_work_dir, read_source, second_delivery
from starmart.streaming import StreamingCustomerHistory, StreamingSalesLoad
from starmart.streaming import streaming_revenue_by_region as revenue_stream


def streaming_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact after the first and second line deliveries arrive as a file stream."""
    runs = [first_delivery(source_dir), second_delivery(source_dir)]
    load = StreamingSalesLoad(spark, runs.__getitem__, new_work_dir(spark, "stream-sales"))
    for i, (lines, customers) in enumerate([("src_lineitem", "src_customer"), ("src2_lineitem", "src2_customer")]):
        load.land(read_source(spark, source_dir, "lineitem", lines), read_source(spark, source_dir, "customer", customers), i)
        load.process()
    return load.fact(len(runs) - 1).select(
        "sales_line_key", "order_id", "line_number", "ship_date", "net_amount", "customer_scd_key", "geo_scd_key"
    )


def streaming_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history after both full customer extracts arrive as a stream."""
    runs = [first_delivery(source_dir), second_delivery(source_dir)]
    history = StreamingCustomerHistory(spark, runs.__getitem__, new_work_dir(spark, "stream-customers"))
    for i, table in enumerate(("src_customer", "src2_customer")):
        history.land(read_source(spark, source_dir, "customer", table), i)
        history.process()
    return history.history(len(runs) - 1).select("customer_id", "valid_from", "valid_to", "market_segment")


def streaming_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by region maintained over the stored second-run sales fact read as a stream."""
    runs = TwoRuns(spark, source_dir)
    fact = runs.fact_sales_2
    return revenue_stream(spark, runs.work.relation_path("fact_sales_2"), runs.dim_geography_2,
                          new_work_dir(spark, "stream-revenue"))
