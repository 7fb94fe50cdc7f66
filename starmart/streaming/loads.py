"""Streaming sales upsert, streaming customer history and a continuously maintained revenue report."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import high_water_mark
from starmart.plans import marts, staging
from starmart.plans.intermediate import int_customer, int_geography
from starmart.sources import Delivery, bucket_count, in_buckets
from starmart.sources.storage import relation_writer


def land(df: DataFrame, landing: str, delivery: int) -> None:
    """Deliver rows into a landing folder as the new files of one numbered delivery (from 0, without gaps)."""
    if df.isEmpty():
        raise ValueError(f"delivery {delivery} has no rows")
    relation_writer(df).parquet(_delivery_path(landing, delivery))


def _delivery_path(root: str, delivery: int) -> str:
    return f"{root}/delivery={delivery}"


def _apply_landed(spark: SparkSession, landing: str, apply: Callable[[SparkSession, int], None], checkpoint: str) -> None:
    """Apply every delivery that has landed since the last call, one by one in order, then stop.

    Several may wait in one micro-batch. One that stops part-way is repeated from ``checkpoint``.
    """

    def handle(batch: DataFrame, _: int) -> None:
        for row in batch.select("delivery").distinct().orderBy("delivery").collect():
            apply(batch.sparkSession, row["delivery"])

    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class StreamingCustomerHistory:
    """Apply full customer extracts arriving as a stream to the type-2 history.

    Delivery ``i`` is one full extract, applied as the history run ``run_of(i)`` (its as-of time, nations and
    regions). The history after it is stored under ``delivery=i``.
    """

    def __init__(self, spark: SparkSession, run_of: Callable[[int], Delivery], work_dir: str):
        self.spark = spark
        self.run_of = run_of
        self.landing = f"{work_dir}/landing_customers"
        self.checkpoint = f"{work_dir}/checkpoint_customers"
        self.history_root = f"{work_dir}/customer_history"
        self.geography_root = f"{work_dir}/geography_history"

    def _apply(self, spark: SparkSession, delivery: int) -> None:
        run = self.run_of(delivery)
        extract = spark.read.parquet(_delivery_path(self.landing, delivery))
        nations = staging.stg_nations(staging.nation_feed(run.read(spark, "nation")))
        regions = staging.stg_regions(run.read(spark, "region"), run.as_of)
        customers = int_customer(staging.stg_customers(staging.customer_feed(extract)), nations, regions)
        prior = spark.read.parquet(_delivery_path(self.history_root, delivery - 1)) if delivery > 0 else None
        history = marts.customer_history(prior, customers, run.as_of)
        relation_writer(history, "overwrite").parquet(_delivery_path(self.history_root, delivery))
        prior_geo = spark.read.parquet(_delivery_path(self.geography_root, delivery - 1)) if delivery > 0 else None
        geo = marts.geography_history(prior_geo, int_geography(nations, regions), run.as_of)
        relation_writer(geo, "overwrite").parquet(_delivery_path(self.geography_root, delivery))

    def land(self, extract: DataFrame, delivery: int) -> None:
        """Land one full extract, to be applied by the next ``process``."""
        land(extract, self.landing, delivery)

    def process(self) -> None:
        """Apply all extracts that wait; does nothing where none does."""
        _apply_landed(self.spark, self.landing, self._apply, self.checkpoint)

    def history(self, delivery: int) -> DataFrame:
        return self.spark.read.parquet(_delivery_path(self.history_root, delivery))

    def geography(self, delivery: int) -> DataFrame:
        return self.spark.read.parquet(_delivery_path(self.geography_root, delivery))


class StreamingSalesLoad:
    """Upsert line deliveries arriving as a file stream into the stored sales fact.

    Delivery ``i`` is applied like run ``i`` of the incremental sales load: of the lines delivered so far, those past
    the stored fact's high-water mark are staged, joined to the orders and customer versions of ``run_of(i)`` and
    upserted by line key. The fact after it is stored under ``delivery=i``.
    """

    def __init__(self, spark: SparkSession, run_of: Callable[[int], Delivery], work_dir: str):
        self.spark = spark
        self.run_of = run_of
        self.landing = f"{work_dir}/landing_lines"
        self.checkpoint = f"{work_dir}/checkpoint_lines"
        self.batch_root = f"{work_dir}/sales_batches"
        self.fact_root = f"{work_dir}/fact_sales"
        self.customers = StreamingCustomerHistory(spark, run_of, f"{work_dir}/customers")

    def _apply(self, spark: SparkSession, delivery: int) -> None:
        run = self.run_of(delivery)

        def stage(name: str, df: DataFrame) -> DataFrame:
            path = _delivery_path(f"{self.batch_root}/{name}", delivery)
            relation_writer(df, "overwrite").parquet(path)
            return spark.read.parquet(path)

        prior = spark.read.parquet(_delivery_path(self.fact_root, delivery - 1)) if delivery > 0 else None
        mark = high_water_mark(prior, marts.SALES_CURSOR) if prior is not None else None
        delivered = spark.read.parquet(self.landing).where(F.col("delivery") <= delivery).drop("delivery")
        keys = marts.customer_version_keys(self.customers.history(delivery), self.customers.geography(delivery))
        orders = marts.with_version_keys(staging.stg_orders(run.read(spark, "orders"), run.as_of), keys)
        with ExitStack() as dealt:
            if mark is None:  # every line counts, so lines and orders meet in buckets; later few lines are left to shuffle
                buckets = bucket_count(delivered)
                delivered = dealt.enter_context(in_buckets(delivered, "l_orderkey", buckets))
                orders = dealt.enter_context(in_buckets(orders.drop("comment", "clerk"), "order_id", buckets))
            lines = staging.stg_lineitems(delivered, run.as_of, shipped_after=mark)
            fact = marts.fact_sales(prior, marts.fact_sales_batch(lines, orders, run.as_of), stage=stage, mark=mark)
            relation_writer(fact, "overwrite").parquet(_delivery_path(self.fact_root, delivery))

    def land(self, lines: DataFrame, customers: DataFrame, delivery: int) -> None:
        """Land a run's customer extract and line delivery, to be applied by the next ``process``."""
        self.customers.land(customers, delivery)
        land(lines, self.landing, delivery)

    def process(self) -> None:
        """Apply all deliveries that wait; does nothing where none does."""
        self.customers.process()
        _apply_landed(self.spark, self.landing, self._apply, self.checkpoint)

    def fact(self, delivery: int) -> DataFrame:
        return self.spark.read.parquet(_delivery_path(self.fact_root, delivery))


def streaming_revenue_by_region(
    spark: SparkSession, fact_dir: str, dim_geography: DataFrame, work_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Revenue and line count per region, maintained by a streaming aggregation over fact files.

    The geography dimension is a static lookup; the running aggregate lives in the query's checkpointed
    state and each micro-batch writes the complete result. A restart with nothing new returns the last one.
    """
    schema = spark.read.parquet(fact_dir).schema
    facts = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(fact_dir)
    geo = dim_geography.select("geo_scd_key", "region_name")
    running = (
        facts.select("geo_scd_key", "net_amount")
        .join(geo, "geo_scd_key", "inner")
        .groupBy("region_name")
        .agg(F.sum("net_amount").cast("decimal(38,6)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    result_root = f"{work_dir}/revenue_by_region"

    def publish(batch: DataFrame, batch_id: int) -> None:
        relation_writer(batch, "overwrite").parquet(f"{result_root}/batch={batch_id}")

    query = (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{work_dir}/checkpoint_revenue")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    results = spark.read.parquet(result_root)
    latest = results.agg(F.max("batch")).first()[0]
    return results.where(F.col("batch") == F.lit(latest)).drop("batch")
