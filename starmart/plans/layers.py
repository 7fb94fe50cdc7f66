"""All relations of one scheduled run, built lazily from one delivery.

``RunLayers`` reads each raw extract once per run and exposes every staging and intermediate
relation as a lazy DataFrame, so a job only plans what it uses and Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import intermediate, marts, staging
from starmart.sources import Delivery, bucket_count, in_buckets, write_buckets, write_relation


class RunLayers:
    """Staging and intermediate relations of one run."""

    def __init__(self, spark: SparkSession, delivery: Delivery, materialize_to: str | None = None):
        self.spark = spark
        self.delivery = delivery
        self.as_of = delivery.as_of
        self.materialize_to = materialize_to

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        """Store a relation that several consumers read once per run, and read it back.

        Staged relations feed the histories, both facts and the quality report; storing them once cuts
        the lineage and saves recomputing their dedupe windows for every consumer.
        """
        if self.materialize_to is None:
            return df
        return write_relation(df, f"{self.materialize_to.rstrip('/')}/{name}")

    @cached_property
    def buckets(self) -> int:
        return bucket_count(self.raw("lineitem"))

    @property
    def full_buckets(self) -> bool:
        """Whether there are more buckets than cores, so that each holds about as many lines as it may."""
        return self.buckets > self.spark.sparkContext.defaultParallelism

    def _kept_by_order(self, name: str, kind: str, raw_key: str, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """Stage an extract and store it in buckets by order, where it is stored at all.

        The raw rows are dealt over the buckets once. The dedupe and all later joins and rollups by order read them there.
        """
        if self.materialize_to is None:
            return stage(self.raw(kind), self.as_of)
        with in_buckets(self.raw(kind), raw_key, self.buckets) as dealt:
            return write_buckets(stage(dealt, self.as_of), f"{self.materialize_to.rstrip('/')}/{name}", "order_id", self.buckets)

    def keyed_orders(self, keys: DataFrame) -> DataFrame:
        """Orders with the version keys of their customers, which both facts take; ``keys`` has a row per customer."""
        orders = marts.with_version_keys(self.stg_orders, keys)
        if self.materialize_to is None:
            return orders
        used = orders.drop("clerk", "ship_priority", "comment")
        return write_buckets(used, f"{self.materialize_to.rstrip('/')}/keyed_orders", "order_id", self.buckets)

    def raw(self, kind: str) -> DataFrame:
        return self.delivery.read(self.spark, kind)

    @cached_property
    def customer_feed(self) -> DataFrame:
        return staging.customer_feed(self.raw("customer"))

    @cached_property
    def nation_feed(self) -> DataFrame:
        return staging.nation_feed(self.raw("nation"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._kept("stg_customers", staging.stg_customers(self.customer_feed))

    @cached_property
    def stg_nations(self) -> DataFrame:
        return staging.stg_nations(self.nation_feed)

    @cached_property
    def stg_regions(self) -> DataFrame:
        return staging.stg_regions(self.raw("region"), self.as_of)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._kept_by_order("stg_orders", "orders", "o_orderkey", staging.stg_orders)

    @cached_property
    def stg_lineitems(self) -> DataFrame:
        return self._kept_by_order("stg_lineitems", "lineitem", "l_orderkey", staging.stg_lineitems)

    @cached_property
    def int_customer(self) -> DataFrame:
        return intermediate.int_customer(self.stg_customers, self.stg_nations, self.stg_regions)

    @cached_property
    def int_geography(self) -> DataFrame:
        return intermediate.int_geography(self.stg_nations, self.stg_regions)

    @cached_property
    def int_sales(self) -> DataFrame:
        return intermediate.int_sales(self.stg_lineitems, self.stg_orders)

    @cached_property
    def int_orders(self) -> DataFrame:
        return intermediate.int_orders(self.stg_orders, self.stg_lineitems)

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_customers": self.stg_customers,
            "stg_orders": self.stg_orders,
            "stg_lineitems": self.stg_lineitems,
            "stg_nations": self.stg_nations,
            "stg_regions": self.stg_regions,
        }
