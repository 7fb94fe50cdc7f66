"""Shared plumbing for jobs: the two scheduled runs over one source folder and their stored state."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import high_water_mark
from starmart.operators.upsert import Stage
from starmart.plans import customer_log, marts, staging
from starmart.plans.layers import RunLayers
from starmart.sources import StateLocation, first_delivery, new_work_dir, read_source, second_delivery


class TwoRuns:
    """The first build and the next scheduled run over the extracts in ``source_dir``.

    Relations the runs store (histories and facts) are written under one fresh work folder and
    read back, exactly as a scheduled run hands its state to the next one.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: bool = True):
        self.spark = spark
        self.store = store
        self._work: StateLocation | None = None
        self.first = RunLayers(spark, first_delivery(source_dir), self._staging_dir("first"))
        self.second = RunLayers(spark, second_delivery(source_dir), self._staging_dir("second"))

    def _staging_dir(self, run: str) -> str | None:
        return self.work.relation_path(f"staging_{run}") if self.store else None

    @property
    def work(self) -> StateLocation:
        if self._work is None:
            self._work = StateLocation(new_work_dir(self.spark, "run"))
        return self._work

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return self.work.write(name, df) if self.store else df

    def _stage(self, fact: str) -> Stage | None:
        return (lambda name, df: self.work.write(f"{name}_{fact}", df)) if self.store else None

    # --- first run ---------------------------------------------------------------------------
    @cached_property
    def customer_history_1(self) -> DataFrame:
        return self._keep("customer_history_1", marts.customer_history(None, self.first.int_customer, self.first.as_of))

    @cached_property
    def geography_history_1(self) -> DataFrame:
        return self._keep("geography_history_1", marts.geography_history(None, self.first.int_geography, self.first.as_of))

    @cached_property
    def keys_1(self) -> DataFrame:
        return marts.customer_version_keys(self.customer_history_1, self.geography_history_1)

    @cached_property
    def keyed_orders_1(self) -> DataFrame:
        return self.first.keyed_orders(self.keys_1)

    @cached_property
    def fact_sales_1(self) -> DataFrame:
        batch = marts.fact_sales_batch(self.first.stg_lineitems, self.keyed_orders_1, self.first.as_of)
        return self._keep("fact_sales_1", marts.fact_sales(None, batch))

    @cached_property
    def fact_orders_1(self) -> DataFrame:
        batch = marts.fact_orders_batch(self.keyed_orders_1, self.first.stg_lineitems, self.first.as_of)
        return self._keep("fact_orders_1", marts.fact_orders(None, batch))

    @cached_property
    def dim_customer_1(self) -> DataFrame:
        return marts.dim_customer(self.customer_history_1)

    @cached_property
    def dim_geography_1(self) -> DataFrame:
        return marts.dim_geography(self.geography_history_1)

    # --- second run --------------------------------------------------------------------------
    @cached_property
    def customer_history_2(self) -> DataFrame:
        hist = marts.customer_history(self.customer_history_1, self.second.int_customer, self.second.as_of)
        return self._keep("customer_history_2", hist)

    @cached_property
    def geography_history_2(self) -> DataFrame:
        hist = marts.geography_history(self.geography_history_1, self.second.int_geography, self.second.as_of)
        return self._keep("geography_history_2", hist)

    @cached_property
    def keys_2(self) -> DataFrame:
        return marts.customer_version_keys(self.customer_history_2, self.geography_history_2)

    @cached_property
    def keyed_orders_2(self) -> DataFrame:
        return self.second.keyed_orders(self.keys_2)

    @cached_property
    def sales_mark_1(self) -> dt.date:
        return high_water_mark(self.fact_sales_1, marts.SALES_CURSOR)

    @cached_property
    def sales_batch_2(self) -> DataFrame:
        """Fact rows of the second run's lines past the stored mark, and of those without a ship date."""
        lines = staging.stg_lineitems(self.second.raw("lineitem"), self.second.as_of, shipped_after=self.sales_mark_1)
        return marts.fact_sales_batch(lines, self.keyed_orders_2, self.second.as_of)

    @cached_property
    def orders_batch_2(self) -> DataFrame:
        return marts.fact_orders_batch(self.keyed_orders_2, self.second.stg_lineitems, self.second.as_of)

    @cached_property
    def fact_sales_2(self) -> DataFrame:
        fact = marts.fact_sales(self.fact_sales_1, self.sales_batch_2, stage=self._stage("sales_2"), mark=self.sales_mark_1)
        return self._keep("fact_sales_2", fact)

    @cached_property
    def fact_orders_2(self) -> DataFrame:
        fact = marts.fact_orders(self.fact_orders_1, self.orders_batch_2, stage=self._stage("orders_2"))
        return self._keep("fact_orders_2", fact)

    @cached_property
    def logged_history(self) -> DataFrame:
        """Customer history from the change log, which neither run needs."""
        log = read_source(self.spark, self.first.delivery.location, "customer_log", "src_customer_log")
        history = customer_log.customer_history_from_log(log, self.first.stg_nations, self.first.stg_regions)
        return self._keep("customer_history_from_log", history)

    @cached_property
    def dim_customer_2(self) -> DataFrame:
        return marts.dim_customer(self.customer_history_2)

    @cached_property
    def dim_geography_2(self) -> DataFrame:
        return marts.dim_geography(self.geography_history_2)
