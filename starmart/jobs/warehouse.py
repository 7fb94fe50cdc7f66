"""Jobs for the staging, intermediate, history, dimension and fact relations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.context import TwoRuns
from starmart.operators import current_versions, high_water_mark, after_high_water, sync_columns, upsert
from starmart.plans.layers import RunLayers
from starmart.plans.customer_log import compacted_history
from starmart.plans.marts import customer_history
from starmart.plans.marts import dim_date as build_dim_date
from starmart.plans.quality import store_checked
from starmart.sources import StateLocation, first_delivery, new_work_dir

# Run that first gets customers with a loyalty tier.
NEW_ATTRIBUTE_AS_OF = "2025-01-01 00:00:00"


def _first(spark: SparkSession, source_dir: str) -> RunLayers:
    return RunLayers(spark, first_delivery(source_dir))


def _checked(name: str, relation: DataFrame, source_dir: str) -> DataFrame:
    return store_checked(name, relation, first_delivery(source_dir).as_of)


def customer_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers as a change feed with rule-based edits and a key-derived change time."""
    return _first(spark, source_dir).customer_feed


def nation_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw nations with a key-derived change time."""
    return _first(spark, source_dir).nation_feed


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned customers, one row per customer."""
    return _checked("stg_customers", _first(spark, source_dir).stg_customers, source_dir)


def stg_nations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned nations, one row per nation."""
    return _checked("stg_nations", _first(spark, source_dir).stg_nations, source_dir)


def stg_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned, stamped regions, one row per region."""
    return _checked("stg_regions", _first(spark, source_dir).stg_regions, source_dir)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned, stamped orders, one row per order."""
    return _checked("stg_orders", _first(spark, source_dir).stg_orders, source_dir)


def stg_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned, stamped lines, one row per (order, line number)."""
    return _checked("stg_lineitems", _first(spark, source_dir).stg_lineitems, source_dir)


def int_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers with nation and region names."""
    return _checked("int_customer", _first(spark, source_dir).int_customer, source_dir)


def int_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """One geography row per nation with region name and hashed geography id."""
    return _checked("int_geography", _first(spark, source_dir).int_geography, source_dir)


def int_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines that have an order, with order header fields and net amount."""
    return _checked("int_sales", _first(spark, source_dir).int_sales, source_dir)


def int_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with line count, totals and ship date range."""
    return _checked("int_orders", _first(spark, source_dir).int_orders, source_dir)


def customer_history_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-run customer history (stored): one open version per customer."""
    return TwoRuns(spark, source_dir).customer_history_1


def customer_history_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history after the second full extract, written to a new location."""
    return TwoRuns(spark, source_dir).customer_history_2


def customer_history_from_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history from the change log (stored): a version for every change."""
    return TwoRuns(spark, source_dir).logged_history


def customer_history_compacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logged history with equal successive versions merged, stored beside the map of their version keys."""
    runs = TwoRuns(spark, source_dir)
    history, keys = compacted_history(runs.logged_history)
    runs.work.write("customer_version_map", keys)
    return runs.work.write("customer_history_compacted", history)


def customer_history_new_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second run's history after a later extract, taken from the change log, brings the loyalty tier."""
    runs = TwoRuns(spark, source_dir)
    extract = current_versions(runs.logged_history).drop("valid_from", "valid_to")
    history = customer_history(runs.customer_history_2, extract, NEW_ATTRIBUTE_AS_OF)
    return runs.work.write("customer_history_widened", history).select(
        *[c for c in history.columns if c != "loyalty_tier"], "loyalty_tier"
    )


def geography_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography history after both runs."""
    return TwoRuns(spark, source_dir).geography_history_2


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version after the second run, with version key and current flag."""
    return _checked("dim_customer", TwoRuns(spark, source_dir).dim_customer_2, source_dir)


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every geography version, with version key and current flag."""
    return _checked("dim_geography", TwoRuns(spark, source_dir).dim_geography_2, source_dir)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the first run (1992-01-01 through its run date)."""
    return build_dim_date(spark, _first(spark, source_dir).as_of)


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open customer versions after the second run, one per customer."""
    dim = TwoRuns(spark, source_dir).dim_customer_2
    return current_versions(dim).select(
        "customer_id", "customer_scd_key", "market_segment", "nation_name", "region_name", "valid_from"
    )


def fact_sales_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the sales fact (stored)."""
    return _checked("fact_sales", TwoRuns(spark, source_dir).fact_sales_1, source_dir)


def fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact after the second run: lines past the stored mark upserted by line key."""
    return TwoRuns(spark, source_dir).fact_sales_2


def fact_orders_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the order fact (stored)."""
    return _checked("fact_orders", TwoRuns(spark, source_dir).fact_orders_1, source_dir)


def fact_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after the second run: orders past the stored mark upserted by order id."""
    return TwoRuns(spark, source_dir).fact_orders_2


def schema_evolving_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge a second-run sales batch whose columns differ from the stored fact.

    The batch drops ``ship_instruct``, adds ``line_weight`` and widens ``tax``; the stored fact
    adopts the batch's columns and types before the upsert and the result goes to a new location.
    """
    runs = TwoRuns(spark, source_dir)
    target = runs.fact_sales_1
    kept = after_high_water(runs.sales_batch_2, "ship_date", high_water_mark(target, "ship_date"))
    evolved = (
        kept.drop("ship_instruct")
        .withColumn("line_weight", (F.col("quantity") * F.lit(Decimal("1.5"))).cast("double"))
        .withColumn("tax", F.col("tax").cast("decimal(20,6)"))
    )
    state = StateLocation(new_work_dir(spark, "evolved"))
    evolved = state.write("batch", evolved)
    merged = upsert(sync_columns(target, evolved), evolved, ["sales_line_key"], state.write)
    stored = state.write("fact_sales", merged)
    return stored.select(
        "sales_line_key", "order_id", "line_number", "ship_date", "net_amount", "tax", "line_weight", "updated_at"
    )
