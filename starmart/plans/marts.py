"""Dimensions, histories, calendar and facts.

Facts take the customer version that is open at load time and, through that version's nation and
region, the open geography version. Both version keys use the dimension's own key form (hash of the
natural key and ``valid_from``), so every non-NULL fact key joins to its dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_columns, date_spine, surrogate_key, timestamp_literal
from starmart.operators import current_versions, incremental_load, scd2, with_current_flag
from starmart.operators.upsert import Stage
from starmart.plans.intermediate import SALES_COLUMNS, int_orders, int_sales, net_amount

CALENDAR_START = "1992-01-01"

# Column descriptions stored with the calendar table.
CALENDAR_DESCRIPTIONS = {
    "date_day": "Calendar day, one row per day from 1992-01-01 through the run date",
    "day_of_week_iso": "ISO weekday, Monday 1 to Sunday 7",
    "week_of_year": "ISO week of the year",
    "year_month": "Year and month as yyyy-MM",
    "month_end_date": "Last day of the month",
    "is_weekend": "True on Saturday and Sunday",
}


def customer_history(history: DataFrame | None, customers: DataFrame, as_of: str) -> DataFrame:
    """Type-2 history of ``int_customer`` keyed on ``customer_id``."""
    return scd2(history, customers, ["customer_id"], as_of)


def geography_history(history: DataFrame | None, geography: DataFrame, as_of: str) -> DataFrame:
    """Type-2 history of ``int_geography`` keyed on ``geo_id``."""
    return scd2(history, geography, ["geo_id"], as_of)


def dim_customer(history: DataFrame) -> DataFrame:
    """Every customer version with its version key and current flag."""
    keyed = history.withColumn("customer_scd_key", surrogate_key(history, "customer_id", "valid_from"))
    return with_current_flag(keyed)


def dim_geography(history: DataFrame) -> DataFrame:
    """Every geography version with its version key and current flag."""
    keyed = history.withColumn("geo_scd_key", surrogate_key(history, "geo_id", "valid_from"))
    return with_current_flag(keyed)


def dim_date(spark: SparkSession, as_of: str, start: str = CALENDAR_START) -> DataFrame:
    """Calendar from ``start`` through the run date, one row per day."""
    run_date = dt.date.fromisoformat(as_of[:10])
    spine = date_spine(spark, start, (run_date + dt.timedelta(days=1)).isoformat())
    return spine.withColumns(calendar_columns("date_day"))


def customer_version_keys(customer_hist: DataFrame, geography_hist: DataFrame) -> DataFrame:
    """Per customer: key of its open version and of the open geography version of that version.

    Geography is bounded by the number of nations, so Spark measures it as small and broadcasts it.
    """
    customers = dim_customer(current_versions(customer_hist)).select(
        "customer_id", "customer_scd_key", "nation_id", "region_id"
    )
    geo = dim_geography(current_versions(geography_hist)).select("nation_id", "region_id", "geo_scd_key")
    return customers.join(geo, ["nation_id", "region_id"], "left").select(
        "customer_id", "customer_scd_key", "geo_scd_key"
    )


def with_version_keys(orders: DataFrame, keys: DataFrame) -> DataFrame:
    """Attach customer and geography version keys to orders (left join; NULL ids never match).

    Orders can be heavily skewed on ``customer_id``; the outer side is the one adaptive execution
    may split, so a hot customer does not end up in one task.
    """
    return orders.join(keys, "customer_id", "left")


FACT_SALES_COLUMNS = ["sales_line_key", *[c for c in SALES_COLUMNS if c != "updated_at"],
                      "customer_scd_key", "geo_scd_key", "updated_at"]


def fact_sales_batch(lines: DataFrame, keyed_orders: DataFrame, as_of: str) -> DataFrame:
    """Line-grain fact rows of one run: ``int_sales`` plus hashed line and version keys."""
    sales = int_sales(lines, keyed_orders, carry=VERSION_KEYS)
    return sales.select(
        surrogate_key(sales, "order_id", "line_number").alias("sales_line_key"),
        *[c for c in FACT_SALES_COLUMNS if c not in ("sales_line_key", "updated_at")],
        timestamp_literal(as_of).alias("updated_at"),
    )


FACT_ORDERS_COLUMNS = ["order_fact_key", "order_id", "customer_id", "order_date", "order_status",
                       "order_priority", "total_price", "line_count", "total_quantity", "gross_amount",
                       "net_amount", "min_ship_date", "max_ship_date", "customer_scd_key", "geo_scd_key",
                       "updated_at"]


def fact_orders_batch(keyed_orders: DataFrame, lines: DataFrame, as_of: str) -> DataFrame:
    """Order-grain fact rows of one run: ``int_orders`` plus hashed order and version keys."""
    rolled = int_orders(keyed_orders, lines, carry=VERSION_KEYS)
    return rolled.select(
        surrogate_key(rolled, "order_id").alias("order_fact_key"),
        *[c for c in FACT_ORDERS_COLUMNS if c not in ("order_fact_key", "updated_at")],
        timestamp_literal(as_of).alias("updated_at"),
    )


VERSION_KEYS = ("customer_scd_key", "geo_scd_key")
SALES_CURSOR = "ship_date"
ORDERS_CURSOR = "order_date"


def fact_sales(target: DataFrame | None, batch: DataFrame, stage=None, mark=None) -> DataFrame:
    """Sales fact after a run: full load, or rows shipped past the stored mark upserted by line key."""
    return incremental_load(target, batch, ["sales_line_key"], SALES_CURSOR, stage=stage, mark=mark)


def fact_orders(target: DataFrame | None, batch: DataFrame, stage=None, mark=None) -> DataFrame:
    """Order fact after a run: full load, or orders dated past the stored mark upserted by order id."""
    return incremental_load(target, batch, ["order_id"], ORDERS_CURSOR, stage=stage, mark=mark)


def derived_columns(fact: DataFrame) -> dict[str, Column]:
    """The columns of a fact that follow from others of the same row."""
    if "sales_line_key" in fact.columns:
        return {"sales_line_key": surrogate_key(fact, "order_id", "line_number"), "net_amount": net_amount()}
    return {"order_fact_key": surrogate_key(fact, "order_id")}


def unsettled_lines(lines: DataFrame, orders: DataFrame, stage: Stage) -> DataFrame:
    """Staged lines that a later delivery may still bring into the facts: no ship date yet, or no order.

    The ids of missing orders are found and stored first. They are few, so Spark broadcasts them and whole lines stay
    where they are.
    """
    missing = stage("missing_orders", lines.select("order_id").join(orders, "order_id", "left_anti").distinct())
    flagged = lines.join(missing.withColumn("no_order", F.lit(True)), "order_id", "left")
    waiting = F.col("no_order") | F.col("order_id").isNull() | F.col("ship_date").isNull()
    return flagged.where(waiting).select(*lines.columns)
