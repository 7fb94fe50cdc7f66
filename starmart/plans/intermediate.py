"""Intermediate relations: customers and nations enriched with their hierarchy, lines with their
order header and net amount, and orders with their line totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import latest_of, surrogate_key
from starmart.operators import enrich

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_address", "customer_phone", "nation_id",
                    "nation_name", "region_id", "region_name", "account_balance", "market_segment",
                    "updated_at"]


def int_customer(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Each staged customer with nation name, region id and region name; unmatched rows stay."""
    with_nation = enrich(customers, nations, ["nation_id"], ["nation_name", "region_id"])
    with_region = enrich(with_nation, regions, ["region_id"], ["region_name"])
    return with_region.select(*CUSTOMER_COLUMNS)


def int_geography(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per staged nation with its region name and a hashed ``geo_id`` of (nation, region)."""
    geo = enrich(nations, regions, ["region_id"], ["region_name"])
    return geo.select(
        surrogate_key(geo, "nation_id", "region_id").alias("geo_id"),
        "nation_id",
        "nation_name",
        "region_id",
        "region_name",
        "updated_at",
    )


def net_amount(price: str = "extended_price", discount: str = "discount"):
    """Line price after discount, exact decimal, unrounded, tax not applied."""
    return F.col(price) * (F.lit(1) - F.col(discount))


SALES_COLUMNS = ["order_id", "line_number", "customer_id", "order_date", "ship_date", "commit_date",
                 "receipt_date", "quantity", "extended_price", "discount", "tax", "net_amount",
                 "return_flag", "line_status", "ship_mode", "ship_instruct", "updated_at"]


def int_sales(lines: DataFrame, orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every staged line that has an order, with customer, order date and net amount.

    ``carry`` names extra order-level columns to pass through (the facts attach customer version
    keys to the much smaller order side first, so lines are shuffled once, on ``order_id``).
    """
    header = orders.select(
        "order_id", "customer_id", "order_date", F.col("updated_at").alias("_order_updated_at"), *carry
    )
    joined = lines.join(header, "order_id", "inner")
    return joined.select(
        *[c for c in SALES_COLUMNS if c not in ("net_amount", "updated_at")],
        net_amount().alias("net_amount"),
        latest_of(F.col("updated_at"), F.col("_order_updated_at")).alias("updated_at"),
        *carry,
    ).select(*SALES_COLUMNS, *carry)


ORDER_ROLLUP_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "order_priority",
                        "total_price", "line_count", "total_quantity", "gross_amount", "net_amount",
                        "min_ship_date", "max_ship_date", "updated_at"]


def rollup_lines(lines: DataFrame) -> DataFrame:
    """Per order: line count, quantity, gross and net totals, ship date range and latest stamp.

    Aggregated before the join (partial sums per task, then one shuffle on ``order_id``).
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("extended_price").alias("gross_amount"),
        F.sum(net_amount()).alias("net_amount"),
        F.min("ship_date").alias("min_ship_date"),
        F.max("ship_date").alias("max_ship_date"),
        F.max("updated_at").alias("_lines_updated_at"),
    )


def int_orders(orders: DataFrame, lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each staged order with its line totals; an order without lines gets NULL totals."""
    joined = orders.join(rollup_lines(lines), "order_id", "left")
    return joined.select(
        *[c for c in ORDER_ROLLUP_COLUMNS if c != "updated_at"],
        latest_of(F.col("updated_at"), F.col("_lines_updated_at")).alias("updated_at"),
        *carry,
    )
