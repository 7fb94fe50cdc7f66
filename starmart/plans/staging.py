"""Change feeds and staging: typed, cleaned, one row per natural key.

The change feeds stamp each customer and nation with a change time derived from its key and apply
rule-based edits to customers, which is how attribute changes enter the type-2 histories. Staging
then casts to warehouse types, cleans text, parses dates leniently and keeps one row per key under a
total ordering (the change time first, then every other output column, descending, NULL first), so
the survivor never depends on the physical order of the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    change_time,
    clean_text,
    clean_text_upper,
    parse_date_text,
    timestamp_literal,
)
from starmart.operators import dedupe_latest

# Rule-based edits of the customer feed: name padding, address prefix and the forced segment.
NAME_EDIT_MODULUS = 10
ADDRESS_EDIT_MODULUS = 15
ADDRESS_PREFIX = "  NEW ADDRESS "
SEGMENT_EDIT_MODULUS = 20
FORCED_SEGMENT = "AUTOMOBILE"
CUSTOMER_CHANGE_DAYS = 5
NATION_CHANGE_DAYS = 3


def customer_feed(customer: DataFrame) -> DataFrame:
    """One row per raw customer row with the rule-based edits and a key-derived change time."""
    cid = F.col("c_custkey")
    return customer.select(
        cid.alias("customer_id"),
        F.when(cid % NAME_EDIT_MODULUS == 0, F.concat(F.col("c_name"), F.lit(" ")))
        .otherwise(F.col("c_name"))
        .alias("c_name"),
        F.when(cid % ADDRESS_EDIT_MODULUS == 0, F.concat(F.lit(ADDRESS_PREFIX), F.col("c_address")))
        .otherwise(F.col("c_address"))
        .alias("c_address"),
        F.col("c_phone"),
        F.col("c_nationkey"),
        F.col("c_acctbal"),
        F.when(cid % SEGMENT_EDIT_MODULUS == 0, F.lit(FORCED_SEGMENT))
        .otherwise(F.col("c_mktsegment"))
        .alias("c_mktsegment"),
        F.col("c_comment"),
        change_time(cid, CUSTOMER_CHANGE_DAYS).alias("updated_at"),
    )


def nation_feed(nation: DataFrame) -> DataFrame:
    """One row per raw nation row with a key-derived change time; no attribute is edited."""
    return nation.select(
        F.col("n_nationkey").alias("nation_id"),
        "n_name",
        "n_regionkey",
        "n_comment",
        change_time("n_nationkey", NATION_CHANGE_DAYS).alias("updated_at"),
    )


def stg_customers(feed: DataFrame) -> DataFrame:
    """Typed, cleaned customers, one row per ``customer_id`` (latest change time wins)."""
    typed = feed.select(
        F.col("customer_id").cast("bigint"),
        clean_text_upper("c_name").alias("customer_name"),
        clean_text_upper("c_address").alias("customer_address"),
        clean_text("c_phone").alias("customer_phone"),
        F.col("c_nationkey").cast("bigint").alias("nation_id"),
        F.col("c_acctbal").try_cast("decimal(18,2)").alias("account_balance"),
        clean_text_upper("c_mktsegment").alias("market_segment"),
        clean_text_upper("c_comment").alias("comment"),
        F.col("updated_at"),
    )
    order = ["updated_at", "customer_name", "customer_address", "customer_phone", "nation_id",
             "account_balance", "market_segment", "comment"]
    return dedupe_latest(typed, ["customer_id"], order)


def stg_nations(feed: DataFrame) -> DataFrame:
    """Typed, cleaned nations, one row per ``nation_id``; unknown or NULL regions stay."""
    typed = feed.select(
        F.col("nation_id").cast("bigint"),
        clean_text_upper("n_name").alias("nation_name"),
        F.col("n_regionkey").cast("bigint").alias("region_id"),
        clean_text_upper("n_comment").alias("comment"),
        F.col("updated_at"),
    )
    return dedupe_latest(typed, ["nation_id"], ["updated_at", "nation_name", "region_id", "comment"])


def stg_regions(region: DataFrame, as_of: str) -> DataFrame:
    """Typed, cleaned regions stamped with the run time, one row per ``region_id``."""
    typed = region.select(
        F.col("r_regionkey").cast("bigint").alias("region_id"),
        clean_text_upper("r_name").alias("region_name"),
        clean_text_upper("r_comment").alias("comment"),
        timestamp_literal(as_of).alias("updated_at"),
    )
    return dedupe_latest(typed, ["region_id"], ["updated_at", "region_name", "comment"])


ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "total_price",
                 "order_priority", "clerk", "ship_priority", "comment", "updated_at"]


def stg_orders(orders: DataFrame, as_of: str) -> DataFrame:
    """Typed, cleaned orders stamped with the run time, one row per ``order_id``."""
    typed = orders.select(
        F.col("o_orderkey").cast("bigint").alias("order_id"),
        F.col("o_custkey").cast("bigint").alias("customer_id"),
        parse_date_text("o_orderdate").alias("order_date"),
        clean_text_upper("o_orderstatus").alias("order_status"),
        F.col("o_totalprice").try_cast("decimal(18,2)").alias("total_price"),
        clean_text_upper("o_orderpriority").alias("order_priority"),
        clean_text_upper("o_clerk").alias("clerk"),
        F.col("o_shippriority").cast("bigint").alias("ship_priority"),
        clean_text_upper("o_comment").alias("comment"),
        timestamp_literal(as_of).alias("updated_at"),
    )
    return dedupe_latest(typed, ["order_id"], ORDER_COLUMNS[1:])


LINE_COLUMNS = ["order_id", "line_number", "part_id", "supplier_id", "quantity", "extended_price",
                "discount", "tax", "return_flag", "line_status", "ship_date", "commit_date",
                "receipt_date", "ship_instruct", "ship_mode", "comment", "updated_at"]
LINE_KEY = ["order_id", "line_number"]
# Corrections re-send a line with a later ship date, so ship date leads the survivor ordering.
LINE_ORDER = ["ship_date", "part_id", "supplier_id"] + [
    c for c in LINE_COLUMNS if c not in ("order_id", "line_number", "ship_date", "part_id", "supplier_id")
]


def typed_lineitems(lineitem: DataFrame, as_of: str) -> DataFrame:
    """Raw lines cast and cleaned, before deduplication."""
    return lineitem.select(
        F.col("l_orderkey").cast("bigint").alias("order_id"),
        F.col("l_linenumber").cast("bigint").alias("line_number"),
        F.col("l_partkey").cast("bigint").alias("part_id"),
        F.col("l_suppkey").cast("bigint").alias("supplier_id"),
        F.col("l_quantity").try_cast("decimal(18,2)").alias("quantity"),
        F.col("l_extendedprice").try_cast("decimal(18,2)").alias("extended_price"),
        F.col("l_discount").try_cast("decimal(18,4)").alias("discount"),
        F.col("l_tax").try_cast("decimal(18,4)").alias("tax"),
        clean_text_upper("l_returnflag").alias("return_flag"),
        clean_text_upper("l_linestatus").alias("line_status"),
        parse_date_text("l_shipdate").alias("ship_date"),
        parse_date_text("l_commitdate").alias("commit_date"),
        parse_date_text("l_receiptdate").alias("receipt_date"),
        clean_text_upper("l_shipinstruct").alias("ship_instruct"),
        clean_text_upper("l_shipmode").alias("ship_mode"),
        clean_text_upper("l_comment").alias("comment"),
        timestamp_literal(as_of).alias("updated_at"),
    )


def stg_lineitems(lineitem: DataFrame, as_of: str, shipped_after: dt.date | None = None) -> DataFrame:
    """Typed, cleaned lines stamped with the run time, one row per (order_id, line_number).

    With ``shipped_after``, only lines that shipped later or have no ship date are staged, and older ones
    never reach the shuffle. Ship date leads the ordering, NULL first, so a line that stays is the same as
    without the filter.
    """
    typed = typed_lineitems(lineitem, as_of)
    if shipped_after is not None:
        typed = typed.where(F.col("ship_date").isNull() | (F.col("ship_date") > F.lit(shipped_after)))
    return dedupe_latest(typed, LINE_KEY, LINE_ORDER)
