"""Customer history from the customer system's change log, and what can be read from it.

Extracts show a customer as it is when they are taken; the log has every change with its time. Its history answers
what was true on a past date, such as where a customer lived when it placed an order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clean_text, clean_text_upper, parse_change_time, surrogate_key
from starmart.operators import enrich, versions_at, versions_from_log, with_run_start
from starmart.plans.reports import DEC

# Tracked attributes in the order in which records of the same second are ranked.
RECORD_ATTRIBUTES = ["customer_name", "customer_address", "customer_phone", "nation_id", "account_balance",
                     "market_segment", "loyalty_tier"]
ATTRIBUTES = ["customer_name", "customer_address", "customer_phone", "nation_id", "nation_name", "region_id",
              "region_name", "account_balance", "market_segment", "loyalty_tier"]
HISTORY_COLUMNS = ["customer_id", *ATTRIBUTES, "updated_at", "valid_from", "valid_to"]
DELETION = "D"


def stg_customer_log(log: DataFrame) -> DataFrame:
    """Log records typed and cleaned like staged customers; those without a readable time are left out."""
    return log.select(
        F.col("c_custkey").cast("bigint").alias("customer_id"),
        clean_text_upper("c_name").alias("customer_name"),
        clean_text_upper("c_address").alias("customer_address"),
        clean_text("c_phone").alias("customer_phone"),
        F.col("c_nationkey").cast("bigint").alias("nation_id"),
        F.col("c_acctbal").try_cast("decimal(18,2)").alias("account_balance"),
        clean_text_upper("c_mktsegment").alias("market_segment"),
        clean_text_upper("c_tier").alias("loyalty_tier"),
        parse_change_time("c_changed").alias("updated_at"),
        F.coalesce(clean_text_upper("c_op") == DELETION, F.lit(False)).alias("deleted"),
    ).where(F.col("updated_at").isNotNull())


def customer_history_from_log(log: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """A customer version for every change in the log, with the names of its nation and region.

    A deletion ends the last version and opens none; a later record of the same customer opens one again.
    """
    versions = versions_from_log(stg_customer_log(log), ["customer_id"], "updated_at", "deleted", RECORD_ATTRIBUTES)
    with_nation = enrich(versions, nations, ["nation_id"], ["nation_name", "region_id"])
    return enrich(with_nation, regions, ["region_id"], ["region_name"]).select(*HISTORY_COLUMNS)


def revenue_by_region_as_of_order_date(fact_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Net revenue and lines per region in which customers lived when they ordered.

    Lines are summed per customer and day before versions are looked up, so a customer with most of the orders costs
    one row a day. Lines without a version at their order date are left out.
    """
    per_day = (
        fact_sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    return (
        versions_at(per_day, history, ["customer_id"], "order_date", ["region_name"])
        .groupBy("region_name")
        .agg(F.sum("revenue").cast(DEC).alias("revenue"), F.sum("lines").alias("lines"))
    )


def compacted_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history with successive equal versions merged, and the surviving version key for each key of ``history``.

    A gap that a deletion left is never bridged.
    """
    runs = with_run_start(history, ["customer_id"], ATTRIBUTES, "run_from")
    first, last = F.col("valid_from"), F.max_by("valid_to", "valid_from")
    merged = runs.groupBy("customer_id", "run_from").agg(
        F.min_by(F.struct(*ATTRIBUTES, "updated_at", first), first).alias("first"),
        last.alias("valid_to"),
        F.count(F.lit(1)).alias("merged_versions"),
    )
    keys = runs.select(
        surrogate_key(history, "customer_id", "valid_from").alias("customer_scd_key"),
        surrogate_key(runs, "customer_id", "run_from").alias("surviving_scd_key"),
    )
    return merged.select("customer_id", "first.*", "valid_to", "merged_versions"), keys


def _month_number(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def customer_base_movement(history: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Customers per region, market segment and month: at its start and end, and who joined, left or moved between.

    Only versions that are valid at some month's start matter; each says once when its customer came to a group and
    when it left, so the work grows with the versions and not with customers times months. ``first_month`` and
    ``last_month`` are the first days of the months reported.
    """
    group = ["region_name", "market_segment"]
    start, end = (d.year * 12 + d.month for d in (first_month, last_month))
    # A version is seen at the month starts from ``seen`` to ``until``, the start after the last month included.
    at_start = F.col("valid_from") == F.trunc("valid_from", "month").cast("timestamp_ntz")
    seen = _month_number(F.col("valid_from")) + F.when(at_start, 0).otherwise(1)
    ends_at_start = F.col("valid_to") == F.trunc("valid_to", "month").cast("timestamp_ntz")
    until = F.coalesce(_month_number(F.col("valid_to")) - F.when(ends_at_start, 1).otherwise(0), F.lit(end + 1))
    held = history.select(
        "customer_id",
        F.struct(*group).alias("held"),
        F.greatest(seen, F.lit(start)).alias("seen"),
        F.least(until, F.lit(end + 1)).alias("until"),
    ).where("seen <= until")

    in_time = Window.partitionBy("customer_id").orderBy("seen")
    before, after = F.lag("held").over(in_time), F.lead("held").over(in_time)
    follows = F.lag("until").over(in_time) == F.col("seen") - 1
    followed = F.lead("seen").over(in_time) == F.col("until") + 1
    is_later, is_over = F.col("seen") > start, F.col("until") <= end

    def event(condition: Column, month: Column, step: str) -> Column:
        return F.when(condition, F.struct(month.alias("month"), F.lit(step).alias("step")))

    events = F.array_compact(F.array(
        event(~is_later, F.lit(start - 1), "present"),
        event(is_later & ~F.coalesce(follows, F.lit(False)), F.col("seen") - 1, "joined"),
        event(is_later & follows & (before != F.col("held")), F.col("seen") - 1, "moved_in"),
        event(is_over & ~F.coalesce(followed, F.lit(False)), F.col("until"), "departed"),
        event(is_over & followed & (after != F.col("held")), F.col("until"), "moved_out"),
    ))
    steps = held.withColumn("events", events)
    counted = steps.select("held", F.inline("events")).groupBy("held", "month").agg(
        *[F.count_if(F.col("step") == s).alias(s) for s in ("present", "joined", "moved_in", "departed", "moved_out")]
    )
    # From here on rows are groups and months, whatever the number of customers.
    months = counted.select("held").distinct().select("held", F.explode(F.sequence(F.lit(start - 1), F.lit(end))).alias("month"))
    so_far = Window.partitionBy("held").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.join(counted, ["held", "month"], "left").na.fill(0)
    change = F.col("present") + F.col("joined") + F.col("moved_in") - F.col("departed") - F.col("moved_out")
    rolled = filled.withColumn("closing", F.sum(change).over(so_far)).withColumn(
        "opening", F.lag("closing").over(Window.partitionBy("held").orderBy("month"))
    )
    year, month = F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1
    return rolled.where(f"month >= {start} and (opening > 0 or closing > 0)").select(
        F.format_string("%04d-%02d", year, month).alias("year_month"), "held.*",
        "opening", "joined", "moved_in", "departed", "moved_out", "closing",
    )
