"""Reports over the marts: revenue by region and other analyses of the sales and order facts.

Every report aggregates before it joins or ranks where it can (partial aggregation per task, then
one shuffle on the grouping key). Windows without a partition key only ever run over aggregated,
bounded results (regions, months), never over fact rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import year_month
from starmart.functions.keys import packed_key

DEC = "decimal(38,6)"


def _with_geography(fact: DataFrame, dim_geography: DataFrame, cols=("region_name",)) -> DataFrame:
    """Facts joined to their geography version; NULL or unmatched keys are left out.

    The geography dimension is bounded by the number of nations (times their versions), so Spark
    measures it as small and broadcasts it.
    """
    geo = dim_geography.select("geo_scd_key", *cols)
    return fact.join(geo, "geo_scd_key", "inner")


def revenue_by_region(fact_sales: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Net revenue per region name, ranked from the highest (ties by name, NULL name last)."""
    per_region = (
        _with_geography(fact_sales.select("geo_scd_key", "net_amount"), dim_geography)
        .groupBy("region_name")
        .agg(F.sum("net_amount").cast(DEC).alias("revenue"))
    )
    rank = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("region_name").asc_nulls_last())
    return per_region.withColumn("position", F.row_number().over(rank).cast("int"))


def revenue_by_nation_month(fact_sales: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Net revenue and line count per customer nation and order month."""
    joined = _with_geography(fact_sales.select("geo_scd_key", "order_date", "net_amount"), dim_geography,
                             ("nation_name",))
    return joined.groupBy("nation_name", year_month("order_date").alias("year_month")).agg(
        F.sum("net_amount").cast(DEC).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def revenue_by_segment_year(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net revenue and distinct customers per market segment of the fact's customer version and ship year."""
    segment = dim_customer.select("customer_scd_key", "market_segment")
    joined = fact_sales.select("customer_scd_key", "customer_id", "ship_date", "net_amount").join(
        segment, "customer_scd_key", "left"
    )
    return joined.groupBy("market_segment", F.year("ship_date").cast("int").alias("ship_year")).agg(
        F.sum("net_amount").cast(DEC).alias("revenue"), F.countDistinct("customer_id").alias("customers")
    )


def top_customers_by_net_amount(fact_sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest total net amount (ties by customer id).

    The limit is the report itself: Spark keeps a running top-``k`` per task and merges them, so
    no full sort of all customers happens.
    """
    totals = (
        fact_sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net_amount").cast(DEC).alias("total"), F.countDistinct("order_id").alias("orders"))
        .where(F.col("total").isNotNull())
    )
    top = totals.orderBy(F.col("total").desc(), F.col("customer_id").asc()).limit(k)
    rank = Window.orderBy(F.col("total").desc(), F.col("customer_id").asc())
    return top.withColumn("position", F.row_number().over(rank).cast("int"))


def supplier_revenue_share(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each supplier's net revenue over lines that have an order, and its share of the total."""
    with_order = lines.select(
        "order_id", "supplier_id", (F.col("extended_price") * (F.lit(1) - F.col("discount"))).alias("net_amount")
    ).join(orders.select("order_id"), "order_id", "left_semi")
    per_supplier = with_order.groupBy("supplier_id").agg(
        F.sum("net_amount").cast(DEC).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    total = per_supplier.agg(F.lit(1).alias("_all"), F.sum("revenue").cast("double").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total"))
    joined = per_supplier.withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all")  # one row
    return joined.select("supplier_id", "revenue", "lines", share.alias("share"))


def _delays(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.where(F.col("ship_date").isNotNull() & F.col("receipt_date").isNotNull()).select(
        "ship_mode", F.datediff("receipt_date", "ship_date").alias("delay")
    )


def shipping_delay_by_mode(fact_sales: DataFrame) -> DataFrame:
    """Count, average, minimum and maximum days from ship to receipt per ship mode."""
    return _delays(fact_sales).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay").cast("double").alias("avg_delay"),
        F.min("delay").cast("int").alias("min_delay"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def approx_ship_delay_quantiles(fact_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of ship-to-receipt days per ship mode.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/``accuracy``),
    merged across tasks, so a huge ship mode never has to be sorted in one place.
    """
    return _delays(fact_sales).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("delay", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("delay", 0.95, accuracy).cast("int").alias("p95"),
    )


def late_delivery_rate_by_mode(fact_sales: DataFrame) -> DataFrame:
    """Share of lines received after their commit date, per ship mode and ship year."""
    rows = fact_sales.where(F.col("receipt_date").isNotNull() & F.col("commit_date").isNotNull())
    agg = rows.groupBy("ship_mode", F.year("ship_date").cast("int").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("receipt_date") > F.col("commit_date")).alias("late_lines"),
    )
    return agg.withColumn("late_rate", F.col("late_lines").cast("double") / F.col("lines").cast("double"))


def return_rate_by_region(fact_sales: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Share of lines and net revenue flagged returned (``R``), per region."""
    joined = _with_geography(fact_sales.select("geo_scd_key", "return_flag", "net_amount"), dim_geography)
    returned = F.col("return_flag") == F.lit("R")
    agg = joined.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(returned).alias("returned_lines"),
        F.coalesce(F.sum(F.when(returned, F.col("net_amount"))), F.lit(0)).cast(DEC).alias("returned_revenue"),
    )
    return agg.withColumn("return_rate", F.col("returned_lines").cast("double") / F.col("lines").cast("double"))


def customer_order_recency(fact_orders: DataFrame, run_date: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the run date."""
    per_customer = (
        fact_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("net_amount").cast(DEC).alias("monetary"),
        )
    )
    return per_customer.select(
        "customer_id",
        "last_order_date",
        F.datediff(F.lit(run_date).cast("date"), F.col("last_order_date")).cast("int").alias("recency_days"),
        "orders",
        "monetary",
    )


def monthly_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Customers by first order month, and how many order in each later month.

    Orders are first reduced to distinct (customer, month) pairs, combined per task, so a customer
    with a huge share of orders contributes at most one row per month before any window runs.
    """
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (
        fact_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_index.alias("m"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("c", F.min("m").over(by_customer))
    counts = with_cohort.groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select("c", F.col("active_customers").alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), F.col("c") % 12 + 1)
    return counts.join(sizes, "c").select(
        cohort.alias("cohort"), F.col("months_since").cast("int"), "active_customers", "cohort_size"
    )


def monthly_revenue_running_total(fact_sales: DataFrame) -> DataFrame:
    """Net revenue per ship month with its running total and share of the year's revenue."""
    monthly = (
        fact_sales.where(F.col("ship_date").isNotNull())
        .groupBy(year_month("ship_date").alias("year_month"))
        .agg(F.coalesce(F.sum("net_amount"), F.lit(0)).cast(DEC).alias("revenue"))
    )
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = Window.partitionBy(F.substring("year_month", 1, 4))
    year_total = F.sum("revenue").over(year)
    return monthly.select(
        "year_month",
        "revenue",
        F.sum("revenue").over(running).cast(DEC).alias("running_total"),
        F.when(year_total != 0, F.col("revenue").cast("double") / year_total.cast("double")).alias("year_share"),
    )


def revenue_yoy_growth(fact_sales: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Net revenue per region and ship year with the prior year's revenue and the growth rate."""
    joined = _with_geography(
        fact_sales.where(F.col("ship_date").isNotNull()).select("geo_scd_key", "ship_date", "net_amount"),
        dim_geography,
    )
    yearly = joined.groupBy("region_name", F.year("ship_date").cast("int").alias("ship_year")).agg(
        F.sum("net_amount").cast(DEC).alias("revenue")
    )
    w = Window.partitionBy("region_name").orderBy("ship_year")
    prev_year, prev_rev = F.lag("ship_year").over(w), F.lag("revenue").over(w)
    prior = F.when(prev_year == F.col("ship_year") - 1, prev_rev)
    with_prior = yearly.withColumn("prior_revenue", prior.cast(DEC))
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
        F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1,
    )
    return with_prior.withColumn("growth", growth)


def daily_order_calendar(dim_date: DataFrame, fact_orders: DataFrame, start: str, end: str) -> DataFrame:
    """Orders and net order value per calendar day from ``start`` to ``end``, days without orders included."""
    per_day = fact_orders.groupBy(F.col("order_date").alias("date_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net_amount")
    )
    days = dim_date.where(F.col("date_day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    joined = days.select("date_day", "is_weekend").join(per_day, "date_day", "left")
    return joined.select(
        "date_day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("net_amount"), F.lit(0)).cast(DEC).alias("net_amount"),
        "is_weekend",
    )


def approx_distinct_customers_by_region_month(
    fact_sales: DataFrame, dim_geography: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct buying customers per region and order month (HyperLogLog++ sketches)."""
    joined = _with_geography(fact_sales.select("geo_scd_key", "order_date", "customer_id"), dim_geography)
    return joined.groupBy("region_name", year_month("order_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def revenue_by_order_priority(fact_sales: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Net revenue and lines per order priority and order month; lines are summed per order before the join."""
    per_order = fact_sales.groupBy("order_id").agg(F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    orders = fact_orders.select("order_id", "order_priority", year_month("order_date").alias("year_month"))
    return per_order.join(orders, "order_id").groupBy("order_priority", "year_month").agg(
        F.sum("revenue").cast(DEC).alias("revenue"), F.sum("lines").alias("lines")
    )


def order_backlog_by_month_end(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month end of the calendar: lines ordered but not shipped, their net value and the oldest order date.

    A line is open from the month end that follows its order to the last one before it ships. Lines are first counted
    per pair of these two days; only the pairs, whose number depends on the calendar alone, are spread over months.
    """
    month_ends = dim_date.where("date_day = month_end_date").select("month_end_date")
    begin, end = month_ends.agg(F.min("month_end_date"), F.max("month_end_date")).first()
    pairs = (
        fact_sales.select(
            F.last_day("order_date").alias("first"), F.date_sub(F.trunc("ship_date", "month"), 1).alias("last"),
            "order_date", "net_amount",
        )
        .where("first <= last")
        .groupBy("first", "last")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("amount"), F.min("order_date").alias("oldest"))
    )
    inside = pairs.where((F.col("first") <= F.lit(end)) & (F.col("last") >= F.lit(begin)))
    from_month, to_month = F.greatest("first", F.lit(begin)), F.least("last", F.lit(end))
    months = F.sequence(F.trunc(from_month, "month"), F.trunc(to_month, "month"), F.expr("interval 1 month"))
    open_at = inside.withColumn("month", F.explode(months)).groupBy(F.last_day("month").alias("month_end_date")).agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), F.min("oldest").alias("oldest_order_date")
    )
    return month_ends.join(open_at, "month_end_date", "left").select(
        "month_end_date",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("open_lines"),
        F.coalesce("amount", F.lit(0)).cast(DEC).alias("open_amount"),
        "oldest_order_date",
    )


DASHBOARD_GROUPS = ["region_name", "market_segment", "year_month"]


def executive_sales_dashboard(fact_sales: DataFrame, dim_geography: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, lines, orders and customers by region, market segment and order month, with all subtotals.

    Lines are reduced to orders before they meet the dimensions, and orders to customers per group before subtotals
    copy them. Only an order whose lines differ in customer, date or versions keeps its id, so that no total counts it
    twice.
    """
    versions = ["customer_id", "geo_scd_key", "customer_scd_key", "order_date"]
    per_order = fact_sales.groupBy("order_id", *versions).agg(
        F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    parts = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    named = (
        per_order.withColumn("split_order", F.when(parts > 1, F.col("order_id")))
        .join(dim_geography.select("geo_scd_key", "region_name"), "geo_scd_key", "left")
        .join(dim_customer.select("customer_scd_key", "market_segment"), "customer_scd_key", "left")
        .withColumn("year_month", year_month("order_date"))
    )
    keys = [*DASHBOARD_GROUPS, "customer_id", "split_order"]
    cells = named.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"),
        F.count(F.when(F.col("split_order").isNull(), 1)).alias("orders"),
    )
    subsets = [[g for i, g in enumerate(DASHBOARD_GROUPS) if kept >> i & 1] for kept in range(2 ** len(DASHBOARD_GROUPS))]
    flags = dict(zip(["region_total", "segment_total", "month_total"], DASHBOARD_GROUPS))
    totals = cells.groupingSets([[*s, "customer_id", "split_order"] for s in subsets], *keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
        *[(F.grouping(g) == 1).alias(flag) for flag, g in flags.items()],
    )
    return totals.groupBy(*DASHBOARD_GROUPS, *flags).agg(
        F.sum("revenue").cast(DEC).alias("revenue"), F.sum("lines").alias("lines"),
        (F.sum("orders") + F.count_distinct("split_order")).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def revenue_restatement(before: DataFrame, after: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Why net revenue per region and order month differs between two versions of the sales fact.

    Each line of ``after`` is new, or its earlier amount moves from its earlier group and is corrected in the later
    one. ``after`` must have all lines of ``before``. NULL amounts count as 0.
    """
    regions = dim_geography.select("geo_scd_key", "region_name")

    def lines(fact: DataFrame, amount: str, group: str) -> DataFrame:
        line = packed_key("sales_line_key").alias("line")
        held = fact.select(line, "geo_scd_key", "order_date", F.coalesce("net_amount", F.lit(0)).alias(amount))
        named = held.join(regions, "geo_scd_key", "left")
        return named.select("line", amount, F.struct("region_name", year_month("order_date").alias("year_month")).alias(group))

    both = lines(after, "later", "to").join(lines(before, "earlier", "from"), "line", "left")
    is_new, moved = F.col("from").isNull(), F.col("from") != F.col("to")
    none, earlier, later = F.lit(0).cast("decimal(38,6)"), F.col("earlier"), F.col("later")
    names = ["revenue_before", "new_amount", "moved_amount", "corrected_amount", "revenue_after"]

    def booking(group: str, *amounts: Column) -> Column:
        return F.struct(F.col(group).alias("group"), *[F.coalesce(a, none).cast(DEC).alias(n) for n, a in zip(names, amounts)])

    bookings = F.array(
        booking("to", none, F.when(is_new, later), F.when(moved, earlier), later - earlier, later),
        booking("from", earlier, none, F.when(moved, -earlier), none, none),
    )
    booked = both.select(F.inline(bookings)).where("group is not null")
    return booked.groupBy("group").agg(*[F.sum(n).cast(DEC).alias(n) for n in names]).select("group.*", *names)


def mart_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one aggregation per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_date_of(as_of: str) -> str:
    return dt.date.fromisoformat(as_of[:10]).isoformat()
