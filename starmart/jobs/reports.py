"""Report jobs over the marts of the first build (and of the second run where stated)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.context import TwoRuns
from starmart.plans import customer_log, reports
from starmart.plans.marts import dim_date
from starmart.plans.reports import run_date_of


def _runs(spark: SparkSession, source_dir: str) -> TwoRuns:
    # First-build reports plan straight from the raw extracts; nothing needs storing.
    return TwoRuns(spark, source_dir, store=False)


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per region from the first-build sales fact, ranked."""
    r = _runs(spark, source_dir)
    return reports.revenue_by_region(r.fact_sales_1, r.dim_geography_1)


def mart_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both facts and the customer dimension after the first build."""
    r = _runs(spark, source_dir)
    return reports.mart_row_counts(
        {"fact_sales": r.fact_sales_1, "fact_orders": r.fact_orders_1, "dim_customer": r.dim_customer_1}
    )


def revenue_by_nation_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and lines per customer nation and order month."""
    r = _runs(spark, source_dir)
    return reports.revenue_by_nation_month(r.fact_sales_1, r.dim_geography_1)


def revenue_by_segment_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and customers per market segment and ship year."""
    r = _runs(spark, source_dir)
    return reports.revenue_by_segment_year(r.fact_sales_1, r.dim_customer_1)


def top_customers_by_net_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the highest net amount."""
    return reports.top_customers_by_net_amount(_runs(spark, source_dir).fact_sales_1)


def supplier_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each supplier's share of net revenue over staged lines that have an order."""
    first = _runs(spark, source_dir).first
    return reports.supplier_revenue_share(first.stg_lineitems, first.stg_orders)


def shipping_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-to-receipt days per ship mode."""
    return reports.shipping_delay_by_mode(_runs(spark, source_dir).fact_sales_1)


def approx_ship_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of ship-to-receipt days per ship mode."""
    return reports.approx_ship_delay_quantiles(_runs(spark, source_dir).fact_sales_1)


def late_delivery_rate_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines received after their commit date, per ship mode and ship year."""
    return reports.late_delivery_rate_by_mode(_runs(spark, source_dir).fact_sales_1)


def return_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned share of lines and revenue per region."""
    r = _runs(spark, source_dir)
    return reports.return_rate_by_region(r.fact_sales_1, r.dim_geography_1)


def customer_order_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the first run date."""
    r = _runs(spark, source_dir)
    return reports.customer_order_recency(r.fact_orders_1, run_date_of(r.first.as_of))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer cohorts and their activity in later months."""
    return reports.monthly_cohort_retention(_runs(spark, source_dir).fact_orders_1)


def monthly_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue with running total and share of the year."""
    return reports.monthly_revenue_running_total(_runs(spark, source_dir).fact_sales_1)


def revenue_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year net revenue growth per region."""
    r = _runs(spark, source_dir)
    return reports.revenue_yoy_growth(r.fact_sales_1, r.dim_geography_1)


# Calendar window the daily order report covers: the span of the delivered order dates.
DAILY_CALENDAR_START = "2018-01-01"
DAILY_CALENDAR_END = "2023-12-31"


def daily_order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and net order value per calendar day, days without orders included."""
    r = _runs(spark, source_dir)
    calendar = dim_date(spark, r.first.as_of)
    return reports.daily_order_calendar(calendar, r.fact_orders_1, DAILY_CALENDAR_START, DAILY_CALENDAR_END)


def approx_distinct_customers_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per region and order month."""
    r = _runs(spark, source_dir)
    return reports.approx_distinct_customers_by_region_month(r.fact_sales_1, r.dim_geography_1)


def revenue_by_order_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and lines per order priority and order month."""
    r = _runs(spark, source_dir)
    return reports.revenue_by_order_priority(r.fact_sales_1, r.fact_orders_1)


def revenue_by_region_as_of_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per region in which customers lived when they ordered."""
    r = _runs(spark, source_dir)
    return customer_log.revenue_by_region_as_of_order_date(r.fact_sales_1, r.logged_history)


def order_backlog_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines ordered but not shipped at each month end up to the first run."""
    r = _runs(spark, source_dir)
    return reports.order_backlog_by_month_end(r.fact_sales_1, dim_date(spark, r.first.as_of))


def executive_sales_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines, orders and customers by region, segment and month, with all subtotals."""
    r = _runs(spark, source_dir)
    return reports.executive_sales_dashboard(r.fact_sales_1, r.dim_geography_1, r.dim_customer_1)


# Months that the report on the customer base covers.
MOVEMENT_MONTHS = dt.date(1992, 1, 1), dt.date(2024, 11, 1)


def customer_base_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who joined, left or moved, per region, market segment and month."""
    return customer_log.customer_base_movement(_runs(spark, source_dir).logged_history, *MOVEMENT_MONTHS)
