"""Data-check and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.context import TwoRuns
from starmart.operators import high_water_mark
from starmart.plans import audits
from starmart.plans.marts import dim_date
from starmart.plans.quality import null_key_report as build_null_key_report
from starmart.plans.quality import quality_report as build_quality_report
from starmart.plans.reports import run_date_of
from starmart.sources import read_source

# Moment at which the point-in-time customer lookup resolves versions.
POINT_IN_TIME = "2024-11-01 00:00:00"


def raw_line_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw line keys delivered more than once, with their counts."""
    return audits.raw_line_key_duplicates(read_source(spark, source_dir, "lineitem", "src_lineitem"))


def merge_key_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys in the second line delivery that must be settled before a merge."""
    return audits.merge_key_rejects(read_source(spark, source_dir, "lineitem", "src2_lineitem"))


def receipt_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw receipt and commit texts parsed as zoneless timestamps."""
    return audits.receipt_timestamps(read_source(spark, source_dir, "lineitem", "src_lineitem"))


def source_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared columns of the first-load extracts: present and castable."""
    tables = {"region": "src_region", "nation": "src_nation", "customer": "src_customer",
              "orders": "src_orders", "lineitem": "src_lineitem"}
    return audits.source_conformance(spark, source_dir, tables)


def null_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the required columns of the first-run staged relations."""
    return build_null_key_report(TwoRuns(spark, source_dir, store=False).first.staged())


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check over the first build's staged, intermediate and mart relations."""
    r = TwoRuns(spark, source_dir, store=False)
    f = r.first
    relations = {
        **f.staged(),
        "int_customer": f.int_customer,
        "int_geography": f.int_geography,
        "int_sales": f.int_sales,
        "int_orders": f.int_orders,
        "dim_customer": r.dim_customer_1,
        "dim_geography": r.dim_geography_1,
        "dim_date": dim_date(spark, f.as_of),
        "fact_sales": r.fact_sales_1,
        "fact_orders": r.fact_orders_1,
    }
    return build_quality_report(relations, f.as_of)


def discount_tax_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-build sales rows whose discount or tax lies outside [0, 1]."""
    fact = TwoRuns(spark, source_dir, store=False).fact_sales_1
    return audits.range_violations(fact, "sales_line_key", ["discount", "tax"], 0, 1)


def negative_net_amount_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-build sales rows with a negative net amount."""
    fact = TwoRuns(spark, source_dir, store=False).fact_sales_1
    return fact.where(F.col("net_amount") < 0).select("sales_line_key", "order_id", "line_number", "net_amount")


def future_dated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-run fact rows dated after that run's date."""
    r = TwoRuns(spark, source_dir)
    return audits.future_dated_rows(r.fact_orders_2, r.fact_sales_2, run_date_of(r.second.as_of))


def multiple_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with more than one current version after the second run."""
    return audits.multiple_current_versions(TwoRuns(spark, source_dir).dim_customer_2)


def history_interval_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping validity intervals in the customer history after the second run."""
    return audits.history_interval_overlaps(TwoRuns(spark, source_dir).customer_history_2)


def fact_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-build sales version keys that are missing or dangling."""
    r = TwoRuns(spark, source_dir, store=False)
    return audits.fact_referential_integrity(r.fact_sales_1, r.dim_customer_1, r.dim_geography_1)


def fact_sales_dangling_after_second_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts of both runs whose version keys are missing from the dimensions after the second run."""
    r = TwoRuns(spark, source_dir)
    return audits.fact_referential_integrity(r.fact_sales_2, r.dim_customer_2, r.dim_geography_2)


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines without a staged order."""
    f = TwoRuns(spark, source_dir, store=False).first
    return audits.orphan_lines(f.stg_lineitems, f.stg_orders)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders without staged lines."""
    f = TwoRuns(spark, source_dir, store=False).first
    return audits.orders_without_lines(f.stg_orders, f.stg_lineitems)


def customer_nation_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose nation or region is missing."""
    f = TwoRuns(spark, source_dir, store=False).first
    return audits.customer_nation_orphans(f.int_customer, f.stg_nations, f.stg_regions)


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stated total disagrees with their lines."""
    f = TwoRuns(spark, source_dir, store=False).first
    return audits.order_total_reconciliation(f.int_orders, f.stg_lineitems)


def fact_net_total_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales against order fact net revenue per order month after the first build."""
    r = TwoRuns(spark, source_dir, store=False)
    return audits.fact_net_total_parity(r.fact_sales_1, r.fact_orders_1)


def customer_version_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed tracked attributes per customer version after the second run."""
    return audits.customer_version_diff(TwoRuns(spark, source_dir).customer_history_2)


def point_in_time_customer_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-run sales lines with the customer version valid at a fixed moment."""
    r = TwoRuns(spark, source_dir)
    return audits.point_in_time_customer_lookup(r.fact_sales_2, r.dim_customer_2, POINT_IN_TIME)


def segment_migration_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose staged segment changed between the two customer extracts."""
    r = TwoRuns(spark, source_dir, store=False)
    return audits.segment_migration_matrix(r.first.stg_customers, r.second.stg_customers)


def sales_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental cursors of the stored first-build facts."""
    r = TwoRuns(spark, source_dir)
    return audits.high_water_marks(r.fact_sales_1, r.fact_orders_1)


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-delivery lines skipped by the incremental load (on or before the stored mark)."""
    r = TwoRuns(spark, source_dir)
    mark = high_water_mark(r.fact_sales_1, "ship_date")
    raw2 = read_source(spark, source_dir, "lineitem", "src2_lineitem")
    return audits.late_line_report(r.second.int_sales, raw2, r.fact_sales_1, mark)
