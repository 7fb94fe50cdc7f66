"""Physical plans: no Python evaluation, scans prune columns, windows over rows are partitioned."""

import re

import pytest

from starmart.jobs import checks, reports, warehouse
from starmart.plans.layers import RunLayers
from starmart.sources import first_delivery

JOBS = [
    warehouse.stg_lineitems,
    warehouse.int_orders,
    warehouse.fact_sales_initial,
    reports.revenue_by_region,
    reports.top_customers_by_net_amount,
    reports.monthly_cohort_retention,
    checks.history_interval_overlaps,
    checks.quality_report,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_over_stored_fact_reads_only_needed_columns(spark, sf0001):
    from starmart.jobs.context import TwoRuns
    from starmart.plans import reports as plans

    fact = TwoRuns(spark, sf0001).fact_sales_1
    plan = _plan(plans.shipping_delay_by_mode(fact))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"ship_mode", "ship_date", "receipt_date"}
    assert "IsNotNull(ship_date)" in plan and "IsNotNull(receipt_date)" in plan


def test_dedupe_limits_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(RunLayers(spark, first_delivery(sf0001)).stg_lineitems)
    assert "WindowGroupLimit" in plan
    assert "hashpartitioning(order_id" in plan
