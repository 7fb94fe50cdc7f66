"""Sales reports with totals over months and groups, against plain Python over the stored facts."""

import calendar
import collections
import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import checks, reports, warehouse
from starmart.jobs.context import TwoRuns
from starmart.plans.reports import executive_sales_dashboard


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def sales(spark, folder):
    return warehouse.fact_sales_initial(spark, folder).collect()


def _month(day):
    return None if day is None else day.strftime("%Y-%m")


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_backlog_at_month_ends(spark, folder, sales):
    dated = [r for r in sales if r.order_date and r.ship_date]
    found = reports.order_backlog_by_month_end(spark, folder).orderBy("month_end_date").collect()
    ends = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in range(1992, 2025) for m in range(1, 13)][:390]
    assert [r.month_end_date for r in found] == ends
    for r in found:
        lines = [x for x in dated if x.order_date <= r.month_end_date < x.ship_date]
        oldest = min((x.order_date for x in lines), default=None)
        assert (r.open_lines, r.open_amount, r.oldest_order_date) == (len(lines), _sum(x.net_amount for x in lines) or 0, oldest)


def _dashboard(lines, regions, segments):
    rows = [((regions.get(r.geo_scd_key), segments.get(r.customer_scd_key), _month(r.order_date)), r) for r in lines]
    for totals in itertools.product([False, True], repeat=3):
        groups = collections.defaultdict(list)
        for group, r in rows:
            groups[tuple(None if t else g for g, t in zip(group, totals))].append(r)
        for group, held in groups.items():
            yield (*group, *totals, _sum(r.net_amount for r in held), len(held), len({r.order_id for r in held}),
                   len({r.customer_id for r in held} - {None}))


def _names(spark, runs):
    regions = dict(runs.dim_geography_1.select("geo_scd_key", "region_name").collect())
    return regions, dict(runs.dim_customer_1.select("customer_scd_key", "market_segment").collect())


def test_dashboard(spark, folder, sales):
    expected = _dashboard(sales, *_names(spark, TwoRuns(spark, folder)))
    found = [tuple(r) for r in reports.executive_sales_dashboard(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_dashboard_counts_no_order_twice(spark, sf0001):
    runs = TwoRuns(spark, sf0001)
    odd = F.col("line_number") % 2 == 1
    # Lines of one order point to different customers and versions.
    mixed = runs.fact_sales_1.withColumns({
        "geo_scd_key": F.when(odd, F.col("geo_scd_key")), "customer_id": F.when(odd, F.col("customer_id")).otherwise(1),
    })
    found = [tuple(r) for r in executive_sales_dashboard(mixed, runs.dim_geography_1, runs.dim_customer_1).collect()]
    assert sorted(found, key=repr) == sorted(_dashboard(mixed.collect(), *_names(spark, runs)), key=repr)


def test_revenue_by_order_priority(spark, folder, sales):
    priorities = {r.order_id: r.order_priority for r in warehouse.fact_orders_initial(spark, folder).collect()}
    groups = collections.defaultdict(list)
    for r in sales:
        groups[priorities[r.order_id], _month(r.order_date)].append(r.net_amount)
    found = {(r.order_priority, r.year_month): (r.revenue, r.lines) for r in reports.revenue_by_order_priority(spark, folder).collect()}
    assert found == {group: (_sum(amounts), len(amounts)) for group, amounts in groups.items()}


def test_dangling_keys_after_the_second_run(spark, sf0001):
    customers = {r.customer_scd_key for r in warehouse.dim_customer(spark, sf0001).collect()}
    geographies = {r.geo_scd_key for r in warehouse.dim_geography(spark, sf0001).collect()}
    expected = set()
    for r in warehouse.fact_sales_incremental(spark, sf0001).collect():
        for name, keys in (("customer_scd_key", customers), ("geo_scd_key", geographies)):
            if r[name] not in keys:
                expected.add((r.sales_line_key, name, "missing" if r[name] is None else "dangling"))
    found = [tuple(r) for r in checks.fact_sales_dangling_after_second_run(spark, sf0001).collect()]
    assert len(found) == len(expected) and set(found) == expected
