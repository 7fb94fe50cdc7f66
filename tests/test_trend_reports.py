"""The customer dimension and reports over months, years and segments, against plain Python over their inputs."""

import hashlib
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from starmart.jobs import checks, reports, warehouse
from starmart.jobs.context import TwoRuns
from starmart.plans.audits import customer_version_diff


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def sales(spark, folder):
    return warehouse.fact_sales_initial(spark, folder).collect()


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_customer_versions_have_keys_and_flags(spark, folder):
    history = warehouse.customer_history_update(spark, folder).collect()
    found = warehouse.dim_customer(spark, folder).collect()
    expected = {}
    for r in history:
        stamp = "_dbt_utils_surrogate_key_null_" if r.valid_from is None else f"{r.valid_from:%Y-%m-%d %H:%M:%S}.{r.valid_from.microsecond // 1000:03}"
        key = hashlib.md5(f"{r.customer_id}-{stamp}".encode()).hexdigest()
        expected[key] = (*r, key, r.valid_to is None)
    assert len(expected) == len(history) == len(found)
    assert {r.customer_scd_key: tuple(r) for r in found} == expected
    current = warehouse.current_customers(spark, folder)
    assert sorted(map(tuple, current.collect())) == sorted(tuple(r[c] for c in current.columns) for r in found if r.is_current)


def test_revenue_by_segment_and_year(spark, folder, sales):
    segments = dict(TwoRuns(spark, folder).dim_customer_1.select("customer_scd_key", "market_segment").collect())
    groups = _grouped(sales, lambda r: (segments.get(r.customer_scd_key), r.ship_date and r.ship_date.year))
    expected = {k: (_sum(r.net_amount for r in rows), len({r.customer_id for r in rows} - {None})) for k, rows in groups.items()}
    found = reports.revenue_by_segment_year(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.market_segment, r.ship_year): (r.revenue, r.customers) for r in found} == expected


def test_running_total_of_months(spark, folder, sales):
    groups = _grouped((r for r in sales if r.ship_date), lambda r: f"{r.ship_date:%Y-%m}")
    revenue = {month: _sum(r.net_amount for r in rows) or Decimal(0) for month, rows in sorted(groups.items())}
    found = reports.monthly_revenue_running_total(spark, folder).orderBy("year_month").collect()
    assert {r.year_month: r.revenue for r in found} == revenue
    total = Decimal(0)
    for r in found:
        total += r.revenue
        year = sum(v for month, v in revenue.items() if month[:4] == r.year_month[:4])
        assert r.running_total == total
        assert r.year_share == (pytest.approx(float(r.revenue / year)) if year else None)


def test_growth_over_the_year_before(spark, folder, sales):
    regions = dict(TwoRuns(spark, folder).dim_geography_1.select("geo_scd_key", "region_name").collect())
    known = (r for r in sales if r.ship_date and r.geo_scd_key in regions)
    revenue = {k: _sum(r.net_amount for r in rows) for k, rows in _grouped(known, lambda r: (regions[r.geo_scd_key], r.ship_date.year)).items()}
    found = reports.revenue_yoy_growth(spark, folder).collect()
    assert {(r.region_name, r.ship_year): r.revenue for r in found} == revenue and len(found) == len(revenue)
    for r in found:
        prior = revenue.get((r.region_name, r.ship_year - 1))
        assert r.prior_revenue == prior
        assert r.growth == (pytest.approx(float(r.revenue / prior - 1)) if prior and r.revenue is not None else None)


def test_customers_who_order_again(spark, folder):
    orders = [r for r in warehouse.fact_orders_initial(spark, folder).collect() if r.customer_id is not None and r.order_date]
    months = {c: {12 * r.order_date.year + r.order_date.month - 1 for r in rows} for c, rows in _grouped(orders, lambda r: r.customer_id).items()}
    active, size = defaultdict(int), defaultdict(int)
    for held in months.values():
        first = min(held)
        cohort = f"{first // 12:04}-{first % 12 + 1:02}"
        size[cohort] += 1
        for month in held:
            active[cohort, month - first] += 1
    found = reports.monthly_cohort_retention(spark, folder).collect()
    assert {(r.cohort, r.months_since): (r.active_customers, r.cohort_size) for r in found} == {k: (n, size[k[0]]) for k, n in active.items()}


def test_moves_between_segments(spark, folder):
    runs = TwoRuns(spark, folder)
    before, after = (dict(run.stg_customers.select("customer_id", "market_segment").collect()) for run in (runs.first, runs.second))
    expected = defaultdict(int)
    for customer in before.keys() & after.keys():
        if before[customer] != after[customer]:
            expected[before[customer], after[customer]] += 1
    found = checks.segment_migration_matrix(spark, folder).collect()
    assert {(r.from_segment, r.to_segment): r.customers for r in found} == expected


def test_changed_attributes_of_versions(spark):
    # Made-up customers: one with three versions out of order, one that only gets a later time, one with one version.
    rows = [
        (1, "2021-01-01", "ANN", "A", "1", 3, 20, None),
        (1, "2020-01-01", "ANN", "A", "1", None, 10, "BUILDING"),
        (1, "2022-01-01", "ANN", "B", "1", 3, 20, None),
        (2, "2020-01-01", None, "C", "2", 4, None, "BUILDING"),
        (2, "2021-01-01", None, "C", "2", 4, None, "BUILDING"),
        (3, "2020-01-01", "BO", "D", "3", 5, 7, "BUILDING"),
    ]
    names = "customer_id long, valid_from string, customer_name string, customer_address string, customer_phone string, nation_id long, account_balance int, market_segment string"
    found = customer_version_diff(spark.createDataFrame(rows, names)).collect()
    assert len(found) == 4 and {tuple(r) for r in found} == {
        (1, "2021-01-01", "nation_id", None, "3"),
        (1, "2021-01-01", "account_balance", "10", "20"),
        (1, "2021-01-01", "market_segment", "BUILDING", None),
        (1, "2022-01-01", "customer_address", "A", "B"),
    }
