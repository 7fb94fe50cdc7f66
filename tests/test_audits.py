"""Audits and reports checked against brute-force Python over the same rows."""

import collections
import datetime as dt
import decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.jobs import checks, reports, warehouse


def _raw(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_raw_line_key_duplicates_brute_force(spark, sf001):
    counts = collections.Counter(
        (r["l_orderkey"], r["l_linenumber"]) for r in _raw(sf001, "src_lineitem")
        if r["l_orderkey"] is not None and r["l_linenumber"] is not None
    )
    expected = {k: n for k, n in counts.items() if n > 1}
    got = {(r.l_orderkey, r.l_linenumber): r.occurrences for r in checks.raw_line_key_duplicates(spark, sf001).collect()}
    assert got == expected


def test_merge_key_rejects_brute_force(spark, sf001):
    rows = _raw(sf001, "src2_lineitem")
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[(r["l_orderkey"], r["l_linenumber"])].append(tuple(sorted(r.items())))
    expected = {k: (len(v), len(set(v))) for k, v in by_key.items() if None in k or len(v) > 1}
    got = {(r.l_orderkey, r.l_linenumber): (r.rows, r.distinct_rows) for r in checks.merge_key_rejects(spark, sf001).collect()}
    assert got == expected


def test_top_customers_brute_force(spark, sf001):
    fact = warehouse.fact_sales_initial(spark, sf001).select("customer_id", "order_id", "net_amount").collect()
    totals = collections.defaultdict(lambda: [None, set()])
    for r in fact:
        if r.customer_id is None:
            continue
        t = totals[r.customer_id]
        if r.net_amount is not None:
            t[0] = (t[0] or decimal.Decimal(0)) + r.net_amount
        t[1].add(r.order_id)
    ranked = sorted(((c, t, len(o)) for c, (t, o) in totals.items() if t is not None), key=lambda x: (-x[1], x[0]))
    got = [(r.customer_id, r.total, r.orders, r.position) for r in reports.top_customers_by_net_amount(spark, sf001).collect()]
    assert sorted(got, key=lambda x: x[3]) == [(c, t, n, i + 1) for i, (c, t, n) in enumerate(ranked[:100])]


def test_approx_reports_within_bounds(spark, sf001):
    fact = warehouse.fact_sales_initial(spark, sf001)
    delays = collections.defaultdict(list)
    for r in fact.where("ship_date is not null and receipt_date is not null").select("ship_mode", "ship_date", "receipt_date").collect():
        delays[r.ship_mode].append((r.receipt_date - r.ship_date).days)
    for r in reports.approx_ship_delay_quantiles(spark, sf001).collect():
        values = sorted(delays[r.ship_mode])
        assert r.lines == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1

    exact = {
        (r.region_name, r.year_month): r.n
        for r in fact.join(warehouse.dim_geography(spark, sf001).select("geo_scd_key", "region_name"), "geo_scd_key")
        .selectExpr("region_name", "date_format(order_date, 'yyyy-MM') as year_month", "customer_id")
        .groupBy("region_name", "year_month").agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    approx = {(r.region_name, r.year_month): r.customers for r in reports.approx_distinct_customers_by_region_month(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_daily_calendar_covers_every_day(spark, sf001):
    rows = reports.daily_order_calendar(spark, sf001).collect()
    days = [r.date_day for r in rows]
    assert len(days) == len(set(days)) == (dt.date(2023, 12, 31) - dt.date(2018, 1, 1)).days + 1
    orders = warehouse.fact_orders_initial(spark, sf001)
    in_range = orders.where("order_date between '2018-01-01' and '2023-12-31'").count()
    assert sum(r.orders for r in rows) == in_range


def test_supplier_shares_add_up(spark, sf001):
    shares = [r.share for r in reports.supplier_revenue_share(spark, sf001).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9
