"""The Spark relations against their reference SQL (DuckDB) on the shared test tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from starmart.jobs import checks, reports, warehouse
from starmart.plans.sql import GIVEN, available, reference_sql
from tests.model import add_intermediate_relations

JOBS = {n: getattr(m, n) for m in (checks, reports, warehouse) for n in dir(m) if not n.startswith("_")}
CHECKED = [n for n in [*available(), *sorted(GIVEN)] if n in JOBS]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()))
    if isinstance(v, float):
        return ("f", f"{v:.10g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    return ("v", "" if v is None else str(v), v is None)


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return add_intermediate_relations(con, reference_sql)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(folder):
    return _duck(folder)


def test_regions_are_ranked_by_revenue(spark, sf001):
    report = reports.revenue_by_region(spark, sf001).collect()
    assert sorted(r.position for r in report) == list(range(1, len(report) + 1))
    positions = sorted(report, key=lambda r: r.position)
    assert all(a.revenue >= b.revenue for a, b in zip(positions, positions[1:]))
