"""Relations are stored with the report of their declared checks."""

import glob
from decimal import Decimal

from starmart.plans import quality
from starmart.plans.audits import order_total_reconciliation


def test_report_counts_known_bad_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(quality, "new_work_dir", lambda _, label: f"{tmp_path}/{label}")
    rows = [(1, "EUROPE"), (1, "ASIA"), (2, None), (None, None)]  # made up: a repeated key and missing values
    stored = quality.store_checked("stg_regions", spark.createDataFrame(rows, "region_id long, region_name string"), "2024-07-01")
    assert stored.count() == 4
    report = spark.read.parquet(*glob.glob(f"{tmp_path}/*/stg_regions_checks"))
    found = {(r.column_name, r.check_name): (r.failures, r.status) for r in report.collect()}
    assert found == {
        ("region_id", "not_null"): (1, "fail"),
        ("region_name", "not_null"): (2, "fail"),
        ("region_id", "unique"): (1, "fail"),
    }


def test_orders_reconcile_with_a_large_tax(spark):
    orders = spark.createDataFrame([(1, Decimal("1510.00"), 1)], "order_id long, total_price decimal(18,2), line_count long")
    lines = spark.createDataFrame(
        [(1, Decimal("10.00"), Decimal("150"), Decimal("0"))],
        "order_id long, extended_price decimal(18,2), tax decimal(18,4), discount decimal(18,4)",
    )
    assert order_total_reconciliation(orders, lines).isEmpty()
