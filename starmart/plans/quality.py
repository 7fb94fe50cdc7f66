"""Declared data checks of the warehouse and the quality report that runs them.

Row-level checks on one relation (not-null and range) are folded into a single aggregation pass
per relation; each uniqueness check is one grouped count (partial counts combined map-side); the
relation-level checks (one current version per customer, no future dates, no negative revenue) are
filtered counts. The report lists every check with its failure count and status.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import packed_key, unpacked_key
from starmart.operators import single_current
from starmart.sources.storage import new_work_dir, write_relation

LOG = logging.getLogger(__name__)

# Columns that must never be NULL, per relation.
NOT_NULL: dict[str, list[str]] = {
    "stg_customers": ["customer_id", "customer_name", "nation_id", "updated_at"],
    "stg_orders": ["order_id", "customer_id", "order_date", "updated_at"],
    "stg_lineitems": ["order_id", "line_number", "ship_date", "updated_at"],
    "stg_nations": ["nation_id", "nation_name", "region_id"],
    "stg_regions": ["region_id", "region_name"],
    "int_customer": ["customer_id", "updated_at"],
    "int_geography": ["geo_id", "updated_at"],
    "int_sales": ["order_id", "line_number", "ship_date"],
    "int_orders": ["order_id", "order_date"],
    "dim_customer": ["customer_scd_key", "customer_id", "is_current"],
    "dim_geography": ["geo_scd_key", "nation_id", "region_id", "is_current"],
    "dim_date": ["date_day"],
    "fact_sales": ["sales_line_key", "ship_date", "net_amount", "customer_scd_key", "geo_scd_key"],
    "fact_orders": ["order_fact_key", "order_id", "order_date"],
}

# Columns whose non-NULL values must be unique, per relation.
UNIQUE: dict[str, list[str]] = {
    "stg_customers": ["customer_id"],
    "stg_orders": ["order_id"],
    "stg_nations": ["nation_id"],
    "stg_regions": ["region_id"],
    "int_customer": ["customer_id"],
    "int_geography": ["geo_id"],
    "int_orders": ["order_id"],
    "dim_customer": ["customer_scd_key"],
    "dim_geography": ["geo_scd_key"],
    "dim_date": ["date_day"],
    "fact_sales": ["sales_line_key"],
    "fact_orders": ["order_fact_key", "order_id"],
}

# Closed-interval bounds (lower, upper; None is open) per relation and column; NULL passes.
RANGES: dict[str, list[tuple[str, float | None, float | None]]] = {
    "fact_sales": [("net_amount", 0, None), ("discount", 0, 1), ("tax", 0, 1)],
    "fact_orders": [("net_amount", 0, None)],
}

REPORT_COLUMNS = ["relation", "column_name", "check_name", "failures", "status"]


def _row_checks(name: str, df: DataFrame) -> DataFrame | None:
    exprs: list[tuple[str, str, Column]] = []
    for c in NOT_NULL.get(name, []):
        exprs.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, lo, hi in RANGES.get(name, []):
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        label = "accepted_range" if hi is None else "between"
        exprs.append((c, label, F.count_if(F.coalesce(bad, F.lit(False)))))
    if not exprs:
        return None
    agg = df.agg(*[e.alias(f"_c{i}") for i, (_, _, e) in enumerate(exprs)])
    rows = ", ".join(f"'{c}', '{label}', `_c{i}`" for i, (c, label, _) in enumerate(exprs))
    return agg.selectExpr(
        f"'{name}' as relation", f"stack({len(exprs)}, {rows}) as (column_name, check_name, failures)"
    )


def _unique_check(name: str, df: DataFrame, col: str) -> DataFrame:
    value = [F.col(col)]
    if dict(df.dtypes)[col] == "string":  # hashed keys are grouped by their bytes, any other text as it is
        is_hash = F.coalesce(unpacked_key(packed_key(col)) == F.col(col), F.lit(False))
        value = [F.when(is_hash, packed_key(col)), F.when(~is_hash, F.col(col))]
    dupes = (
        df.where(F.col(col).isNotNull())
        .groupBy(*value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return dupes.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("relation"), F.lit(col).alias("column_name"), F.lit("unique").alias("check_name"),
        "failures",
    )


def _count_check(df: DataFrame, relation: str, column: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        "failures",
    )


def quality_report(relations: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """Run every declared check on the relations given; one row per check with its status."""
    run_date = dt.date.fromisoformat(as_of[:10])
    parts: list[DataFrame] = []
    for name, df in relations.items():
        rows = _row_checks(name, df)
        if rows is not None:
            parts.append(rows)
        for col in UNIQUE.get(name, []):
            parts.append(_unique_check(name, df, col))
    if "dim_customer" in relations:
        parts.append(_count_check(single_current(relations["dim_customer"], ["customer_id"]),
                                  "dim_customer", "customer_id", "single_current_version"))
    if "fact_orders" in relations:
        parts.append(_count_check(relations["fact_orders"].where(F.col("order_date") > F.lit(run_date)),
                                  "fact_orders", "order_date", "no_future_date"))
    if "fact_sales" in relations:
        sales = relations["fact_sales"]
        parts.append(_count_check(sales.where(F.col("ship_date") > F.lit(run_date)),
                                  "fact_sales", "ship_date", "no_future_date"))
        parts.append(_count_check(sales.where(F.col("net_amount") < 0),
                                  "fact_sales", "net_amount", "non_negative"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "relation", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def store_checked(name: str, df: DataFrame, as_of: str) -> DataFrame:
    """Store a relation, run its declared checks on the stored copy and keep their report beside it.

    Failed checks are logged and don't stop the job: extracts are dirty, and the report says where. Returns the stored
    relation; the report is its neighbour ``<name>_checks``.
    """
    work = new_work_dir(df.sparkSession, "checked")
    stored = write_relation(df, f"{work}/{name}")
    report = write_relation(quality_report({name: stored}, as_of), f"{work}/{name}_checks")
    for row in report.where("failures > 0").collect():  # one row per declared check at most
        LOG.warning("%s.%s fails %s in %d rows", row.relation, row.column_name, row.check_name, row.failures)
    return stored


NULL_KEY_COLUMNS: dict[str, list[str]] = {
    name: NOT_NULL[name] for name in ("stg_customers", "stg_orders", "stg_lineitems", "stg_nations", "stg_regions")
}


def null_key_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count per required column of the staged relations, with pass/fail."""
    parts = []
    for name, cols in NULL_KEY_COLUMNS.items():
        df = staged[name]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(agg.selectExpr(f"'{name}' as relation", f"stack({len(cols)}, {stack}) as (column_name, null_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "relation", "column_name", F.col("null_rows").cast("bigint"), (F.col("null_rows") == 0).alias("passed")
    )
