"""Reference SQL (DuckDB dialect) for the first-run relations, used to test the Spark plans.

Each ``.sql`` file holds one relation's SELECT over the raw extracts (``src_*``) or other relations;
``reference_sql(name)`` assembles it with every relation it depends on as a common table expression. The relations in
``GIVEN`` have no SQL; whoever runs a query that reads them provides them as tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
GIVEN = {"int_customer", "int_orders", "int_sales"}

# Relations each reference query reads, besides the raw extracts.
DEPENDENCIES: dict[str, list[str]] = {
    "customer_feed": [],
    "nation_feed": [],
    "stg_customers": ["customer_feed"],
    "stg_nations": ["nation_feed"],
    "stg_regions": [],
    "stg_orders": [],
    "stg_lineitems": [],
    "int_geography": ["stg_nations", "stg_regions"],
    "customer_history_initial": ["int_customer"],
    "geography_history": ["int_geography"],
    "dim_geography": ["geography_history"],
    "dim_customer_initial": ["customer_history_initial"],
    "customer_version_keys": ["dim_customer_initial", "dim_geography"],
    "fact_sales_initial": ["int_sales", "customer_version_keys"],
    "fact_orders_initial": ["int_orders", "customer_version_keys"],
    "revenue_by_region": ["fact_sales_initial", "dim_geography"],
    "raw_line_key_duplicates": [],
    "orphan_lines": ["stg_lineitems", "stg_orders"],
    "orders_without_lines": ["stg_orders", "stg_lineitems"],
    "negative_net_amount_lines": ["fact_sales_initial"],
    "discount_tax_range_violations": ["fact_sales_initial"],
    "mart_row_counts": ["fact_sales_initial", "fact_orders_initial", "dim_customer_initial"],
    "revenue_by_nation_month": ["fact_sales_initial", "dim_geography"],
    "shipping_delay_by_mode": ["fact_sales_initial"],
    "late_delivery_rate_by_mode": ["fact_sales_initial"],
    "return_rate_by_region": ["fact_sales_initial", "dim_geography"],
    "customer_order_recency": ["fact_orders_initial"],
    "fact_net_total_parity": ["fact_sales_initial", "fact_orders_initial"],
    "order_total_reconciliation": ["int_orders", "stg_lineitems"],
    "customer_nation_orphans": ["int_customer", "stg_nations", "stg_regions"],
    "top_customers_by_net_amount": ["fact_sales_initial"],
    "daily_order_calendar": ["fact_orders_initial"],
}


def _body(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDENCIES.get(name, []):
        if dep not in GIVEN:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` over the raw extracts."""
    chain = _order(name, [])
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in chain[:-1]]
    body = _body(name)
    return f"WITH {', '.join(ctes)}\n{body}" if ctes else body


def stands_alone(name: str) -> bool:
    """Whether the SQL of ``name`` reads the raw extracts only."""
    return all(dep not in GIVEN and stands_alone(dep) for dep in DEPENDENCIES[name])


def available() -> list[str]:
    return sorted(DEPENDENCIES)
