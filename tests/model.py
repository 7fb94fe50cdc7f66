"""A plain-Python model of the intermediate relations, from staged rows."""

from collections import defaultdict
from decimal import Decimal

import pyarrow as pa

from starmart.plans.intermediate import CUSTOMER_COLUMNS, ORDER_ROLLUP_COLUMNS, SALES_COLUMNS

MONEY = {"account_balance", "quantity", "extended_price", "discount", "tax", "net_amount", "total_price",
         "total_quantity", "gross_amount"}


def _latest(*stamps):
    return None if None in stamps else max(stamps)


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known, Decimal(0)) if known else None


def _net(line):
    if line["extended_price"] is None or line["discount"] is None:
        return None
    return line["extended_price"] * (1 - line["discount"])


def customers(staged, nations, regions):
    nation = {n["nation_id"]: n for n in nations}
    region = {r["region_id"]: r for r in regions}
    for c in staged:
        n = nation.get(c["nation_id"], {}) if c["nation_id"] is not None else {}
        r = region.get(n.get("region_id"), {}) if n.get("region_id") is not None else {}
        yield {**c, "nation_name": n.get("nation_name"), "region_id": n.get("region_id"), "region_name": r.get("region_name")}


def sales(lines, orders):
    order = {o["order_id"]: o for o in orders}
    for line in lines:
        o = order.get(line["order_id"])
        if o:
            yield {**line, "customer_id": o["customer_id"], "order_date": o["order_date"], "net_amount": _net(line),
                   "updated_at": _latest(line["updated_at"], o["updated_at"])}


def order_totals(orders, lines):
    held = defaultdict(list)
    for line in lines:
        held[line["order_id"]].append(line)
    for o in orders:
        own = held.get(o["order_id"], [])
        shipped = [x["ship_date"] for x in own if x["ship_date"] is not None]
        yield {**o, "line_count": len(own) or None, "total_quantity": _total(x["quantity"] for x in own),
               "gross_amount": _total(x["extended_price"] for x in own), "net_amount": _total(map(_net, own)),
               "min_ship_date": min(shipped, default=None), "max_ship_date": max(shipped, default=None),
               "updated_at": _latest(o["updated_at"], max((x["updated_at"] for x in own), default=None))}


def _table(rows, columns):
    rows = list(rows)

    def kind(name):
        if name in MONEY:
            return pa.decimal128(38, 6)
        if name.endswith("_date"):
            return pa.date32()
        if name == "updated_at":
            return pa.timestamp("us")
        return pa.int64() if name.endswith(("_id", "_count", "_number")) else pa.string()

    return pa.table({name: pa.array([row[name] for row in rows], kind(name)) for name in columns})


def add_intermediate_relations(con, sql):
    """Create the three relations as tables of a DuckDB connection; ``sql(name)`` gives a staged relation's SQL."""

    def staged(name):
        relation = con.sql(sql(name))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]

    lines, orders = staged("stg_lineitems"), staged("stg_orders")
    made = {
        "int_customer": _table(customers(staged("stg_customers"), staged("stg_nations"), staged("stg_regions")), CUSTOMER_COLUMNS),
        "int_sales": _table(sales(lines, orders), SALES_COLUMNS),
        "int_orders": _table(order_totals(orders, lines), ORDER_ROLLUP_COLUMNS),
    }
    for name, table in made.items():
        con.register(f"{name}_rows", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return con

