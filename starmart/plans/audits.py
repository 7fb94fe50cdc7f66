"""Audits of raw deliveries, staged relations, histories and facts.

Each returns the offending rows (an empty result passes) or a per-item report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import year_month
from starmart.operators import single_current, unique
from starmart.sources import REQUIRED_COLUMNS, SOURCE_SCHEMAS, STAGING_TYPES, table_path
from starmart.sources.catalog import DATE_TEXT_COLUMNS

DEC = "decimal(38,6)"


def raw_line_key_duplicates(raw_lines: DataFrame) -> DataFrame:
    """Raw (order, line number) keys delivered on more than one row, with their counts."""
    return unique(raw_lines, ["l_orderkey", "l_linenumber"])


def merge_key_rejects(raw_lines: DataFrame) -> DataFrame:
    """Raw line keys that would corrupt a merge: a NULL part, or more than one row.

    ``distinct_rows`` counts distinct whole rows (NULLs equal). Whole rows are first grouped,
    which collapses exact repeats per task before the shuffle, then grouped again by key.
    """
    key = ["l_orderkey", "l_linenumber"]
    whole = raw_lines.groupBy(*raw_lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(
        F.col("l_orderkey").isNull() | F.col("l_linenumber").isNull() | (F.col("rows") > 1)
    )


def range_violations(fact: DataFrame, key: str, cols: list[str], lo, hi) -> DataFrame:
    """One row per (key, column) whose value lies outside ``[lo, hi]``; NULL passes."""
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = fact.selectExpr(key, f"stack({len(cols)}, {stack}) as (column_name, value)")
    return long.where((F.col("value") < F.lit(lo)) | (F.col("value") > F.lit(hi)))


def future_dated_rows(fact_orders: DataFrame, fact_sales: DataFrame, run_date: str) -> DataFrame:
    """Fact rows dated strictly after the run date, from both facts."""
    day = F.lit(run_date).cast("date")
    orders = fact_orders.where(F.col("order_date") > day).select(
        F.lit("fact_orders").alias("fact_name"), F.col("order_fact_key").alias("row_key"),
        F.col("order_date").alias("checked_date"),
    )
    sales = fact_sales.where(F.col("ship_date") > day).select(
        F.lit("fact_sales").alias("fact_name"), F.col("sales_line_key").alias("row_key"),
        F.col("ship_date").alias("checked_date"),
    )
    return orders.unionByName(sales)


def multiple_current_versions(dim_customer: DataFrame) -> DataFrame:
    """Customers with two or more current versions."""
    return single_current(dim_customer, ["customer_id"])


def history_interval_overlaps(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Pairs of versions of one key whose half-open validity intervals share a moment.

    Never compares all pairs of a key. One window pass (versions ordered by ``valid_from``) marks
    rows that start before an earlier version has ended ("late" rows) and rows that end after the
    next version starts ("long" rows); only these candidates are paired, so a correct history does
    no pairing work at all. Degenerate rows (``valid_to <= valid_from``) pair with themselves.
    """
    inf = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    rows = history.select(key, "valid_from", F.coalesce(F.col("valid_to"), inf).alias("_to"))
    order = Window.partitionBy(key).orderBy("valid_from", "_to")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.select(
        "*",
        F.row_number().over(order).alias("_id"),
        F.max(F.when(F.col("_to") > F.col("valid_from"), F.col("_to"))).over(before).alias("_reach"),
        F.lead("valid_from").over(order).alias("_next_from"),
    )
    nonempty = F.col("_to") > F.col("valid_from")
    late = marked.where(nonempty & (F.col("_reach") > F.col("valid_from")))
    long = marked.where(nonempty & (F.col("_next_from").isNotNull()) & (F.col("_to") > F.col("_next_from")))
    pairs = (
        long.alias("a")
        .join(late.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"))
        .where(
            (F.col("a._id") != F.col("b._id"))
            & (F.col("a.valid_from") <= F.col("b.valid_from"))
            & (F.col("b.valid_from") < F.col("a._to"))
            & ((F.col("a.valid_from") < F.col("b.valid_from")) | (F.col("a._id") < F.col("b._id")))
        )
        .select(F.col(f"a.{key}").alias(key), F.col("a.valid_from").alias("first_valid_from"),
                F.col("b.valid_from").alias("second_valid_from"))
    )
    degenerate = history.where(F.col("valid_to") <= F.col("valid_from")).select(
        key, F.col("valid_from").alias("first_valid_from"), F.col("valid_from").alias("second_valid_from")
    )
    return pairs.unionByName(degenerate).distinct()


def fact_referential_integrity(fact_sales: DataFrame, dim_customer: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Fact version keys that are NULL ('missing') or absent from their dimension ('dangling')."""
    cust = dim_customer.select("customer_scd_key").distinct().withColumn("_c", F.lit(True))
    geo = dim_geography.select("geo_scd_key").distinct().withColumn("_g", F.lit(True))
    checked = fact_sales.select("sales_line_key", "customer_scd_key", "geo_scd_key") \
        .join(cust, "customer_scd_key", "left").join(geo, "geo_scd_key", "left")

    def problem(col: str, flag: str) -> Column:
        return F.when(F.col(col).isNull(), F.lit("missing")).when(F.col(flag).isNull(), F.lit("dangling"))

    long = checked.select(
        "sales_line_key",
        F.inline(F.array(
            F.struct(F.lit("customer_scd_key").alias("key_name"), problem("customer_scd_key", "_c").alias("problem")),
            F.struct(F.lit("geo_scd_key").alias("key_name"), problem("geo_scd_key", "_g").alias("problem")),
        )),
    )
    return long.where(F.col("problem").isNotNull())


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines whose order is missing (the sales fact drops them)."""
    return lines.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "line_number", "ship_date", "extended_price"
    )


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Staged orders with no staged line (they carry NULL totals)."""
    return orders.join(lines.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "order_status"
    )


def customer_nation_orphans(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers whose nation, or whose nation's region, is NULL or unknown."""
    n = nations.select("nation_id", F.lit(True).alias("_n"))
    r = regions.select("region_id", F.lit(True).alias("_r"))
    checked = customers.select("customer_id", "nation_id", "region_id").join(n, "nation_id", "left").join(
        r, "region_id", "left"
    )
    reason = F.when(F.col("_n").isNull(), F.lit("no_nation")).when(F.col("_r").isNull(), F.lit("no_region"))
    return checked.select("customer_id", "nation_id", "region_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stated total differs by more than 0.01 from the total recomputed from lines.

    Line totals are exact decimals (price x (1 + tax) x (1 - discount) kept at ten places),
    summed, then rounded half away from zero to cents. Orders without a stated total or without
    lines are listed too.
    """
    term = (
        F.col("extended_price").cast("decimal(18,2)")
        * (F.lit(1) + F.col("tax")).cast("decimal(9,4)")
        * (F.lit(1) - F.col("discount")).cast("decimal(9,4)")
    )
    usable = F.col("extended_price").isNotNull() & F.col("tax").isNotNull() & F.col("discount").isNotNull()
    recomputed = lines.groupBy("order_id").agg(F.sum(F.when(usable, term)).alias("_sum"))
    joined = orders.select("order_id", "total_price", "line_count").join(recomputed, "order_id", "left")
    rec = F.round(F.col("_sum"), 2).cast("decimal(38,2)")
    out = joined.select(
        "order_id", "total_price", "line_count", rec.alias("recomputed"),
        (F.col("total_price") - rec).cast("decimal(38,2)").alias("difference"),
    )
    return out.where(
        F.col("total_price").isNull() | F.col("line_count").isNull() | (F.abs(F.col("difference")) > F.lit(0.01))
    ).drop("line_count")


def fact_net_total_parity(fact_sales: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Net revenue per order month in the sales fact against the order fact."""
    def monthly(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(year_month("order_date").alias("year_month")).agg(F.sum("net_amount").alias(name))

    sales, orders = monthly(fact_sales, "s"), monthly(fact_orders, "o").withColumnRenamed("year_month", "_ym")
    # NULL order dates form one month group; a null-safe full join keeps that group as one row.
    joined = sales.join(orders, sales["year_month"].eqNullSafe(orders["_ym"]), "full_outer").select(
        F.coalesce(F.col("year_month"), F.col("_ym")).alias("year_month"), "s", "o"
    )
    s = F.coalesce(F.col("s"), F.lit(0)).cast(DEC)
    o = F.coalesce(F.col("o"), F.lit(0)).cast(DEC)
    return joined.select("year_month", s.alias("sales_net"), o.alias("orders_net"), (s == o).alias("equal"))


TRACKED_COLUMNS = ["customer_name", "customer_address", "customer_phone", "nation_id", "account_balance",
                   "market_segment"]


def customer_version_diff(history: DataFrame) -> DataFrame:
    """Per customer version after the first: tracked attributes that differ from the previous one."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = history.select(
        "customer_id", "valid_from", F.row_number().over(w).alias("_v"),
        *[F.col(c).cast("string").alias(f"n_{c}") for c in TRACKED_COLUMNS],
        *[F.lag(F.col(c).cast("string")).over(w).alias(f"o_{c}") for c in TRACKED_COLUMNS],
    ).where(F.col("_v") > 1)
    long = prev.select(
        "customer_id", "valid_from",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value"))
            for c in TRACKED_COLUMNS
        ])),
    )
    return long.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def point_in_time_customer_lookup(fact_sales: DataFrame, dim_customer: DataFrame, moment: str) -> DataFrame:
    """Each sales line with the customer version valid at ``moment`` instead of the one loaded.

    Versions never overlap, so at a fixed moment each customer has at most one valid version and
    the lookup is a plain equi-join on the customer id.
    """
    t = F.lit(moment).cast("timestamp_ntz")
    valid = dim_customer.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    ).select("customer_id", F.col("customer_scd_key").alias("pit_customer_scd_key"))
    joined = fact_sales.select("sales_line_key", "customer_id", "customer_scd_key").join(valid, "customer_id", "left")
    return joined.select(
        "sales_line_key", "customer_id", "pit_customer_scd_key",
        (~F.col("pit_customer_scd_key").eqNullSafe(F.col("customer_scd_key"))).alias("changed"),
    )


def segment_migration_matrix(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose market segment differs between two staged extracts, by from and to segment."""
    joined = before.select("customer_id", F.col("market_segment").alias("from_segment")).join(
        after.select("customer_id", F.col("market_segment").alias("to_segment")), "customer_id", "inner"
    )
    return joined.where(~F.col("from_segment").eqNullSafe(F.col("to_segment"))).groupBy(
        "from_segment", "to_segment"
    ).agg(F.count(F.lit(1)).alias("customers"))


def high_water_marks(fact_sales: DataFrame, fact_orders: DataFrame, default: str = "1900-01-01") -> DataFrame:
    """One row: greatest ship date of the sales fact and greatest order date of the order fact."""
    none = F.lit(None).cast("date")
    both = fact_sales.select(F.col("ship_date").alias("s"), none.alias("o")).unionByName(
        fact_orders.select(none.alias("s"), F.col("order_date").alias("o"))
    )
    d = F.lit(default).cast("date")
    return both.agg(F.coalesce(F.max("s"), d).alias("high_water"), F.coalesce(F.max("o"), d).alias("order_high_water"))


def late_line_report(sales_2: DataFrame, raw_second_lines: DataFrame, fact_sales_1: DataFrame, mark: dt.date) -> DataFrame:
    """Second-delivery lines the incremental load skips because they ship on or before the mark."""
    delivered = raw_second_lines.select(
        F.col("l_orderkey").cast("bigint").alias("order_id"), F.col("l_linenumber").cast("bigint").alias("line_number")
    ).distinct()
    skipped = sales_2.join(delivered, ["order_id", "line_number"], "left_semi").where(
        F.col("ship_date").isNull() | (F.col("ship_date") <= F.lit(mark))
    )
    loaded = fact_sales_1.select("order_id", "line_number", F.lit(True).alias("_loaded"))
    return skipped.join(loaded, ["order_id", "line_number"], "left").select(
        "order_id", "line_number", "ship_date", "net_amount",
        F.coalesce(F.col("_loaded"), F.lit(False)).alias("already_loaded"),
    )


def receipt_timestamps(raw_lines: DataFrame) -> DataFrame:
    """Raw receipt and commit texts parsed as zoneless timestamps; unreadable text is NULL."""
    from starmart.functions import parse_timestamp_text

    r, c = parse_timestamp_text("l_receiptdate"), parse_timestamp_text("l_commitdate")
    return raw_lines.select(
        "l_orderkey", "l_linenumber", r.alias("receipt_ts"), c.alias("commit_ts"),
        (r.isNotNull() & c.isNotNull()).alias("ok"),
    )


def source_conformance(spark, location: str, tables: dict[str, str]) -> DataFrame:
    """Each declared source column: present in the extract, and castable to its staging type.

    ``tables`` maps a kind (region, nation, customer, orders, lineitem) to the extract's table name.
    One aggregation pass per extract counts values that would not convert. Fails when a required
    key column is absent.
    """
    parts = []
    for kind, table in tables.items():
        raw = spark.read.parquet(table_path(location, table))
        present = set(raw.columns)
        missing = [c for c in REQUIRED_COLUMNS[kind] if c not in present]
        if missing:
            raise ValueError(f"extract {table!r} lacks required column(s) {missing}")
        checks = []
        for name, _ in SOURCE_SCHEMAS[kind]:
            if name in present and name in STAGING_TYPES and name not in DATE_TEXT_COLUMNS:
                bad = F.col(name).isNotNull() & F.col(name).try_cast(STAGING_TYPES[name]).isNull()
                checks.append(F.count_if(bad).alias(name))
        counts = raw.agg(*checks) if checks else None
        rows = []
        for i, (name, _) in enumerate(SOURCE_SCHEMAS[kind]):
            is_present = name in present
            castable = (F.col(name) == 0) if (counts is not None and is_present and name in STAGING_TYPES
                                              and name not in DATE_TEXT_COLUMNS) else F.lit(True)
            rows.append(F.struct(F.lit(i).alias("_pos"), F.lit(name).alias("column_name"),
                                 F.lit(is_present).alias("present"), castable.alias("castable")))
        base = counts if counts is not None else raw.limit(1).select()
        parts.append(base.select(F.lit(table).alias("table_name"), F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_pos")
