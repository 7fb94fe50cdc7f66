"""A scheduled run that reads only the new delivery and the stored state.

Most lines are settled once loaded: a later run skips them because they shipped on or before the mark. What may still
matter is kept apart: lines without a ship date and lines whose order hasn't come. Together with the new delivery they
decide the next facts, so no earlier delivery is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import after_high_water, dedupe_latest
from starmart.plans import marts
from starmart.plans.build import WarehouseRun
from starmart.plans.intermediate import int_orders, int_sales
from starmart.plans.staging import LINE_KEY, LINE_ORDER, ORDER_COLUMNS
from starmart.sources import Part

MONTH_SCHEMA = "month string, rows_before long, replaced_rows long, loaded_rows long"


class DeltaRun(WarehouseRun):
    """One run from ``previous`` into ``out``; ``delivery`` names only the orders and lines that are new."""

    def steps(self) -> Iterator[str]:
        """Run step by step, yielding each step's name once its output is stored."""
        spark, layers, as_of = self.spark, self.layers, self.delivery.as_of
        dims = yield from self._dimension_steps()

        lines = self._open_lines()
        orders, known = self._their_orders(lines)
        keys = marts.customer_version_keys(self.stored["customer_history"], self.stored["geography_history"])
        yield "open_lines"

        marks = self._prior_marks()
        shipped = after_high_water(lines, marts.SALES_CURSOR, marks["fact_sales"])
        self._merge_months("fact_sales", marts.fact_sales_batch(shipped, marts.with_version_keys(orders, keys), as_of), ["order_id", "line_number"], marts.SALES_CURSOR, marks)
        yield "fact_sales"

        due = after_high_water(orders, marts.ORDERS_CURSOR, marks["fact_orders"])
        due_lines = self._with_settled_lines(lines, due.join(known, "order_id", "left_semi").select("order_id"))
        self._merge_months("fact_orders", marts.fact_orders_batch(marts.with_version_keys(due, keys), due_lines, as_of), ["order_id"], marts.ORDERS_CURSOR, marks)
        yield "fact_orders"

        self._keep_for_later(lines, orders)
        yield "open_lines_for_later"

        checked = layers.staged() | dims | {
            "int_customer": layers.int_customer,
            "int_geography": layers.int_geography,
            "int_sales": int_sales(lines, orders),
            "int_orders": int_orders(orders, lines),
            "fact_sales": self._batch("fact_sales"),
            "fact_orders": self._batch("fact_orders"),
        }
        yield from self._closing_steps(checked)

    def _batch(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.state.relation_path(f"batches/{name}/batch"))

    def _open_lines(self) -> DataFrame:
        """The new delivery's lines and those left open before, one row per line.

        A settled row can't win against them where it matters: an unknown ship date or one past the mark ranks higher.
        """
        waiting = self._prior("unsettled_lines").unionByName(self.layers.stg_lineitems)
        return self.state.write("batches/lines", dedupe_latest(waiting, LINE_KEY, LINE_ORDER))

    def _their_orders(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The new orders and those of ``lines``, one row per order; and the ids of those that came before."""
        new = self.layers.stg_orders
        wanted = lines.select("order_id").union(new.select("order_id")).distinct()
        stored = self.state.write("batches/stored_orders", self._prior("staged_orders").join(wanted, "order_id", "left_semi"))
        orders = dedupe_latest(stored.unionByName(new), ["order_id"], ORDER_COLUMNS[1:])
        return self.state.write("batches/orders", orders), stored.select("order_id").distinct()

    def _with_settled_lines(self, lines: DataFrame, sent_again: DataFrame) -> DataFrame:
        """Add the settled lines of orders that came before and count as new now, because their date changed."""
        if sent_again.isEmpty():
            return lines
        settled = self._prior("staged_lines").join(sent_again, "order_id", "left_semi")
        return dedupe_latest(lines.unionByName(settled), LINE_KEY, LINE_ORDER)

    def _merge_months(self, name: str, batch: DataFrame, keys: list[str], cursor: str, marks: dict) -> None:
        """Merge a batch into a fact; stores what happened to each month as ``<name>_months``."""
        months = self._merge(name, batch, keys, cursor)
        self.marks[name] = self._new_mark(name, cursor, marks)
        self.state.write(f"{name}_months", self.spark.createDataFrame(months, MONTH_SCHEMA).coalesce(1))

    def _keep_for_later(self, lines: DataFrame, orders: DataFrame) -> None:
        self.state.write("unsettled_lines", marts.unsettled_lines(lines, orders, self._stage("unsettled_lines")))
        for name, new in (("staged_orders", "stg_orders"), ("staged_lines", "stg_lineitems")):
            added = Part(None, self.state.relation_path(f"staging/{new}"), 0)
            self.state.refer(name, [*self.previous.parts(self.spark, name), added])


def changed_months(months: DataFrame) -> DataFrame:
    """What a run did to each month of a fact, with its rows before and after."""
    after = F.col("rows_before") - F.col("replaced_rows") + F.col("loaded_rows")
    rewritten = (F.col("loaded_rows") > 0) | (F.col("replaced_rows") > 0)
    return months.select("month", "rows_before", "replaced_rows", "loaded_rows", after.alias("rows_after"), rewritten.alias("rewritten"))
