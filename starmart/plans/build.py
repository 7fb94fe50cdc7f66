"""Warehouse runs: the first full build and each later scheduled run.

A run reads the raw extracts of its delivery, publishes staging, intermediate and dimension
relations as views, updates both type-2 histories, rebuilds the calendar, merges both facts past
their high-water marks, runs the quality report and stores all of it as a new state. The run never
writes into the state it reads; the new state becomes readable only when its commit marker is
written last, so a run that stops part-way leaves the previous state intact and a restart simply
runs again into a fresh location.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import year_month
from starmart.functions.keys import packed_key, unpacked_key
from starmart.operators import (
    after_high_water,
    high_water_mark,
    replace_rows,
    replaced_keys,
    require_unique_keys,
    sync_columns,
)
from starmart.operators.upsert import Stage
from starmart.plans import marts
from starmart.plans.layers import RunLayers
from starmart.plans.losses import conversion_losses
from starmart.plans.quality import quality_report
from starmart.sources import Delivery, Part, StateLocation, publish_table, publish_view

STORED_RELATIONS = ["customer_history", "geography_history", "dim_date", "fact_sales", "fact_orders"]


class WarehouseRun:
    """One scheduled run from ``previous`` (None for the first build) into ``out``.

    With ``reload_facts`` the run keeps the previous histories as they are and builds both facts anew, with the rows
    that the high-water marks of earlier runs left out.
    """

    def __init__(
        self, spark: SparkSession, delivery: Delivery, out: str, previous: str | None = None, reload_facts: bool = False
    ):
        self.spark = spark
        self.reload_facts = reload_facts
        self.delivery = delivery
        self.previous = StateLocation(previous) if previous else None
        self.state = StateLocation(out)
        self.layers = RunLayers(spark, delivery, materialize_to=self.state.relation_path("staging"))
        self.stored: dict[str, DataFrame] = {}
        self.marks: dict = {}

    def _prior(self, name: str) -> DataFrame | None:
        return self.previous.read(self.spark, name) if self.previous else None

    def _prior_fact(self, name: str) -> DataFrame | None:
        return None if self.reload_facts else self._prior(name)

    def _update_history(self, name: str, update: Callable, source: DataFrame) -> None:
        """Apply the run's extract to a history, or refer to the previous one where only facts are reloaded."""
        if self.reload_facts:
            self.state.refer(name, self.previous.parts(self.spark, name) or [Part(None, self.previous.relation_path(name), 0)])
            self.stored[name] = self._prior(name)
        else:
            self.stored[name] = self.state.write(name, update(self._prior(name), source, self.delivery.as_of))

    def _count_losses(self) -> None:
        """Count and keep what can't be converted in the extracts that came since the previous run."""
        kinds = {table: kind for kind in ("customer", "orders", "lineitem") for table in getattr(self.delivery, kind)}
        before = self._prior("conversion_losses")
        if before is not None:
            counted = {r["table_name"] for r in before.select("table_name").distinct().collect()}  # one row a delivery
            kinds = {table: kind for table, kind in kinds.items() if table not in counted}
        self.stored["conversion_losses"] = conversion_losses(self.spark, self.delivery.location, kinds, self.state, before)

    def _load_fact(self, name: str, batch: DataFrame, keys: list[str], cursor: str, marks: dict) -> None:
        """Store a fact in one part a month: all of the batch, or its rows past the mark merged into the earlier fact.

        A full bucket of lines fills a file a month by itself, so its rows stay there; others are gathered by month.
        """
        if self._prior_fact(name) is None:
            self.stored[name] = self.state.write_parts(
                name, batch, year_month(cursor), dealt=name == "fact_sales" and self.layers.full_buckets,
                hashed=marts.VERSION_KEYS, derived=marts.derived_columns(batch),
            )
        else:
            self._merge(name, after_high_water(batch, cursor, marks[name]), keys, cursor)
        self.marks[name] = self._new_mark(name, cursor, marks)

    def _merge(self, name: str, batch: DataFrame, keys: list[str], cursor: str) -> list[tuple]:
        """Upsert a batch into a fact; returns each month with its rows before, those replaced and those loaded.

        Only months that gain or lose rows are written. The new state refers to the others where they are.
        """
        spark, month, stage = self.spark, year_month(cursor), self._stage(name)
        batch = stage("batch", batch)
        require_unique_keys(batch, keys, f"{name} batch")
        earlier, prior = self.previous.parts(spark, name), self._prior(name)
        found = replaced_keys(prior, batch, keys, stage)
        replaced, loaded = _per_month(prior.join(found, keys, "left_semi"), month), _per_month(batch, month)
        same_columns = prior.dtypes == batch.dtypes
        changed = [part for part in earlier if part.value in replaced or part.value in loaded or not same_columns]
        if loaded:
            rows = batch
            if changed:
                target = sync_columns(spark.read.parquet(*[part.folder for part in changed]), batch)
                rows = replace_rows(target, batch, keys, found)
            same = [part for part in earlier if part not in changed]
            self.stored[name] = self.state.write_parts(name, rows, month, same, dealt=bool(changed))
        else:
            self.state.refer(name, earlier)
            self.stored[name] = prior
        before = {part.value: part.rows for part in earlier if part.rows}
        return [(m, before.get(m, 0), replaced.get(m, 0), loaded.get(m, 0)) for m in {**before, **loaded}]

    def _stage(self, fact: str) -> Stage:
        return lambda name, df: self.state.write(f"batches/{fact}/{name}", df)

    def steps(self) -> Iterator[str]:
        """Run step by step, yielding each step's name once its output is stored."""
        layers, as_of = self.layers, self.delivery.as_of
        dims = yield from self._dimension_steps()

        keys = marts.customer_version_keys(self.stored["customer_history"], self.stored["geography_history"])
        keyed_orders = layers.keyed_orders(keys)
        prior_marks = self._prior_marks()
        sales_batch = marts.fact_sales_batch(layers.stg_lineitems, keyed_orders, as_of)
        self._load_fact("fact_sales", sales_batch, ["sales_line_key"], marts.SALES_CURSOR, prior_marks)
        yield "fact_sales"

        orders_batch = marts.fact_orders_batch(keyed_orders, layers.stg_lineitems, as_of)
        self._load_fact("fact_orders", orders_batch, ["order_id"], marts.ORDERS_CURSOR, prior_marks)
        yield "fact_orders"

        unsettled = marts.unsettled_lines(layers.stg_lineitems, layers.stg_orders, self._stage("unsettled_lines"))
        self.state.write("unsettled_lines", unsettled)
        for name, staged in (("staged_orders", "stg_orders"), ("staged_lines", "stg_lineitems")):
            self.state.refer(name, [Part(None, self.state.relation_path(f"staging/{staged}"), 0)])
        yield "open_lines_for_later"

        checked = layers.staged() | dims | {
            "int_customer": layers.int_customer,
            "int_geography": layers.int_geography,
            "int_sales": layers.int_sales,
            "int_orders": layers.int_orders,
            "fact_sales": self.stored["fact_sales"],
            "fact_orders": self.stored["fact_orders"],
        }
        yield from self._closing_steps(checked)

    def _dimension_steps(self) -> Generator[str, None, dict[str, DataFrame]]:
        """Publish the views, count lost values and store histories and calendar; gives the dimensions."""
        spark, layers, as_of = self.spark, self.layers, self.delivery.as_of
        if self.previous is not None and not self.previous.is_committed(spark):
            raise ValueError(f"previous state {self.previous.path} is not a complete state")

        for name, df in layers.staged().items():
            publish_view(df, "staging", name)
        for name in ("int_customer", "int_geography", "int_sales", "int_orders"):
            publish_view(getattr(layers, name), "intermediate", name)
        yield "publish_views"

        self._count_losses()
        yield "conversion_losses"

        self._update_history("customer_history", marts.customer_history, layers.int_customer)
        yield "customer_history"

        self._update_history("geography_history", marts.geography_history, layers.int_geography)
        yield "geography_history"

        dims = {
            "dim_customer": marts.dim_customer(self.stored["customer_history"]),
            "dim_geography": marts.dim_geography(self.stored["geography_history"]),
        }
        for name, df in dims.items():
            publish_view(df, "marts", name)

        self.stored["dim_date"] = publish_table(
            marts.dim_date(spark, as_of), self.state.relation_path("dim_date"), marts.CALENDAR_DESCRIPTIONS
        )
        yield "dim_date"
        return dims | {"dim_date": self.stored["dim_date"]}

    def _closing_steps(self, checked: dict[str, DataFrame]) -> Iterator[str]:
        """Check the given relations and commit the state with its marks."""
        self.stored["quality_report"] = self.state.write("quality_report", quality_report(checked, self.delivery.as_of))
        yield "quality_report"

        marks = self.spark.createDataFrame(
            [(name, mark) for name, mark in self.marks.items()], "relation string, high_water date"
        )
        self.state.write("marks", marks.coalesce(1))
        self.summary = self.state.commit(self.spark, self._summary())
        yield "commit"

    def _prior_marks(self) -> dict:
        """High-water marks kept with the previous state, so its facts need no scan to find them."""
        if self.previous is None or self.reload_facts:
            return {}
        return {r["relation"]: r["high_water"] for r in self._prior("marks").collect()}

    def _new_mark(self, name: str, cursor: str, prior_marks: dict):
        """The stored fact's mark: the previous mark advanced by the merged batch only.

        A first load has no batch apart from the fact itself, so its mark is read from the fact.
        """
        if name not in prior_marks:
            return high_water_mark(self.stored[name], cursor)
        batch_mark = high_water_mark(self.spark.read.parquet(self.state.relation_path(f"batches/{name}/batch")), cursor)
        return max(prior_marks[name], batch_mark)

    def _summary(self) -> DataFrame:
        parts = [
            self.stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("relation"), F.col("row_count").cast("bigint")
            )
            for name in STORED_RELATIONS
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self) -> DataFrame:
        """Run every step; returns one row per stored relation with its row count."""
        for _ in self.steps():
            pass
        return self.summary


def _per_month(rows: DataFrame, month: Column) -> dict[str | None, int]:
    """Row counts by month: one row a month reaches the driver."""
    return {r["month"]: r["count"] for r in rows.groupBy(month.alias("month")).count().collect()}


def warehouse_build(spark: SparkSession, delivery: Delivery, out: str) -> DataFrame:
    """First full build into ``out``."""
    return WarehouseRun(spark, delivery, out).run()


def warehouse_incremental_run(spark: SparkSession, delivery: Delivery, previous: str, out: str) -> DataFrame:
    """Next scheduled run: apply ``delivery`` to the committed state at ``previous``, into ``out``."""
    return WarehouseRun(spark, delivery, out, previous=previous).run()


def fact_changes(previous: StateLocation, current: StateLocation, spark: SparkSession) -> DataFrame:
    """Each row of both current facts, and whether the previous fact lacked it, had other values or the same.

    Rows are compared by a digest of their values, so only keys and digests of the previous facts are moved.
    """
    parts = []
    for name, key in (("fact_sales", "sales_line_key"), ("fact_orders", "order_fact_key")):
        now, before = current.read(spark, name), previous.read(spark, name)
        values = F.struct(*[c for c in now.columns if c not in (key, "updated_at")])
        row_key, digest = packed_key(key).alias("row_key"), packed_key(F.md5(F.to_json(values)))
        version_keys = [packed_key(c).alias(c) for c in marts.VERSION_KEYS]
        shown = now.select(row_key, "order_id", "net_amount", *version_keys, digest.alias("now"))
        joined = shown.join(before.select(row_key, digest.alias("before")), "row_key", "left")
        change = (
            F.when(F.col("before").isNull(), "added").when(F.col("now") == F.col("before"), "same").otherwise("changed")
        )
        parts.append(joined.select(
            F.lit(name).alias("fact_name"), unpacked_key("row_key").alias("row_key"), "order_id", "net_amount",
            *[unpacked_key(c).alias(c) for c in marts.VERSION_KEYS], change.alias("change"),
        ))
    return parts[0].unionByName(parts[1])
