"""The run over the new delivery alone against the run over all deliveries."""

import os

import pytest

from starmart.plans.build import STORED_RELATIONS, WarehouseRun, warehouse_build, warehouse_incremental_run
from starmart.plans.delta import DeltaRun, changed_months
from starmart.sources import StateLocation, buckets, first_delivery, new_in_second_delivery, new_work_dir, second_delivery


@pytest.fixture(scope="module")
def states(spark, data_root):
    """The first build, the second run over everything, the second run over what is new, and that run once more."""
    folder = os.path.join(data_root, "odd")
    first, whole, delta, again = (new_work_dir(spark, "test-state") for _ in range(4))
    warehouse_build(spark, first_delivery(folder), first)
    warehouse_incremental_run(spark, second_delivery(folder), first, whole)
    DeltaRun(spark, new_in_second_delivery(folder), delta, previous=first).run()
    DeltaRun(spark, new_in_second_delivery(folder), again, previous=delta).run()
    return [StateLocation(s) for s in (first, whole, delta, again)]


def test_every_relation_equals_that_of_a_whole_run(spark, states):
    _, whole, delta, again = states
    for name in STORED_RELATIONS:
        expected = whole.read(spark, name)
        for state in (delta, again):
            found = state.read(spark, name)
            assert found.columns == expected.columns and found.count() == expected.count()
            assert found.exceptAll(expected).isEmpty(), name


def test_only_changed_months_are_written(spark, states):
    first, _, delta, again = states
    months = {r.month: r for r in changed_months(delta.read(spark, "fact_sales_months")).collect()}
    before, after = ({p.value: p for p in s.parts(spark, "fact_sales")} for s in (first, delta))
    assert sum(r.replaced_rows for r in months.values()) > 0 and months.keys() == before.keys() | after.keys()
    for month, r in months.items():
        assert r.rows_before == (before[month].rows if month in before else 0)
        assert r.rows_after == (after[month].rows if month in after else 0)
        assert r.rewritten == (before.get(month) != after.get(month))
    assert not [r for r in changed_months(again.read(spark, "fact_sales_months")).collect() if r.rewritten]
    assert again.parts(spark, "fact_sales") == delta.parts(spark, "fact_sales")


def test_a_run_over_all_deliveries_leaves_unchanged_months_too(spark, states):
    first, whole, delta, _ = states
    for name in ("fact_sales", "fact_orders"):
        before, after, expected = (set(s.parts(spark, name)) for s in (first, whole, delta))
        assert before & after == before & expected != set()


def test_full_buckets_are_written_by_month_without_a_shuffle(spark, data_root, monkeypatch):
    delivery = first_delivery(os.path.join(data_root, "odd"))
    stored = []
    for rows in (buckets.ROWS_PER_BUCKET, 200):
        monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", rows)
        run = WarehouseRun(spark, delivery, new_work_dir(spark, "test-state"))
        for step in run.steps():
            if step == "fact_sales":
                break
        stored.append(run.stored["fact_sales"])
    gathered, in_place = stored
    assert len(in_place.inputFiles()) > len(gathered.inputFiles())
    assert in_place.exceptAll(gathered).isEmpty() and in_place.count() == gathered.count()
