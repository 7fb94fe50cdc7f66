"""The customer history from the change log, and its reports, against plain Python over the same rows."""

import collections
import datetime as dt
import decimal
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.jobs import reports, warehouse
from starmart.plans import customer_log
from starmart.sources import read_source

CENT = decimal.Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _text(value, upper=True):
    value = (value or "").strip(" ")
    return (value.upper() if upper else value) or None


def _time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None
    except (TypeError, ValueError):
        return None


def _money(value):
    return None if value is None else decimal.Decimal(repr(value)).quantize(CENT, decimal.ROUND_HALF_UP)


def _expected_history(spark, folder):
    nations = {r.nation_id: r for r in warehouse.stg_nations(spark, folder).collect()}
    regions = {r.region_id: r.region_name for r in warehouse.stg_regions(spark, folder).collect()}
    held = collections.defaultdict(dict)
    for r in pq.read_table(f"{folder}/src_customer_log.parquet").to_pylist():
        time = _time(r["c_changed"])
        if time is None:
            continue
        record = (_text(r["c_name"]), _text(r["c_address"]), _text(r["c_phone"], False), r["c_nationkey"],
                  _money(r["c_acctbal"]), _text(r["c_mktsegment"]), _text(r["c_tier"]))
        rank = (_text(r["c_op"]) == "D", [(1,) if v is None else (0, v) for v in record])
        old = held[r["c_custkey"]].get(time)
        if old is None or rank > old[0]:
            held[r["c_custkey"]][time] = (rank, record)
    for customer, records in held.items():
        times = sorted(records)
        for time, end in zip(times, [*times[1:], None]):
            (deleted, _), (name, address, phone, nation, balance, segment, tier) = records[time]
            if not deleted:
                n = nations.get(nation)
                region = n.region_id if n else None
                yield (customer, name, address, phone, nation, n.nation_name if n else None, region, regions.get(region),
                       balance, segment, tier, time, time, end)


def test_history_from_log(spark, folder):
    found = [tuple(r) for r in warehouse.customer_history_from_log(spark, folder).collect()]
    expected = list(_expected_history(spark, folder))
    assert len(found) > 100 and sorted(found, key=repr) == sorted(expected, key=repr)


def test_repeated_and_shuffled_records_change_nothing(spark, sf0001):
    log = read_source(spark, sf0001, "customer_log", "src_customer_log")
    nations, regions = warehouse.stg_nations(spark, sf0001), warehouse.stg_regions(spark, sf0001)
    once = customer_log.customer_history_from_log(log, nations, regions)
    mixed = log.unionByName(log).unionByName(log.where("c_op = 'D'")).orderBy(F.rand(3))
    again = customer_log.customer_history_from_log(mixed, nations, regions)
    assert once.count() == again.count() and again.exceptAll(once).isEmpty()


def test_compacted_history(spark, folder):
    history = warehouse.customer_history_from_log(spark, folder).orderBy("customer_id", "valid_from")
    expected = []
    for row in map(tuple, history.collect()):
        last = expected[-1] if expected else None
        if last and last[0][:11] == row[:11] and last[0][13] == row[12]:
            last[0] = (*last[0][:13], row[13])
            last[1] += 1
        else:
            expected.append([row, 1])
    found = warehouse.customer_history_compacted(spark, folder).orderBy("customer_id", "valid_from").collect()
    assert [tuple(r) for r in found] == [(*row, n) for row, n in expected]


def test_every_version_key_has_a_survivor(spark, sf0001):
    history = warehouse.customer_history_from_log(spark, sf0001)
    compacted, keys = customer_log.compacted_history(history)
    surviving = {r[0] for r in keys.select("surviving_scd_key").distinct().collect()}
    assert keys.select("customer_scd_key").distinct().count() == history.count()
    assert len(surviving) == compacted.count()


def test_revenue_by_region_as_of_order_date(spark, folder):
    versions = collections.defaultdict(list)
    for r in warehouse.customer_history_from_log(spark, folder).collect():
        versions[r.customer_id].append(r)
    expected = collections.defaultdict(lambda: [None, 0])
    for line in warehouse.fact_sales_initial(spark, folder).select("customer_id", "order_date", "net_amount").collect():
        if line.order_date is None:
            continue
        at = dt.datetime.combine(line.order_date, dt.time())
        for v in versions.get(line.customer_id, []):
            if v.valid_from <= at and (v.valid_to is None or at < v.valid_to):
                total = expected[v.region_name]
                total[1] += 1
                if line.net_amount is not None:
                    total[0] = (total[0] or 0) + line.net_amount
    found = {r.region_name: [r.revenue, r.lines] for r in reports.revenue_by_region_as_of_order_date(spark, folder).collect()}
    assert len(found) > 2 and found == expected


def test_customer_base_movement(spark, folder):
    history = warehouse.customer_history_from_log(spark, folder).collect()
    months = [dt.datetime(1992 + i // 12, i % 12 + 1, 1) for i in range(12 * 33)]
    at = []
    for month in months:
        valid = [v for v in history if v.valid_from <= month and (v.valid_to is None or month < v.valid_to)]
        at.append({v.customer_id: (v.region_name, v.market_segment) for v in valid})
    expected = {}
    for month, before, after in zip(months, at, at[1:]):
        for group in {*before.values(), *after.values()}:
            opening = {c for c, g in before.items() if g == group}
            closing = {c for c, g in after.items() if g == group}
            came, left = closing - opening, opening - closing
            joined, departed = {c for c in came if c not in before}, {c for c in left if c not in after}
            expected[(month.strftime("%Y-%m"), *group)] = (
                len(opening), len(joined), len(came - joined), len(departed), len(left - departed), len(closing)
            )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.customer_base_movement(spark, folder).collect()}
    assert found == expected


def test_new_attribute_keeps_earlier_versions(spark, folder):
    before = {(r.customer_id, r.valid_from): r for r in warehouse.customer_history_update(spark, folder).collect()}
    source = {r.customer_id: r for r in warehouse.customer_history_from_log(spark, folder).where("valid_to is null").collect()}
    after = warehouse.customer_history_new_attribute(spark, folder).collect()
    seen = set()
    for r in after:
        old = before.get((r.customer_id, r.valid_from))
        seen.add((r.customer_id, r.valid_from))
        if old is not None:
            assert r.loyalty_tier is None and tuple(r)[:12] == tuple(old)[:12]
            new = source.get(r.customer_id)
            if old.valid_to is not None:
                assert r.valid_to == old.valid_to
            elif new is None:
                assert r.valid_to == dt.datetime(2025, 1, 1)
            else:
                assert r.valid_to == (new.updated_at if new.updated_at > r.valid_from else None)
        else:
            assert r.valid_to is None and tuple(r)[1:10] == tuple(source[r.customer_id])[1:10]
            assert r.loyalty_tier == source[r.customer_id].loyalty_tier
    assert before.keys() <= seen and len(seen) == len(after) > len(before)
