"""Operators on small frames built here, including odd rows (NULLs, repeats, ties)."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starmart.operators import (
    dedupe_latest,
    high_water_mark,
    in_range,
    incremental_load,
    not_in_future,
    require_unique_keys,
    scd2,
    single_current,
    sync_columns,
    unique,
)
from starmart.plans.audits import history_interval_overlaps
from starmart.sources import new_work_dir, write_relation

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2020, 6, 1)
AS_OF = "2020-07-01 00:00:00"


def test_dedupe_latest_prefers_null_then_greatest(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, 5, "y"), (2, 3, "a"), (2, 3, "b"), (3, 1, None), (3, 1, "z")],
        "k int, v int, s string",
    )
    out = sorted(tuple(r) for r in dedupe_latest(df, ["k"], ["v", "s"]).collect())
    assert out == [(1, None, "x"), (2, 3, "b"), (3, 1, None)]


def _source(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, segment string, updated_at timestamp_ntz")


def test_scd2_transitions(spark):
    first = _source(spark, [(1, "A", T0), (2, "B", T0), (3, "C", T0), (4, "D", T0)])
    hist = scd2(None, first, ["customer_id"], "2020-02-01 00:00:00")
    assert hist.where("valid_to is null").count() == 4
    # 1 changes with a newer time, 2 changes attributes only, 3 leaves, 5 is new; 4 arrives older.
    second = _source(spark, [(1, "A2", T1), (2, "B2", T0), (4, "D2", dt.datetime(2019, 1, 1)), (5, "E", T1)])
    hist2 = scd2(hist, second, ["customer_id"], AS_OF)
    rows = {(r.customer_id, r.valid_from): r for r in hist2.collect()}
    assert rows[(1, T0)].valid_to == T1 and rows[(1, T1)].valid_to is None and rows[(1, T1)].segment == "A2"
    assert rows[(2, T0)].valid_to is None and rows[(2, T0)].segment == "B"
    assert rows[(3, T0)].valid_to == dt.datetime(2020, 7, 1)
    assert rows[(4, T0)].segment == "D" and rows[(4, T0)].valid_to is None
    assert rows[(5, T1)].valid_to is None
    assert hist2.count() == 6
    # Applying the same extract again changes nothing.
    again = scd2(hist2, second, ["customer_id"], AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hist2.collect()))


def test_scd2_returning_key_reopens_after_last_close(spark):
    hist = scd2(None, _source(spark, [(1, "A", T0)]), ["customer_id"], "2020-02-01 00:00:00")
    gone = scd2(hist, _source(spark, [(2, "B", T0)]), ["customer_id"], "2020-03-01 00:00:00")
    back = scd2(gone, _source(spark, [(1, "A", T0), (2, "B", T0)]), ["customer_id"], AS_OF)
    versions = sorted((r.valid_from, r.valid_to) for r in back.where("customer_id = 1").collect())
    assert versions == [(T0, dt.datetime(2020, 3, 1)), (dt.datetime(2020, 3, 1), None)]
    assert history_interval_overlaps(back).count() == 0


def test_scd2_takes_new_attributes(spark):
    first = _source(spark, [(1, "A", T0), (2, "B", T0), (3, "C", T0)])
    hist = scd2(None, first, ["customer_id"], "2020-02-01 00:00:00")
    wider = _source(spark, [(1, "A2", T1), (2, "B", T0)]).withColumn("tier", F.lit("gold"))
    out = scd2(hist, wider, ["customer_id"], AS_OF)
    rows = sorted((r.customer_id, r.valid_from, r.segment, r.tier) for r in out.collect())
    assert rows == [(1, T0, "A", None), (1, T1, "A2", "gold"), (2, T0, "B", None), (3, T0, "C", None)]


def test_scd2_rejects_repeated_source_keys(spark):
    hist = scd2(None, _source(spark, [(1, "A", T0)]), ["customer_id"], AS_OF)
    with pytest.raises(ValueError):
        scd2(hist, _source(spark, [(1, "A", T1), (1, "B", T1)]), ["customer_id"], AS_OF)


def test_history_interval_overlaps_matches_brute_force(spark):
    rows = [
        (1, T0, T1), (1, dt.datetime(2020, 3, 1), None),      # overlap
        (2, T0, T1), (2, T1, None),                           # adjacent, fine
        (3, T0, None), (3, T0, dt.datetime(2020, 2, 1)),      # equal starts
        (4, T1, T0),                                          # degenerate
        (5, T0, dt.datetime(2020, 12, 1)), (5, T1, dt.datetime(2020, 8, 1)), (5, dt.datetime(2020, 7, 1), None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in history_interval_overlaps(df).collect())
    inf = dt.datetime.max
    expected = set()
    for i, (k1, f1, t1) in enumerate(rows):
        if (t1 or inf) <= f1:
            expected.add((k1, f1, f1))
        for j, (k2, f2, t2) in enumerate(rows):
            if i == j or k1 != k2 or (t1 or inf) <= f1 or (t2 or inf) <= f2:
                continue
            if max(f1, f2) < min(t1 or inf, t2 or inf) and (f1 < f2 or (f1 == f2 and i < j)):
                expected.add((k1, f1, f2))
    assert got == sorted(expected)


def test_incremental_load_filters_syncs_and_upserts(spark):
    target = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1), 1.0), ("b", dt.date(2020, 1, 5), 2.0)], "k string, d date, v double"
    )
    batch = spark.createDataFrame(
        [("b", dt.date(2020, 1, 6), 20, "x"), ("c", dt.date(2020, 1, 5), 30, "y"), ("d", None, 40, "z")],
        "k string, d date, v bigint, extra string",
    )
    assert high_water_mark(target, "d") == dt.date(2020, 1, 5)
    assert high_water_mark(target.limit(0), "d") == dt.date(1900, 1, 1)
    out = incremental_load(target, batch, ["k"], "d")
    assert out.columns == ["k", "d", "v", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", dt.date(2020, 1, 1), 1, None), ("b", dt.date(2020, 1, 6), 20, "x")
    ]
    assert sync_columns(target, batch).schema == batch.schema


def test_require_unique_keys(spark):
    ok = spark.createDataFrame([(1,), (2,)], "k int")
    require_unique_keys(ok, ["k"])
    for rows in ([(1,), (1,)], [(None,)]):
        with pytest.raises(ValueError):
            require_unique_keys(spark.createDataFrame(rows, "k int"), ["k"])


def test_checks(spark):
    df = spark.createDataFrame(
        [(1, -0.01, "2020-01-02"), (2, 0.0, "2020-01-01"), (3, None, None), (3, 1.0001, "2019-12-31")],
        "k int, v double, d string",
    ).withColumn("d", F.col("d").cast("date"))
    assert [r.k for r in in_range(df, "v", 0, None).collect()] == [1]
    assert [r.k for r in in_range(df, "v", 0, 1).orderBy("k").collect()] == [1, 3]
    assert [r.k for r in not_in_future(df, "d", "2020-01-01").collect()] == [1]
    assert [(r.k, r.occurrences) for r in unique(df, ["k"]).collect()] == [(3, 2)]
    dim = spark.createDataFrame([(1, True), (2, True), (2, True), (3, False), (None, True), (None, True)],
                                "k int, is_current boolean")
    got = {(r.k, r.current_versions) for r in single_current(dim, ["k"]).collect()}
    assert got == {(None, 2), (2, 2)}


def test_stored_hashed_keys_take_little_more_than_their_bits(spark):
    keys = spark.range(20000, numPartitions=1).select(F.md5(F.col("id").cast("string")).alias("key"))
    stored = write_relation(keys, f"{new_work_dir(spark, 'keys')}/keys")
    size = sum(Path(urlparse(file).path).stat().st_size for file in stored.inputFiles())
    assert stored.count() == 20000 and size < 24 * 20000  # 32 hexadecimal digits hold 16 bytes
