"""Column expressions: cleansing, strict date parsing, hashed keys and calendar attributes."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    calendar_columns,
    change_time,
    clean_text,
    clean_text_upper,
    date_spine,
    latest_of,
    parse_date_text,
    parse_timestamp_text,
    surrogate_key,
)


def test_clean_text_trims_spaces_only(spark):
    df = spark.createDataFrame([(" a b ",), ("   ",), ("",), (None,), ("\tx ",)], "s string")
    out = [r[0] for r in df.select(clean_text("s")).collect()]
    assert out == ["a b", None, None, None, "\tx"]


def test_clean_text_upper_uses_full_mapping(spark):
    df = spark.createDataFrame([(" Building ",), ("straße",)], "s string")
    assert [r[0] for r in df.select(clean_text_upper("s")).collect()] == ["BUILDING", "STRASSE"]


def test_parse_date_text_is_strict(spark):
    rows = ["2020-02-29", "2020-02-30", "junk", "n/a", "", None, "2020-1-05", " 2020-01-05", "2020-01-05 "]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    out = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert out == [dt.date(2020, 2, 29)] + [None] * 8


def test_parse_timestamp_text_gives_midnight(spark):
    df = spark.createDataFrame([("2021-03-04",), ("2021-02-30",)], "s string")
    out = [r[0] for r in df.select(parse_timestamp_text("s")).collect()]
    assert out == [dt.datetime(2021, 3, 4), None]


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame(
        [(1, 2, 0, dt.datetime(2020, 1, 1))], "a bigint, b bigint, c bigint, ts timestamp_ntz"
    )
    row = df.select(
        surrogate_key(df, "a", "b").alias("line"),
        surrogate_key(df, "c", "ts").alias("customer"),
        surrogate_key(df, "c", "c").alias("geo"),
    ).first()
    assert row["line"] == "98c6f2c2287f4c73cea3d40ae7ec3ff2"
    assert row["customer"] == "ff95fbae404de0f072594f9fd914ff47"
    assert row["geo"] == "c7763203e20a64b270352752d6a1e7c6"


def test_surrogate_key_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    keys = [r[0] for r in df.select(surrogate_key(df, "a", "b")).collect()]
    assert None not in keys and keys[0] != keys[1]


def test_change_time_and_latest_of(spark):
    df = spark.createDataFrame([(7, dt.datetime(2020, 1, 1), None)], "k bigint, a timestamp_ntz, b timestamp_ntz")
    row = df.select(change_time("k", 5).alias("t"), latest_of("a", "b").alias("l")).first()
    assert row["t"] == dt.datetime(2020, 1, 3)
    assert row["l"] is None


def test_date_spine_and_calendar(spark):
    spine = date_spine(spark, "1992-01-01", "2003-01-01")
    cal = spine.withColumns(calendar_columns("date_day"))
    assert cal.count() == 4018
    assert cal.where("is_weekend").count() == 1148
    y2k = cal.where(F.col("date_day") == F.lit("2000-01-01").cast("date")).first()
    assert (y2k["year"], y2k["day_of_week_iso"], y2k["week_of_year"], y2k["is_weekend"]) == (2000, 6, 52, True)
    assert y2k["year_month"] == "2000-01" and y2k["month_end_date"] == dt.date(2000, 1, 31)
    assert date_spine(spark, "2000-01-02", "2000-01-01").count() == 0
