"""Date and time expressions: strict text parsing, key-derived change times and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Shape a date text must have before it is parsed: exactly yyyy-MM-dd with ASCII digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The same for a time: exactly yyyy-MM-dd HH:mm:ss. A cast trims white space, so not even a last line break may pass.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A zoneless timestamp literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_date_text(c: ColumnOrName) -> Column:
    """Date from text that is exactly a valid ``yyyy-MM-dd`` calendar date, else NULL.

    ``2023-02-30``, ``n/a``, blanks, padded or partial text all become NULL instead of failing the job.
    Columns that are already dates or timestamps are cast.
    """
    col = _col(c)
    return F.when(col.rlike(DATE_TEXT_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def parse_timestamp_text(c: ColumnOrName) -> Column:
    """Zoneless timestamp from date text: a valid ``yyyy-MM-dd`` gives midnight, anything else NULL."""
    return parse_date_text(c).cast("timestamp_ntz")


def parse_change_time(c: ColumnOrName) -> Column:
    """Zoneless timestamp from text that is exactly a valid ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    col = _col(c)
    return F.when(col.rlike(TIME_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def change_time(key: ColumnOrName, modulus: int, base: str = "2020-01-01 00:00:00") -> Column:
    """Key-derived change time: ``base`` plus ``key mod modulus`` days, zoneless (SQL ``mod`` sign)."""
    return F.timestamp_add("DAY", _col(key) % F.lit(modulus), timestamp_literal(base))


def latest_of(*cols: ColumnOrName) -> Column:
    """The later of several stamps, NULL as soon as any of them is NULL."""
    columns = [_col(c) for c in cols]
    all_present = columns[0].isNotNull()
    for c in columns[1:]:
        all_present = all_present & c.isNotNull()
    return F.when(all_present, F.greatest(*columns))


def year_month(c: ColumnOrName) -> Column:
    """``yyyy-MM`` label of a date, NULL for NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def date_spine(spark: SparkSession, start: str, end_exclusive: str, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` (included) to ``end_exclusive`` (excluded).

    Built from ``spark.range`` so it is generated in parallel on the executors; an empty range gives
    no rows.
    """
    days = (dt.date.fromisoformat(end_exclusive) - dt.date.fromisoformat(start)).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name)
    )


def calendar_columns(c: ColumnOrName) -> dict[str, Column]:
    """Calendar attributes of a date: ISO weekday (Monday 1), ISO week, quarter, month end, weekend."""
    d = _col(c)
    weekday_iso = F.weekday(d) + 1
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week_iso": weekday_iso,
        "week_of_year": F.weekofyear(d),
        "quarter": F.quarter(d),
        "year_month": year_month(d),
        "month_end_date": F.last_day(d),
        "is_weekend": weekday_iso.isin(6, 7),
    }
