"""Data-quality checks. Each returns the violating rows (or groups); an empty result passes.

NULL passes the value checks (range, future date, predicate); the not-null check reports it.
Counting variants fold many checks on one relation into a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL value combinations seen on more than one row, with their counts.

    Counts are combined per task before the shuffle, so a hot value costs one row per task.
    """
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def in_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``col`` lies outside the closed interval ``[lo, hi]`` (either bound optional)."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return df.where(bad)


def single_current(dim: DataFrame, keys: Sequence[str], flag: str = "is_current") -> DataFrame:
    """Keys with more than one current version; NULL keys form one group."""
    return (
        dim.where(F.col(flag))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("current_versions"))
        .where(F.col("current_versions") > 1)
    )


def not_in_future(df: DataFrame, col: str, as_of_date) -> DataFrame:
    """Rows dated strictly after the run date."""
    return df.where(F.col(col) > F.lit(as_of_date).cast("date"))


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true (NULL counts as passing)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count of each column in one pass: one row per column with ``column_name, null_rows``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")
