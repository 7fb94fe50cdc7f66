"""Keep one row per key: the greatest under an explicit, total ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending(cols: Sequence[str]) -> list[Column]:
    """Descending sort keys with NULL ranked above every value."""
    return [F.col(c).desc_nulls_first() for c in cols]


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first row under ``order_by`` (each descending, NULL first).

    Pass every non-key column in ``order_by`` (most significant first) so the survivor is fully
    determined. Catalyst turns the rank-1 filter into a group limit applied on both sides of the
    shuffle, so each map task forwards at most one row per key: a key repeated millions of times
    costs no more shuffle than a unique one.
    """
    w = Window.partitionBy(*keys).orderBy(*descending(order_by))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
