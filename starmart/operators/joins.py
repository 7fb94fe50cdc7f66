"""Lookups and merge-key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    cols: Sequence[str],
) -> DataFrame:
    """Left-join ``cols`` of a lookup keyed by ``on``; unmatched rows stay with NULLs.

    The lookup must be unique on ``on`` so that no row is multiplied. Spark chooses the join from measured sizes.
    """
    side = lookup.select(*on, *cols)
    return df.join(side, list(on), "left")


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Reject input whose merge keys are NULL or repeated, before it can corrupt a merge.

    Runs as one distributed aggregation over the key columns only (partial counts are combined
    before the shuffle); nothing but the verdict reaches the driver.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = (
        df.select(*keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | any_null)
    )
    sample = bad.limit(5).collect()
    if sample:
        raise ValueError(f"{what} has NULL or repeated merge keys {list(keys)}, e.g. {sample}")
