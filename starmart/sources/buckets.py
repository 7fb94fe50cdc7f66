"""Relations stored in buckets by a key.

Joins, groups and windows by that key find equal keys in the same bucket, so they need no shuffle. Rows lie in
compressed columns there, which takes a third of the bytes that a shuffle of whole rows moves.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from starmart.sources.storage import relation_writer, scratch_dir

ROWS_PER_BUCKET = 1_000_000


def bucket_count(rows: DataFrame) -> int:
    """How many buckets suit ``rows``: no more than some sort in memory, and one a core at least."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_BUCKET))


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at a fresh ``path`` in buckets by ``key`` and return the stored copy.

    The files are plain Parquet. Only this session knows of their buckets, by a table name of its own.
    """
    return df.sparkSession.table(_save(df, path, key, buckets))


def _save(df: DataFrame, path: str, key: str, buckets: int) -> str:
    table = f"buckets_{uuid.uuid4().hex}"
    relation_writer(df).option("path", path).bucketBy(buckets, key).saveAsTable(table, format="parquet")
    return table


@contextmanager
def in_buckets(df: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """``df`` in buckets by ``key`` for as long as the context lasts; then its files are deleted."""
    with scratch_dir(df.sparkSession, "buckets") as path:
        table = _save(df, path, key, buckets)
        try:
            yield df.sparkSession.table(table)
        finally:
            df.sparkSession.sql(f"DROP TABLE {table}")
