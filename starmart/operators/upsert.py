"""Incremental loads: high-water mark, column sync and key upsert.

A later run keeps only batch rows strictly after the target's greatest cursor value, aligns the
target to the batch's columns, and replaces target rows whose key is in the batch. Nothing is
deleted. The target is never modified in place: callers write the result to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import require_unique_keys

DEFAULT_MARK = "1900-01-01"
Stage = Callable[[str, DataFrame], DataFrame]  # stores an intermediate result by name and returns the stored copy


def high_water_mark(target: DataFrame | None, cursor: str, default: str = DEFAULT_MARK) -> dt.date:
    """Greatest non-NULL ``cursor`` in ``target``, ``default`` when there is none.

    A single distributed ``max`` (partial per task); only the scalar reaches the driver.
    """
    if target is None:
        return dt.date.fromisoformat(default)
    value = target.agg(F.max(cursor).alias("m")).first()["m"]
    if value is None:
        return dt.date.fromisoformat(default)
    return value.date() if isinstance(value, dt.datetime) else value


def after_high_water(batch: DataFrame, cursor: str, mark: dt.date) -> DataFrame:
    """Batch rows whose cursor is strictly after ``mark``; NULL cursors drop out."""
    return batch.where(F.col(cursor) > F.lit(mark))


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Give ``target`` the batch's columns: new ones NULL, removed ones dropped, types adopted."""
    have = set(target.columns)
    cols = []
    for f in batch.schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def replaced_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str], stage: Stage) -> DataFrame:
    """Find and store the batch's keys that may be in the target.

    The target sends only a short hash of each key for that; a chance match adds a key of the batch that replaces nothing.
    A batch brings mostly new keys, so Spark measures the found ones as small and broadcasts them to whatever reads them.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    found = batch.select(*keys, key_hash).join(target.select(key_hash), "key_hash", "left_semi")
    return stage("replaced_keys", found.select(*keys))


def replace_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], replaced: DataFrame) -> DataFrame:
    """Target rows whose key is not ``replaced``, plus every batch row (schemas already aligned)."""
    kept = target.join(replaced, list(keys), "left_anti")
    return kept.select(*target.columns).unionByName(batch)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], stage: Stage | None = None) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row (schemas already aligned).

    With ``stage`` the batch's keys that may be in the target are found first and stored. So the whole rows of the
    target aren't shuffled, however large the batch is.
    """
    replaced = batch.select(*keys) if stage is None else replaced_keys(target, batch, keys, stage)
    return replace_rows(target, batch, keys, replaced)


def incremental_load(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    cursor: str,
    validate: bool = True,
    stage: Stage | None = None,
    mark: dt.date | None = None,
) -> DataFrame:
    """Full load when there is no target; otherwise high-water filter, column sync and upsert.

    Only a merge can multiply rows, so the kept batch (usually a small slice of the target) is
    checked for NULL or repeated keys before it is merged. A full load merges nothing; its keys are
    checked on the stored result by the quality report. ``stage`` (optional) stores the kept batch
    and the keys that it replaces. ``mark`` is the target's high-water mark when the caller already
    knows it (kept with the stored state), which saves scanning the target's cursor column.
    """
    if target is None:
        return batch
    kept = after_high_water(batch, cursor, mark if mark is not None else high_water_mark(target, cursor))
    if stage is not None:
        # Store the kept batch once: the key check and the merge then
        # read it back instead of recomputing the batch's joins.
        kept = stage("batch", kept)
    if validate:
        require_unique_keys(kept, keys, "incremental batch")
    return upsert(sync_columns(target, kept), kept, keys, stage)
