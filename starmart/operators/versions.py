"""Versions of a key over time: built from a change log, merged where equal, and looked up at given times.

Versions carry half-open intervals ``[valid_from, valid_to)``; an open version has ``valid_to`` NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dedupe import dedupe_latest
from starmart.operators.scd2 import VALID_FROM, VALID_TO


def versions_from_log(
    log: DataFrame, keys: Sequence[str], changed_at: str, deleted: str, order_by: Sequence[str]
) -> DataFrame:
    """One version per change in ``log``, whose records may come repeated and in any order.

    A record holds the whole entity after the change, or only ends its last version where ``deleted`` is true. Of
    records with equal keys and time one counts: a deletion if there is one, else the greatest under ``order_by``
    (each descending, NULL first). The copies of a record never get past the tasks that read them, so a change
    delivered millions of times costs one row a task.
    """
    counting = dedupe_latest(log, [*keys, changed_at], [deleted, *order_by])
    in_time = Window.partitionBy(*keys).orderBy(changed_at)
    return (
        counting.withColumn(VALID_TO, F.lead(changed_at).over(in_time))
        .where(~F.col(deleted))
        .drop(deleted)
        .withColumn(VALID_FROM, F.col(changed_at))
    )


def versions_at(moments: DataFrame, history: DataFrame, keys: Sequence[str], at: str, cols: Sequence[str]) -> DataFrame:
    """Each row of ``moments`` with ``cols`` of the version that is valid at its time ``at``.

    Rows without such a version, or with a NULL key or time, are left out. Versions and moments are put in one order
    of time per key and the last version is carried forward, so no moment is paired with more than one version. The
    work of a key grows with its rows in ``moments``: reduce facts to one row per key and time first.
    """
    time, version, moment = "_time", "_version", "_moment"
    opened = history.select(*keys, F.col(VALID_FROM).alias(time), F.struct(VALID_TO, *cols).alias(version))
    asked = moments.dropna(subset=[*keys, at]).select(
        *keys, F.col(at).cast("timestamp_ntz").alias(time), F.struct(*moments.columns).alias(moment)
    )
    in_time = Window.partitionBy(*keys).orderBy(time, F.col(moment).isNotNull())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = opened.unionByName(asked, allowMissingColumns=True)
    found = merged.withColumn(version, F.last(version, ignorenulls=True).over(so_far)).where(F.col(moment).isNotNull())
    end = F.col(f"{version}.{VALID_TO}")
    valid = found.where(F.col(version).isNotNull() & (end.isNull() | (end > F.col(time))))
    return valid.select(f"{moment}.*", *[F.col(f"{version}.{c}").alias(c) for c in cols])


def with_run_start(history: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the ``valid_from`` of the first version in the run of equal ones that a version belongs to.

    Versions belong together if each begins when the one before ends and all ``cols`` are equal (NULLs too).
    """
    in_time = Window.partitionBy(*keys).orderBy(VALID_FROM)
    held = F.struct(*cols)
    continues = (F.lag(VALID_TO).over(in_time) == F.col(VALID_FROM)) & F.lag(held).over(in_time).eqNullSafe(held)
    started = history.withColumn(name, F.when(continues, F.lit(None)).otherwise(F.col(VALID_FROM)))
    return started.withColumn(name, F.last(name, ignorenulls=True).over(in_time))
