"""Type-2 slowly changing history over a full extract.

History rows carry half-open validity intervals ``[valid_from, valid_to)``; an open version has
``valid_to`` NULL. Applying a full extract (one row per key) to the stored history:

* a key with no open version opens one at its ``updated_at``; a key that returns after being closed
  opens at the later of ``updated_at`` and its last ``valid_to``, so intervals never overlap;
* an open version whose key arrives with a strictly newer ``updated_at`` is closed at that time and a
  new version opens; an equal, older or NULL ``updated_at`` changes nothing, even if attributes differ;
* an open version whose key left the extract is closed at the run's ``as_of`` (no tombstone row);
* closed versions never change.

The merge is one aggregation of the stored history per key (open version and last close time,
combined map-side) and one full outer join with the extract on the key, which reuses the
aggregation's partitioning. Each joined key emits zero, one or two rows through ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_literal
from starmart.operators.joins import require_unique_keys
from starmart.operators.upsert import sync_columns

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def with_current_flag(history: DataFrame, name: str = "is_current") -> DataFrame:
    """Add a never-NULL flag that is true for the open version."""
    return history.withColumn(name, F.col(VALID_TO).isNull())


def current_versions(history: DataFrame) -> DataFrame:
    """Only the open versions."""
    return history.where(F.col(VALID_TO).isNull())


def _opened(source: DataFrame, updated_at: str) -> DataFrame:
    return source.withColumn(VALID_FROM, F.col(updated_at)).withColumn(
        VALID_TO, F.lit(None).cast("timestamp_ntz")
    )


def scd2(
    history: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    as_of: str,
    updated_at: str = "updated_at",
    close_deleted: bool = True,
    validate: bool = True,
) -> DataFrame:
    """Apply a full extract ``source`` to ``history`` (``None`` on the first run).

    The result has the extract's attributes: versions stored before an attribute came have NULL there.
    """
    keys = list(keys)
    if validate and history is not None:
        require_unique_keys(source, keys, "history source")
    first = _opened(source, updated_at)
    if history is None:
        return first

    history = sync_columns(history, first)
    attrs = source.columns
    out_cols = [*attrs, VALID_FROM, VALID_TO]
    as_of_ts = timestamp_literal(as_of)

    is_open = F.col(VALID_TO).isNull()
    state = history.groupBy(*keys).agg(
        F.max(F.when(is_open, F.struct(*attrs, VALID_FROM))).alias("_o"),
        F.max(VALID_TO).alias("_last_to"),
    )
    incoming = source.select(*keys, F.struct(*attrs).alias("_s"))
    joined = incoming.join(state, keys, "full_outer").where(
        F.col("_s").isNotNull() | F.col("_o").isNotNull()
    )

    s, o = F.col("_s"), F.col("_o")
    s_time = s[updated_at]

    def version(src: Column, vf: Column, vt: Column) -> Column:
        return F.struct(*[src[c].alias(c) for c in attrs], vf.alias(VALID_FROM), vt.alias(VALID_TO))

    null_ts = F.lit(None).cast("timestamp_ntz")
    reopen_at = F.when(F.col("_last_to").isNull(), s_time).otherwise(F.greatest(s_time, F.col("_last_to")))
    gone_to = as_of_ts if close_deleted else null_ts
    rows = (
        F.when(o.isNull(), F.array(version(s, reopen_at, null_ts)))
        .when(s.isNull(), F.array(version(o, o[VALID_FROM], gone_to)))
        .when(
            s_time > o[VALID_FROM],
            F.array(version(o, o[VALID_FROM], s_time), version(s, s_time, null_ts)),
        )
        .otherwise(F.array(version(o, o[VALID_FROM], null_ts)))
    )
    touched = joined.select(F.inline(rows)).select(*out_cols)
    return touched.unionByName(history.where(~is_open))
