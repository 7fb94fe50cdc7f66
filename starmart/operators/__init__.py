"""Reusable DataFrame operators; none knows about any particular source system."""

from starmart.operators.checks import (
    in_range,
    not_in_future,
    not_null,
    null_counts,
    single_current,
    unique,
    violations,
)
from starmart.operators.dedupe import dedupe_latest, descending
from starmart.operators.joins import enrich, require_unique_keys
from starmart.operators.scd2 import current_versions, scd2, with_current_flag
from starmart.operators.upsert import (
    after_high_water,
    high_water_mark,
    incremental_load,
    replace_rows,
    replaced_keys,
    sync_columns,
    upsert,
)
from starmart.operators.versions import versions_at, versions_from_log, with_run_start

__all__ = [
    "after_high_water",
    "current_versions",
    "dedupe_latest",
    "descending",
    "enrich",
    "high_water_mark",
    "in_range",
    "incremental_load",
    "not_in_future",
    "not_null",
    "null_counts",
    "replace_rows",
    "replaced_keys",
    "require_unique_keys",
    "scd2",
    "single_current",
    "sync_columns",
    "unique",
    "upsert",
    "versions_at",
    "versions_from_log",
    "violations",
    "with_current_flag",
    "with_run_start",
]
