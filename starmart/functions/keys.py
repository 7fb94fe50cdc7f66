"""Deterministic hashed surrogate keys.

A key is the lower-case hex MD5 of its parts rendered as text and joined with ``-``. Integers render
without a decimal point, zoneless timestamps as ``yyyy-MM-dd HH:mm:ss.SSS`` and dates as ``yyyy-MM-dd``.
A NULL part renders as a fixed sentinel so that ``(1, NULL)`` and ``(NULL, 1)`` hash differently.
The rendering is built from casts rather than ``date_format`` so it never depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL part inside a hashed key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _render(c: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = c.cast(T.TimestampNTZType()).cast("string")
        # Casting drops trailing fractional zeros; pad to exactly three fractional digits.
        with_dot = F.when(F.instr(text, ".") == 0, F.concat(text, F.lit("."))).otherwise(text)
        return F.rpad(with_dot, 23, "0")
    return c.cast("string")


def key_part(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Render one key part as text, NULL becoming the sentinel."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_render(col, dtype), F.lit(NULL_KEY_PART))


def surrogate_key(df: DataFrame, *cols: str) -> Column:
    """Hashed key over ``cols`` of ``df`` (types are read from the schema to pick the rendering)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [key_part(c, types.get(c)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def packed_key(c: Column | str) -> Column:
    """A hashed key as its 16 bytes. Hashes don't compress, so this halves what a shuffle moves for them."""
    return F.unhex(c)


def unpacked_key(c: Column | str) -> Column:
    """The hashed key whose bytes ``packed_key`` gave."""
    return F.lower(F.hex(c))
