"""Text cleansing expressions.

Raw extracts arrive untrimmed, mixed case and sometimes blank. Cleansing strips leading and trailing
U+0020 spaces only (tabs and other whitespace are data and stay), turns a value that is empty after
trimming into NULL, and optionally upper-cases with the full Unicode mapping (``ß`` becomes ``SS``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Trim U+0020 spaces from both ends; an empty result becomes NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def clean_text_upper(c: ColumnOrName) -> Column:
    """``clean_text`` followed by a full Unicode upper-case mapping."""
    return F.upper(clean_text(c))
