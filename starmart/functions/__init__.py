"""Column expressions shared by every layer; all are native Spark expressions (no Python UDFs)."""

from starmart.functions.dates import (
    calendar_columns,
    change_time,
    date_spine,
    latest_of,
    parse_change_time,
    parse_date_text,
    parse_timestamp_text,
    timestamp_literal,
    year_month,
)
from starmart.functions.keys import NULL_KEY_PART, key_part, surrogate_key
from starmart.functions.text import clean_text, clean_text_upper

__all__ = [
    "NULL_KEY_PART",
    "calendar_columns",
    "change_time",
    "clean_text",
    "clean_text_upper",
    "date_spine",
    "key_part",
    "latest_of",
    "parse_change_time",
    "parse_date_text",
    "parse_timestamp_text",
    "surrogate_key",
    "timestamp_literal",
    "year_month",
]
