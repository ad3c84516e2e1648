"""Column expressions used across the jobs; all are built-in Spark expressions."""

from ledgerline.functions.casts import (
    decode_status,
    format_day,
    format_month,
    normalized_text,
    read_integer,
    to_amount,
    to_integer,
    to_timestamp,
    truncate_to_second,
    try_amount,
    try_integer,
    value_if,
)

__all__ = [
    "decode_status",
    "format_day",
    "format_month",
    "normalized_text",
    "read_integer",
    "to_amount",
    "to_integer",
    "to_timestamp",
    "truncate_to_second",
    "try_amount",
    "try_integer",
    "value_if",
]
