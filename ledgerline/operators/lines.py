"""Small row operators of the load: date windows and lineage stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_bound(value: str | dt.date | dt.datetime) -> dt.datetime:
    """A window bound as a wall-clock datetime; a date-only bound means midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so no time zone is involved."""
    return F.lit(as_bound(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def window_filter(column: str | Column, start, end) -> Column:
    """``start <= column <= end`` with typed timestamp_ntz literals (prunable at the scan)."""
    col = F.col(column) if isinstance(column, str) else column
    return (col >= ntz_literal(start)) & (col <= ntz_literal(end))


def in_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose ``column`` lies in the closed window [start, end]."""
    return df.where(window_filter(column, start, end))


def stamp(df: DataFrame, env: str, batched_at: dt.datetime) -> DataFrame:
    """Add the store and batch-time lineage columns as constants."""
    return df.withColumns({
        "_env": F.lit(env),
        "_batched_at": ntz_literal(batched_at),
    })


def where_equal(df: DataFrame, mapping: dict[str, object]) -> DataFrame:
    """Rows where every named column equals its value (an AND of equality tests)."""
    cond = F.lit(True)
    for column, value in mapping.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)
