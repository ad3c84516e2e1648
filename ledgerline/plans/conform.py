"""Conform: cast raw order lines to the fixed 39-column load schema and stamp them.

One ``select`` of built-in casts.  Amount and integer text is trimmed and read
exactly (decimal(38,9) / bigint); NULL and '' give NULL and anything that does
not parse fails the job (ANSI casts), because a silently nulled amount would
corrupt the warehouse.  ``post_date`` loses fractions of a second and stays a
wall-clock (zone-less) timestamp; ``paid_date`` text becomes one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import to_amount, to_integer, to_timestamp, truncate_to_second, try_amount, try_integer
from ledgerline.operators.lines import stamp
from ledgerline.schema import AMOUNT_COLUMNS, INTEGER_COLUMNS, LOAD_COLUMNS, LOAD_SCHEMA

_TYPES = {f.name: f.dataType for f in LOAD_SCHEMA.fields}
ORDER_LOAD_COLUMNS: tuple[str, ...] = LOAD_COLUMNS[:LOAD_COLUMNS.index("order_item_id")]
ITEM_LOAD_COLUMNS: tuple[str, ...] = LOAD_COLUMNS[LOAD_COLUMNS.index("order_item_id"):LOAD_COLUMNS.index("product_categories")]


def _joined(parent: str) -> Column:
    """Always true, but known only once an attribute row has met its order or item.

    It keeps a filter on a typed column above that join.  Below it, the strict cast would also read, and fail on,
    attribute rows of deleted orders and items.
    """
    return F.hash(parent) >= F.lit(-2 ** 31)


def typed_column(name: str, tolerant: bool = False) -> Column:
    """The load column ``name`` computed from the raw extract's columns.

    ``tolerant`` reads malformed numbers as NULL instead of failing: reports
    use it, because Catalyst may evaluate a pushed-down filter on a typed
    column for attribute rows a later join discards.
    """
    if tolerant and name in AMOUNT_COLUMNS:
        return try_amount(name).alias(name)
    if tolerant and name in INTEGER_COLUMNS:
        return try_integer(name).alias(name)
    if name == "order_id":
        expr = F.col("id")
    elif name == "post_date":
        expr = truncate_to_second("post_date")
    elif name in AMOUNT_COLUMNS:
        expr = to_amount(name)
    elif name in INTEGER_COLUMNS:
        expr = to_integer(name)
    elif name == "paid_date":
        expr = to_timestamp(name)
    else:
        expr = F.col(name)
    if name in AMOUNT_COLUMNS or name in INTEGER_COLUMNS or name == "paid_date":
        parent = "post_date" if name in ORDER_LOAD_COLUMNS else "order_item_type"
        expr = F.when(_joined(parent), expr)
    return expr.cast(_TYPES[name]).alias(name)


def conform_order_lines(extract: DataFrame, env: str, batched_at: dt.datetime) -> DataFrame:
    """The load schema's 39 columns, in order, from raw extract rows."""
    typed = extract.select(*(typed_column(c) for c in LOAD_COLUMNS if c not in ("_env", "_batched_at")))
    return stamp(typed, env, batched_at).select(*LOAD_COLUMNS)


def conform_orders(orders: DataFrame) -> DataFrame:
    """Order-level load columns (order_id ... utm campaign) from pivoted order rows."""
    return orders.select(*(typed_column(c) for c in ORDER_LOAD_COLUMNS))



def conformed_lines_sql(extract_sql: str, env: str, batched_at: str) -> str:
    """Reference SQL (DuckDB) casting raw extract rows the way the load does."""
    def cast(c: str) -> str:
        if c == "order_id":
            return "id AS order_id"
        if c == "post_date":
            return "date_trunc('second', post_date) AS post_date"
        if c in AMOUNT_COLUMNS:
            return f"CAST(NULLIF(trim({c}), '') AS DECIMAL(38,9)) AS {c}"
        if c in INTEGER_COLUMNS:
            return f"CAST(NULLIF(trim({c}), '') AS BIGINT) AS {c}"
        if c == "paid_date":
            return f"CAST(NULLIF(trim({c}), '') AS TIMESTAMP) AS {c}"
        if c == "_env":
            return f"'{env}' AS _env"
        if c == "_batched_at":
            return f"TIMESTAMP '{batched_at}' AS _batched_at"
        return c
    return f"SELECT {', '.join(cast(c) for c in LOAD_COLUMNS)} FROM ({extract_sql}) raw"


def conformed_window_sql(start: str, end: str, env: str = "EN", batched_at: str = "2022-01-01 00:00:00") -> str:
    """Reference SQL of the conformed order lines of orders dated in [start, end]."""
    from ledgerline.plans.extract import extracted_lines_sql
    return conformed_lines_sql(extracted_lines_sql(start, end), env, batched_at)


ORDER_LINES_CONFORM_SQL = conformed_window_sql("2018-01-01", "2021-12-01")
HISTORY_LINES_SQL = conformed_window_sql("2018-01-01", "2022-01-01")
