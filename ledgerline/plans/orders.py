"""Order-level and item-level views of the conformed load, for reporting.

Reports that need one row per order do not go through the line fan-out
(orders x items x categories) and back: ``loaded_orders`` keeps the orders
that the load would produce lines for (at least one item with attributes) with
their conformed order columns, via a semi-join; ``loaded_items`` gives each
such order's items once, typed, without category rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerline.plans.conform import ITEM_LOAD_COLUMNS, conform_order_lines, conform_orders, typed_column
from ledgerline.plans.extract import extract_order_lines, item_attributes, order_attributes
from ledgerline.sources.tables import ShopTables


def loaded_lines(tables: ShopTables, start, end, env: str, batched_at: dt.datetime) -> DataFrame:
    """The conformed order lines of orders dated in [start, end]."""
    return conform_order_lines(extract_order_lines(tables, start, end), env, batched_at)


def loaded_orders(tables: ShopTables, start, end) -> DataFrame:
    """One row per order that has conformed lines in [start, end], with its typed order columns."""
    orders = order_attributes(tables, start, end)
    items = item_attributes(tables).select("order_id")
    present = orders.join(items, orders["id"] == items["order_id"], "left_semi")
    return conform_orders(present)


def loaded_items(tables: ShopTables, orders: DataFrame) -> DataFrame:
    """Typed items (each once) of the given orders, with the order columns alongside.

    Malformed item numbers read as NULL here (see ``typed_column``); the load
    itself stays strict.
    """
    joined = orders.join(item_attributes(tables), "order_id", "inner")
    return joined.select(*orders.columns, *(typed_column(c, tolerant=True) for c in ITEM_LOAD_COLUMNS))
