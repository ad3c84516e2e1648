"""A hand-sized shop whose expected order lines are worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ledgerline.schema import SOURCE_SCHEMAS
from ledgerline.sources.tables import shop_tables_from


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# (ID, post_date, post_status, post_type)
POSTS = [
    (1, "2021-11-01 00:00:00", "wc-completed", "shop_order"),       # on the start bound
    (2, "2021-11-15 10:30:00", "wc-cancelled", "shop_order"),
    (3, "2021-12-01 00:00:00", "wc-delivered", "shop_order"),       # on the end bound
    (4, "2021-12-01 00:00:01", "wc-completed", "shop_order"),       # one second past it
    (5, "2021-11-20 08:00:00", "wc-completed", "shop_order"),       # no attributes
    (6, "2021-11-21 09:00:00", "wc-refunded", "shop_order_refund"),  # other status and type
    (7, "2021-10-31 23:59:59", "wc-completed", "shop_order"),       # before the start
    (8, "2021-11-22 12:00:00", "wc-completed", "shop_order"),       # no items
]
POSTMETA = [
    (1, "_order_total", "30.50"), (1, "_order_shipping", "0"), (1, "_paid_date", "2021-11-01 00:05:00"),
    (2, "_order_total", "9.00"), (2, "_order_total", "10.00"), (2, "_order_shipping", ""),
    (3, "_order_total", "5"), (4, "_order_total", "7"), (6, "_edit_lock", "1"),
    (7, "_order_total", "1"), (8, "_order_total", "2"),
]
# (order_item_id, order_id, order_item_name, order_item_type)
ITEMS = [
    (11, 1, "Tea", "line_item"), (12, 1, "Flat rate", "shipping"), (13, 1, "Gift", "line_item"),
    (21, 2, "Mug", "line_item"), (31, 3, "Soap", "line_item"), (41, 4, "Soap", "line_item"),
    (51, 5, "Soap", "line_item"), (61, 6, "Oil", "line_item"), (62, 6, "Balm", "line_item"),
    (71, 7, "Balm", "line_item"),
]
ITEMMETA = [
    (11, "_product_id", "100"), (11, "_variation_id", "0"), (11, "_qty", "2"), (11, "_line_total", "30.50"),
    (11, "colour", "red"), (12, "cost", "103"), (21, "_product_id", "101"), (31, "_product_id", "102"),
    (41, "_product_id", "102"), (51, "_product_id", "102"), (61, "_product_id", "103"), (61, "_qty", "-1"),
    (62, "_product_id", "104"), (71, "_product_id", "104"),
]
TERMS = [(1, "Drinks"), (2, "Sale"), (3, "Care"), (4, "New"), (5, "Care")]
TAXONOMY = [(201, 1, "product_cat"), (202, 2, "product_cat"), (203, 3, "product_cat"), (204, 4, "product_tag"),
            (205, 5, "product_cat")]
RELATIONSHIPS = [(100, 201), (100, 202), (101, 204), (102, 203), (102, 205), (103, 203), (104, 203)]

# order_id, order_item_id, purchase_status, order_total, order_shipping, _product_id, _variation_id, _qty,
# product_categories of the conformed lines for 2021-11-01 to 2021-12-01.
EXPECTED_LINES = [
    (1, 11, "Completed", "30.50", "0", 100, 0, 2, "Drinks"),
    (1, 11, "Completed", "30.50", "0", 100, 0, 2, "Sale"),
    (1, 12, "Completed", "30.50", "0", None, None, None, None),
    (2, 21, "Cancelled", "9.00", None, 101, None, None, None),
    (3, 31, "Delivered", "5", None, 102, None, None, "Care"),
    (6, 61, "Unknown", None, None, 103, None, -1, None),
    (6, 62, "Unknown", None, None, 104, None, None, "Care"),
]


def shop(spark, statuses: dict[int, str] | None = None):
    statuses = statuses or {}
    posts = [(i, 1, ts(d), ts(d), "", f"Order {i}", "", statuses.get(i, s), f"order-{i}", ts(d), ts(d), 0,
              f"https://shop.example/?p={i}", t, 0) for i, d, s, t in POSTS]
    frames = {
        "posts": spark.createDataFrame(posts, SOURCE_SCHEMAS["posts"]),
        "postmeta": spark.createDataFrame([(n + 1, *r) for n, r in enumerate(POSTMETA)], SOURCE_SCHEMAS["postmeta"]),
        "order_items": spark.createDataFrame([(i, name, kind, o) for i, o, name, kind in ITEMS],
                                             SOURCE_SCHEMAS["order_items"]),
        "order_itemmeta": spark.createDataFrame([(n + 1, *r) for n, r in enumerate(ITEMMETA)],
                                                SOURCE_SCHEMAS["order_itemmeta"]),
        "terms": spark.createDataFrame([(i, n, n.lower(), 0) for i, n in TERMS], SOURCE_SCHEMAS["terms"]),
        "term_taxonomy": spark.createDataFrame([(x, t, k, "", 0, 0) for x, t, k in TAXONOMY],
                                               SOURCE_SCHEMAS["term_taxonomy"]),
        "term_relationships": spark.createDataFrame([(o, x, 0) for o, x in RELATIONSHIPS],
                                                    SOURCE_SCHEMAS["term_relationships"]),
    }
    return shop_tables_from(frames)
