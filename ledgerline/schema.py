"""Declared schemas, attribute key lists and code tables of the shop data.

The shop keeps orders, refunds and products as rows of ``posts`` and their
attributes as key/value rows in ``postmeta``; order items and their attributes
live in ``order_items`` / ``order_itemmeta``; product categories hang off three
taxonomy tables.  The warehouse side is one wide order-line table with a fixed
39-column schema (``LOAD_SCHEMA``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_AMOUNT = T.DecimalType(38, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source tables as the shop database stores them (ids and counters bigint,
# wall-clock dates timestamp_ntz, everything else text).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "posts": _struct(
        ("ID", _LONG), ("post_author", _LONG), ("post_date", _TS), ("post_date_gmt", _TS),
        ("post_content", _STR), ("post_title", _STR), ("post_excerpt", _STR), ("post_status", _STR),
        ("post_name", _STR), ("post_modified", _TS), ("post_modified_gmt", _TS), ("post_parent", _LONG),
        ("guid", _STR), ("post_type", _STR), ("comment_count", _LONG),
    ),
    "postmeta": _struct(("meta_id", _LONG), ("post_id", _LONG), ("meta_key", _STR), ("meta_value", _STR)),
    "order_items": _struct(
        ("order_item_id", _LONG), ("order_item_name", _STR), ("order_item_type", _STR), ("order_id", _LONG),
    ),
    "order_itemmeta": _struct(("meta_id", _LONG), ("order_item_id", _LONG), ("meta_key", _STR), ("meta_value", _STR)),
    "terms": _struct(("term_id", _LONG), ("name", _STR), ("slug", _STR), ("term_group", _LONG)),
    "term_taxonomy": _struct(
        ("term_taxonomy_id", _LONG), ("term_id", _LONG), ("taxonomy", _STR), ("description", _STR),
        ("parent", _LONG), ("count", _LONG),
    ),
    "term_relationships": _struct(("object_id", _LONG), ("term_taxonomy_id", _LONG), ("term_order", _LONG)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Order attributes pivoted out of postmeta: (meta_key, output column), in
# output order.  The six order amounts/settings drop the key's underscore.
ADDRESS_KEYS: tuple[str, ...] = (
    "_billing_email", "_billing_first_name", "_billing_last_name", "_billing_address_1",
    "_billing_address_2", "_billing_city", "_billing_state", "_billing_postcode", "_billing_country",
    "_shipping_first_name", "_shipping_last_name", "_shipping_address_1", "_shipping_address_2",
    "_shipping_city", "_shipping_state", "_shipping_postcode", "_shipping_country",
)
ORDER_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    *((key, key) for key in ADDRESS_KEYS),
    ("_order_shipping", "order_shipping"),
    ("_order_total", "order_total"),
    ("_order_tax", "order_tax"),
    ("_order_currency", "order_currency"),
    ("_paid_date", "paid_date"),
    ("_payment_method", "payment_method"),
    ("_afl_wc_utm_utm_source", "_afl_wc_utm_utm_source"),
    ("_afl_wc_utm_utm_medium", "_afl_wc_utm_utm_medium"),
    ("_afl_wc_utm_utm_campaign", "_afl_wc_utm_utm_campaign"),
)

# Item attributes pivoted out of order_itemmeta; the column keeps the key's name.
ITEM_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("_product_id", "_product_id"),
    ("_variation_id", "_variation_id"),
    ("_qty", "_qty"),
    ("_line_total", "_line_total"),
)

# Order status codes the warehouse decodes; every other status is UNKNOWN_STATUS.
STATUS_LABELS: dict[str, str] = {
    "wc-completed": "Completed",
    "wc-cancelled": "Cancelled",
    "wc-delivered": "Delivered",
}
UNKNOWN_STATUS = "Unknown"

CATEGORY_TAXONOMY = "product_cat"
TAG_TAXONOMY = "product_tag"
PRODUCT_TYPE_TAXONOMY = "product_type"
ORDER_POST_TYPE = "shop_order"
REFUND_POST_TYPE = "shop_order_refund"
PRODUCT_POST_TYPE = "product"

# Raw extract: order columns, then item columns, then the category name.
ORDER_COLUMNS: tuple[str, ...] = (
    "id", "post_date",
    *(col for _, col in ORDER_ATTRIBUTES[:22]),
    "purchase_status",
    *(col for _, col in ORDER_ATTRIBUTES[22:]),
)
ITEM_COLUMNS: tuple[str, ...] = (
    "order_item_id", "order_item_name", "order_item_type", *(col for _, col in ITEM_ATTRIBUTES),
)
EXTRACT_COLUMNS: tuple[str, ...] = (*ORDER_COLUMNS, *ITEM_COLUMNS, "product_categories")

# The warehouse order-line table: 39 nullable columns in load order.
LOAD_SCHEMA = _struct(
    ("order_id", _LONG), ("post_date", _TS),
    *((key, _STR) for key in ADDRESS_KEYS),
    ("order_shipping", _AMOUNT), ("order_total", _AMOUNT), ("order_tax", _AMOUNT),
    ("order_currency", _STR), ("paid_date", _TS), ("purchase_status", _STR), ("payment_method", _STR),
    ("_afl_wc_utm_utm_source", _STR), ("_afl_wc_utm_utm_medium", _STR), ("_afl_wc_utm_utm_campaign", _STR),
    ("order_item_id", _LONG), ("order_item_name", _STR), ("order_item_type", _STR),
    ("_product_id", _LONG), ("_variation_id", _LONG), ("_qty", _LONG), ("_line_total", _AMOUNT),
    ("product_categories", _STR), ("_env", _STR), ("_batched_at", _TS),
)
LOAD_COLUMNS: tuple[str, ...] = tuple(LOAD_SCHEMA.fieldNames())

AMOUNT_COLUMNS: tuple[str, ...] = ("order_shipping", "order_total", "order_tax", "_line_total")
INTEGER_COLUMNS: tuple[str, ...] = ("_product_id", "_variation_id", "_qty")

# Keys of an order line within one store's table, and across a shared table.
LINE_KEY: tuple[str, ...] = ("order_id", "order_item_id")
STORE_LINE_KEY: tuple[str, ...] = ("_env", "order_id", "order_item_id")
VERSION_COLUMN = "_batched_at"
