"""Jobs exposing the load's building blocks one at a time, over whole tables.

Each job applies one step of the extract / conform / load chain to the shop's
tables so it can be inspected and checked on its own: a projection, a filter,
one of the joins, a cast or format, or the high-water mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (
    decode_status,
    format_day,
    to_amount,
    to_integer,
    to_timestamp,
    value_if,
)
from ledgerline.operators.lines import in_window, stamp, where_equal
from ledgerline.operators.versions import ROW_NUMBER, number_versions
from ledgerline.plans import defaults as D
from ledgerline.plans.catalog import term_links
from ledgerline.plans.extract import category_links, item_attributes, order_attributes, ordered_product_ids
from ledgerline.schema import EXTRACT_COLUMNS, STORE_LINE_KEY
from ledgerline.sources.tables import read_loaded_lines, read_shop_tables


def renamed_extract(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END) -> DataFrame:
    """The window's raw order lines with the order id renamed to ``order_id``, in extract order."""
    from ledgerline.plans.extract import extract_order_lines
    lines = extract_order_lines(read_shop_tables(spark, source_dir), start, end)
    return lines.select(F.col("id").alias("order_id"), *EXTRACT_COLUMNS[1:])


def versions_without_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded row after numbering versions and dropping the helper column again."""
    return number_versions(read_loaded_lines(spark, source_dir), list(STORE_LINE_KEY)).drop(ROW_NUMBER)


def stamped_order_attributes(spark: SparkSession, source_dir: str, env: str = D.DEFAULT_ENV,
                             batched_at: dt.datetime = D.DEFAULT_BATCH_TIME) -> DataFrame:
    """Pivoted order rows stamped with store and batch time."""
    return stamp(order_attributes(read_shop_tables(spark, source_dir)), env, batched_at)


def posts_in_window(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END) -> DataFrame:
    """Posts dated in [start, end], date-only bounds meaning midnight."""
    return in_window(read_shop_tables(spark, source_dir).posts, "post_date", start, end)


def completed_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts that are shop orders and completed (an AND of equality tests)."""
    return where_equal(read_shop_tables(spark, source_dir).posts,
                       {"post_type": "shop_order", "post_status": "wc-completed"})


def posts_with_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts joined to their attribute rows (posts without any drop out).

    A task looks posts up in a hash table instead of sorting both sides, as one post can hold a tenth of all attribute rows.
    """
    t = read_shop_tables(spark, source_dir)
    return t.posts.hint("shuffle_hash").join(t.postmeta, t.posts["ID"] == t.postmeta["post_id"], "inner")


def items_with_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items joined to their attribute rows (items without any drop out)."""
    t = read_shop_tables(spark, source_dir)
    return t.order_items.join(t.order_itemmeta.drop("meta_id"), "order_item_id", "inner").select(
        "order_item_id", "order_item_name", "order_item_type", "order_id", "meta_key", "meta_value")


def taxonomy_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every object's term links resolved through the taxonomy: (object_id, taxonomy, term_id, name)."""
    return term_links(read_shop_tables(spark, source_dir))


def product_rows_with_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """``_product_id`` attribute rows joined, text to integer, to their products' category names."""
    t = read_shop_tables(spark, source_dir)
    rows = t.order_itemmeta.where(F.col("meta_key") == F.lit("_product_id")).select("order_item_id", "meta_value")
    links = category_links(t)
    return rows.join(links, rows["meta_value"].try_cast("bigint") == links["object_id"]).select(
        "order_item_id", "meta_value", "name")


def ordered_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product-id texts of items of shop orders, any date."""
    return ordered_product_ids(read_shop_tables(spark, source_dir))


def order_item_pairs(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END) -> DataFrame:
    """Pivoted orders of the window joined to their pivoted items."""
    t = read_shop_tables(spark, source_dir)
    orders = order_attributes(t, start, end)
    items = item_attributes(t)
    return orders.join(items, orders["id"] == items["order_id"]).drop(items["order_id"])


def store_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, the newest loaded ``post_date``: where an incremental sync resumes."""
    return read_loaded_lines(spark, source_dir).groupBy("_env").agg(F.max("post_date").alias("high_water_mark"))


def order_total_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per post with attributes: its ``_order_total`` rows' values, other rows NULL."""
    meta = read_shop_tables(spark, source_dir).postmeta
    return meta.select("meta_id", "post_id", value_if(F.col("meta_key") == F.lit("_order_total"),
                                                      "meta_value").alias("order_total"))


def decoded_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every post's status code and the load's status label."""
    posts = read_shop_tables(spark, source_dir).posts
    return posts.select("ID", "post_status", decode_status("post_status").alias("purchase_status"))


def window_order_amounts(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                         end=D.BACKFILL_END) -> DataFrame:
    """The window's order amounts and paid time read from their text."""
    orders = order_attributes(read_shop_tables(spark, source_dir), start, end)
    return orders.select("id", to_amount("order_shipping").alias("order_shipping"),
                         to_amount("order_total").alias("order_total"), to_amount("order_tax").alias("order_tax"),
                         to_timestamp("paid_date").alias("paid_date"))


def window_item_integers(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                         end=D.BACKFILL_END) -> DataFrame:
    """Product, variation and quantity of the window's items read as integers."""
    t = read_shop_tables(spark, source_dir)
    orders = order_attributes(t, start, end).select(F.col("id").alias("order_id"))
    items = item_attributes(t).join(orders, "order_id", "left_semi")
    return items.select("order_item_id", to_integer("_product_id").alias("_product_id"),
                        to_integer("_variation_id").alias("_variation_id"), to_integer("_qty").alias("_qty"))


def loaded_times_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rows' order time as ISO-8601 text to the second, and their day."""
    lines = read_loaded_lines(spark, source_dir)
    return lines.select("_env", "order_id", "order_item_id", "_batched_at",
                        F.date_format("post_date", "yyyy-MM-dd'T'HH:mm:ss").alias("post_date_iso"),
                        format_day("post_date").alias("post_day"))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.
POSTS_IN_WINDOW_SQL = "SELECT * FROM posts WHERE post_date BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2021-12-01'"
COMPLETED_SHOP_ORDERS_SQL = "SELECT * FROM posts WHERE post_type = 'shop_order' AND post_status = 'wc-completed'"
POSTS_WITH_ATTRIBUTES_SQL = "SELECT p.*, m.* FROM posts p JOIN postmeta m ON m.post_id = p.ID"
ITEMS_WITH_ATTRIBUTES_SQL = """
SELECT i.order_item_id, i.order_item_name, i.order_item_type, i.order_id, m.meta_key, m.meta_value
FROM order_items i JOIN order_itemmeta m USING (order_item_id)
"""
TAXONOMY_LINKS_SQL = """
SELECT r.object_id, x.taxonomy, x.term_id, t.name FROM term_relationships r
JOIN term_taxonomy x USING (term_taxonomy_id) JOIN terms t ON t.term_id = x.term_id
"""
PRODUCT_ROWS_WITH_CATEGORIES_SQL = """
SELECT m.order_item_id, m.meta_value, c.name FROM order_itemmeta m
JOIN (SELECT DISTINCT r.object_id, t.name FROM term_relationships r
      JOIN term_taxonomy x USING (term_taxonomy_id) JOIN terms t ON t.term_id = x.term_id
      WHERE x.taxonomy = 'product_cat') c ON c.object_id = TRY_CAST(m.meta_value AS BIGINT)
WHERE m.meta_key = '_product_id'
"""
ORDERED_PRODUCTS_SQL = """
SELECT DISTINCT m.meta_value FROM order_itemmeta m JOIN order_items i USING (order_item_id)
JOIN posts p ON p.ID = i.order_id WHERE p.post_type = 'shop_order' AND m.meta_key = '_product_id'
  AND m.meta_value IS NOT NULL
"""
STORE_HIGH_WATER_MARKS_SQL = "SELECT _env, max(post_date) AS high_water_mark FROM loaded_lines GROUP BY _env"
ORDER_TOTAL_VALUES_SQL = """
SELECT meta_id, post_id, CASE WHEN meta_key = '_order_total' THEN meta_value END AS order_total FROM postmeta
"""
DECODED_STATUSES_SQL = """
SELECT ID, post_status, CASE post_status WHEN 'wc-completed' THEN 'Completed' WHEN 'wc-cancelled' THEN 'Cancelled'
  WHEN 'wc-delivered' THEN 'Delivered' ELSE 'Unknown' END AS purchase_status FROM posts
"""
LOADED_TIMES_AS_TEXT_SQL = """
SELECT _env, order_id, order_item_id, _batched_at, strftime(post_date, '%Y-%m-%dT%H:%M:%S') AS post_date_iso,
  strftime(post_date, '%Y-%m-%d') AS post_day FROM loaded_lines
"""


def _window_orders_sql() -> str:
    from ledgerline.plans.extract import ORDER_ATTRIBUTES_SQL
    return (f"SELECT * FROM ({ORDER_ATTRIBUTES_SQL}) o "
            "WHERE post_date BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2021-12-01'")


def _operator_sql() -> dict[str, str]:
    from ledgerline.plans.extract import ITEM_ATTRIBUTES_SQL, ORDER_ATTRIBUTES_SQL, ORDER_LINES_EXTRACT_SQL
    window = _window_orders_sql()
    return {
        "renamed_extract": f"SELECT id AS order_id, * EXCLUDE (id) FROM ({ORDER_LINES_EXTRACT_SQL}) e",
        "stamped_order_attributes":
            f"SELECT *, 'EN' AS _env, TIMESTAMP '2022-01-01 00:00:00' AS _batched_at FROM ({ORDER_ATTRIBUTES_SQL}) o",
        "order_item_pairs": f"""
            SELECT o.*, i.order_item_id, i.order_item_name, i.order_item_type, i._product_id, i._variation_id,
              i._qty, i._line_total
            FROM ({window}) o JOIN ({ITEM_ATTRIBUTES_SQL}) i ON i.order_id = o.id""",
        "window_order_amounts": f"""
            SELECT id, CAST(NULLIF(trim(order_shipping, ' '), '') AS DECIMAL(38,9)),
              CAST(NULLIF(trim(order_total, ' '), '') AS DECIMAL(38,9)),
              CAST(NULLIF(trim(order_tax, ' '), '') AS DECIMAL(38,9)),
              CAST(NULLIF(trim(paid_date, ' '), '') AS TIMESTAMP)
            FROM ({window}) o""",
        "window_item_integers": f"""
            SELECT i.order_item_id, CAST(NULLIF(trim(i._product_id, ' '), '') AS BIGINT),
              CAST(NULLIF(trim(i._variation_id, ' '), '') AS BIGINT), CAST(NULLIF(trim(i._qty, ' '), '') AS BIGINT)
            FROM ({ITEM_ATTRIBUTES_SQL}) i WHERE i.order_id IN (SELECT id FROM ({window}) o)""",
    }


OPERATOR_SQL = _operator_sql()
RENAMED_EXTRACT_SQL = OPERATOR_SQL["renamed_extract"]
STAMPED_ORDER_ATTRIBUTES_SQL = OPERATOR_SQL["stamped_order_attributes"]
ORDER_ITEM_PAIRS_SQL = OPERATOR_SQL["order_item_pairs"]
WINDOW_ORDER_AMOUNTS_SQL = OPERATOR_SQL["window_order_amounts"]
WINDOW_ITEM_INTEGERS_SQL = OPERATOR_SQL["window_item_integers"]
LOADED_LINES_SQL = "SELECT * FROM loaded_lines"
