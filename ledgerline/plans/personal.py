"""Everything that the shop and the warehouse hold about one customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalized_text
from ledgerline.schema import ORDER_POST_TYPE, REFUND_POST_TYPE
from ledgerline.sources.tables import ShopTables

EMAIL_KEY = "_billing_email"

# Times in records keep their microseconds.
WHOLE_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _order_emails(tables: ShopTables) -> DataFrame:
    """(ID, email) of all orders with the addresses that they carry, normalized and each once."""
    rows = tables.postmeta.where(F.col("meta_key") == EMAIL_KEY).select(
        F.col("post_id").alias("ID"), normalized_text("meta_value").alias("email")).where("email <> ''")
    orders = tables.posts.where(F.col("post_type") == ORDER_POST_TYPE).select("ID")
    return rows.join(orders, "ID", "left_semi").distinct()


def most_frequent_email(tables: ShopTables) -> str | None:
    """The billing address with the most orders, the smallest of several; None without any."""
    found = _order_emails(tables).groupBy("email").count().orderBy(F.desc("count"), "email").first()
    return found["email"] if found else None


def customer_records(tables: ShopTables, lines: DataFrame, email: str, env: str) -> DataFrame:
    """One row (source_table, record_id, record) for every stored row about the customer with billing ``email``.

    These are their orders, the refunds of those, the attributes, items and item attributes of both, and the loaded
    ``lines`` that carry the address or belong to one of these posts.  ``tables`` are those of store ``env``.
    ``record`` is the whole row as JSON, without its nulls.  Addresses are compared trimmed and in lower case.
    """
    wanted = F.lower(F.trim(F.lit(email)))
    orders = _order_emails(tables).where(F.col("email") == wanted).select("ID")
    refunds = tables.posts.where(F.col("post_type") == REFUND_POST_TYPE).join(
        orders.select(F.col("ID").alias("post_parent")), "post_parent", "left_semi").select("ID")
    posts = orders.unionByName(refunds).distinct()
    items = tables.order_items.join(posts.withColumnRenamed("ID", "order_id"), "order_id", "left_semi")
    theirs = posts.select(F.col("ID").alias("_order"), F.lit(env).alias("_store"))
    loaded = (lines.join(theirs, (lines["order_id"] == theirs["_order"]) & (lines["_env"] == theirs["_store"]), "left")
              .where(F.col("_order").isNotNull() | ((normalized_text("_billing_email") == wanted) & (wanted != ""))))
    found = {
        "posts": tables.posts.join(posts, "ID", "left_semi").select(*tables.posts.columns),
        "postmeta": tables.postmeta.join(posts.withColumnRenamed("ID", "post_id"), "post_id", "left_semi")
        .select(*tables.postmeta.columns),
        "order_items": items.select(*tables.order_items.columns),
        "order_itemmeta": tables.order_itemmeta.join(items.select("order_item_id"), "order_item_id", "left_semi")
        .select(*tables.order_itemmeta.columns),
        "loaded_lines": loaded.select(*lines.columns),
    }
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("source_table"), F.col(rows.columns[0]).cast("bigint").alias("record_id"),
                    F.to_json(F.struct(*rows.columns), WHOLE_TIMES).alias("record")) for name, rows in found.items()))


def customer_record_ids_sql(email_sql: str) -> str:
    """Reference SQL (DuckDB) of the records' tables and ids, for the address that ``email_sql`` selects."""
    return f"""
WITH wanted AS ({email_sql}),
orders AS (SELECT ID FROM posts WHERE post_type = 'shop_order' AND ID IN (SELECT post_id FROM postmeta
  WHERE meta_key = '_billing_email' AND lower(trim(meta_value, ' ')) = (SELECT email FROM wanted))),
theirs AS (SELECT ID FROM orders
  UNION SELECT ID FROM posts WHERE post_type = 'shop_order_refund' AND post_parent IN (SELECT ID FROM orders)),
items AS (SELECT order_item_id FROM order_items WHERE order_id IN (SELECT ID FROM theirs))
SELECT 'posts' AS source_table, ID AS record_id FROM theirs
UNION ALL SELECT 'postmeta', meta_id FROM postmeta WHERE post_id IN (SELECT ID FROM theirs)
UNION ALL SELECT 'order_items', order_item_id FROM items
UNION ALL SELECT 'order_itemmeta', meta_id FROM order_itemmeta WHERE order_item_id IN (SELECT order_item_id FROM items)
UNION ALL SELECT 'loaded_lines', order_id FROM loaded_lines
  WHERE lower(trim(_billing_email, ' ')) = (SELECT email FROM wanted) OR (_env = 'EN' AND order_id IN (SELECT ID FROM theirs))
"""


MOST_FREQUENT_EMAIL_SQL = """
SELECT lower(trim(meta_value, ' ')) AS email FROM postmeta JOIN posts ON ID = post_id
WHERE post_type = 'shop_order' AND meta_key = '_billing_email' AND trim(meta_value, ' ') <> ''
GROUP BY 1 ORDER BY count(DISTINCT ID) DESC, 1 LIMIT 1
"""
