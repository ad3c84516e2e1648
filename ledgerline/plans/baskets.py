"""Order baskets: the distinct products of each shop order's line items.

A product id is the item's greatest ``_product_id`` text read as an integer;
items whose id is missing or not an integer are left out, as are refunds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import try_integer
from ledgerline.operators import pairs
from ledgerline.operators.itemsets import frequent_itemsets
from ledgerline.operators.pairs import PAIR_BLOCK
from ledgerline.plans.catalog import order_line_items
from ledgerline.sources.tables import ShopTables


def ordered_product_lines(tables: ShopTables) -> DataFrame:
    """(order_id, order_item_id, product_id) of shop-order line items with an integer product id."""
    lines = order_line_items(tables).select("order_id", "order_item_id",
                                            try_integer("_product_id").alias("product_id"))
    return lines.where(F.col("product_id").isNotNull())


def baskets(tables: ShopTables) -> DataFrame:
    """Distinct (order_id, product_id) rows."""
    return ordered_product_lines(tables).select("order_id", "product_id").distinct()


def approx_top_products(tables: ShopTables, top: int = 10) -> DataFrame:
    """The ``top`` products by number of order lines, ties by smaller id.

    Counts are exact: a partial aggregate per product (so a product in a third
    of all lines costs one row per map task), then a distributed top-k.
    """
    counts = ordered_product_lines(tables).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("product_id").asc()]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                         F.col("product_id").alias("_product_id"), F.col("n").cast("double").alias("lines"))


def basket_pairs(rows: DataFrame, block: int = PAIR_BLOCK, key: str = "order_id") -> DataFrame:
    """(key, product_a, product_b) for every pair a < b of products in one group of ``key``."""
    named = rows.select(F.col(key).alias("basket"), F.col("product_id").alias("item"))
    return pairs.basket_pairs(named, block).select(F.col("basket").alias(key), F.col("a").alias("product_a"),
                                                   F.col("b").alias("product_b"))


def co_purchase_counts(rows: DataFrame, min_orders: int = 2, block: int = PAIR_BLOCK) -> DataFrame:
    """(product_a, product_b, orders) from distinct (order_id, product_id) rows (see ``pairs.pair_counts``)."""
    named = rows.select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
    return pairs.pair_counts(named, min_orders, block).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("baskets").alias("orders"))


def product_co_purchase_pairs(tables: ShopTables, min_orders: int = 2, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of products bought in the same order, with the number of such orders (at least ``min_orders``)."""
    return co_purchase_counts(baskets(tables), min_orders, block)


def frequent_product_sets(tables: ShopTables, min_fraction: float = 0.01) -> DataFrame:
    """Product sets contained in at least ``min_fraction`` of the order baskets, with support."""
    sets, n = frequent_itemsets(baskets(tables), min_fraction, basket="order_id", item="product_id")
    return sets.select(F.col("items").cast("array<bigint>").alias("products"), F.col("baskets").alias("orders"),
                       (F.col("baskets") / F.lit(float(max(n, 1)))).alias("support"))


# Reference SQL (DuckDB) of the pair counts, over tables registered under their names.
BASKETS_SQL = """
SELECT DISTINCT i.order_id, TRY_CAST(a.pid AS BIGINT) AS product_id
FROM order_items i JOIN posts p ON p.ID = i.order_id AND p.post_type = 'shop_order'
JOIN (SELECT order_item_id, max(meta_value) FILTER (WHERE meta_key = '_product_id') AS pid
      FROM order_itemmeta GROUP BY order_item_id) a USING (order_item_id)
WHERE i.order_item_type = 'line_item' AND TRY_CAST(a.pid AS BIGINT) IS NOT NULL
"""

CO_PURCHASE_PAIRS_SQL = f"""
WITH b AS ({BASKETS_SQL})
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 2
"""
