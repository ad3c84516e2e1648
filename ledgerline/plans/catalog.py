"""Products, categories, refunds, charges and coupons.

Attribute lookups pivot only the keys a report needs: the key filter reaches
the Parquet scan as a pushed predicate and the pivot aggregates before the
join with its entities, so unrelated attribute rows (an order's retry log)
never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalized_text, to_amount, to_integer, try_integer
from ledgerline.operators.eav import pivot_attributes
from ledgerline.operators.hierarchy import ancestor_closure
from ledgerline.schema import (
    CATEGORY_TAXONOMY,
    ORDER_POST_TYPE,
    PRODUCT_POST_TYPE,
    PRODUCT_TYPE_TAXONOMY,
    REFUND_POST_TYPE,
    TAG_TAXONOMY,
)
from ledgerline.sources.tables import ShopTables


def picked_attributes(meta: DataFrame, entity: str, keys: list[str]) -> DataFrame:
    """Greatest value of each listed key per entity, reading only rows of those keys."""
    rows = meta.where(F.col("meta_key").isin(*keys)).select(entity, "meta_key", "meta_value")
    return pivot_attributes(rows, entity, [(k, k) for k in keys])


def term_links(tables: ShopTables, taxonomies: list[str] | None = None) -> DataFrame:
    """(object_id, taxonomy, term_id, name) for terms of the given taxonomies (all when None)."""
    tax = tables.term_taxonomy
    if taxonomies is not None:
        tax = tax.where(F.col("taxonomy").isin(*taxonomies))
    tax = tax.select("term_taxonomy_id", "term_id", "taxonomy")
    return (tables.term_relationships.select("object_id", "term_taxonomy_id")
            .join(tax, "term_taxonomy_id")
            .join(tables.terms.select("term_id", "name"), "term_id")
            .select("object_id", "taxonomy", "term_id", "name"))


def _sorted_names(taxonomy: str):
    return F.array_sort(F.collect_set(F.when(F.col("taxonomy") == F.lit(taxonomy), F.col("name"))))


def product_dimension(tables: ShopTables) -> DataFrame:
    """One row per product: SKU, price, stock status, type, categories and tags."""
    products = (tables.posts.where(F.col("post_type") == F.lit(PRODUCT_POST_TYPE))
                .select(F.col("ID").alias("product_id"), F.col("post_title").alias("title"),
                        F.col("post_status").alias("status")))
    attrs = picked_attributes(tables.postmeta, "post_id", ["_sku", "_price", "_stock_status"])
    links = (term_links(tables, [CATEGORY_TAXONOMY, TAG_TAXONOMY, PRODUCT_TYPE_TAXONOMY])
             .groupBy(F.col("object_id").alias("product_id"))
             .agg(_sorted_names(CATEGORY_TAXONOMY).alias("categories"), _sorted_names(TAG_TAXONOMY).alias("tags"),
                  F.max(F.when(F.col("taxonomy") == F.lit(PRODUCT_TYPE_TAXONOMY), F.col("name"))).alias("product_type")))
    empty = F.array().cast("array<string>")
    return (products.join(attrs, products["product_id"] == attrs["post_id"], "left")
            .join(links, "product_id", "left")
            .select("product_id", "title", "status", F.col("_sku").alias("sku"), to_amount("_price").alias("price"),
                    F.col("_stock_status").alias("stock_status"), "product_type",
                    F.coalesce("categories", empty).alias("categories"), F.coalesce("tags", empty).alias("tags")))


def category_ancestors(tables: ShopTables) -> DataFrame:
    """Every product category with each ancestor (itself at depth 0) and the distance."""
    cats = tables.term_taxonomy.where(F.col("taxonomy") == F.lit(CATEGORY_TAXONOMY)).select("term_id", "parent")
    closure = ancestor_closure(cats, "term_id", "parent")
    names = tables.terms.select("term_id", "name")
    return (closure.join(names.withColumnRenamed("term_id", "node"), "node")
            .join(names.select(F.col("term_id").alias("ancestor"), F.col("name").alias("ancestor_name")), "ancestor")
            .select(F.col("node").alias("term_id"), "name", F.col("ancestor").alias("ancestor_term_id"),
                    "ancestor_name", F.col("depth").cast("int").alias("depth")))


def category_roots(ancestors: DataFrame) -> DataFrame:
    """(term_id, root_term_id, root_name): each category's top ancestor."""
    top = ancestors.groupBy("term_id").agg(F.max("depth").alias("depth"))
    return (ancestors.join(top, ["term_id", "depth"])
            .select("term_id", F.col("ancestor_term_id").alias("root_term_id"),
                    F.col("ancestor_name").alias("root_name")))


def order_line_items(tables: ShopTables, post_type: str = ORDER_POST_TYPE) -> DataFrame:
    """Line items of posts of one type with their pivoted product, quantity and total (text)."""
    posts = tables.posts.where(F.col("post_type") == F.lit(post_type)).select(
        F.col("ID").alias("order_id"), "post_date")
    items = (tables.order_items.where(F.col("order_item_type") == F.lit("line_item"))
             .select("order_item_id", "order_id").join(posts, "order_id"))
    attrs = picked_attributes(tables.order_itemmeta, "order_item_id", ["_product_id", "_qty", "_line_total"])
    return items.join(attrs, "order_item_id", "left")


def category_rollup_revenue(tables: ShopTables) -> DataFrame:
    """Yearly line revenue and quantity per top-level category (subcategories rolled up)."""
    lines = order_line_items(tables).select(
        "order_item_id", F.year("post_date").alias("year"), try_integer("_product_id").alias("product_id"),
        to_integer("_qty").alias("qty"), to_amount("_line_total").alias("revenue"))
    roots = category_roots(category_ancestors(tables))
    product_roots = (term_links(tables, [CATEGORY_TAXONOMY]).join(roots, "term_id")
                     .select(F.col("object_id").alias("product_id"), "root_term_id", "root_name").distinct())
    return (lines.join(product_roots, "product_id")
            .groupBy("root_term_id", "root_name", "year")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"))
            .select("root_term_id", "root_name", F.col("year").cast("int").alias("year"), "lines", "revenue", "qty"))


def refunds_by_order(tables: ShopTables) -> DataFrame:
    """Per refunded order: number of refunds, amount refunded, quantity returned, last refund time."""
    refunds = (tables.posts.where(F.col("post_type") == F.lit(REFUND_POST_TYPE))
               .select(F.col("ID").alias("refund_id"), F.col("post_parent").alias("order_id"), "post_date"))
    amounts = picked_attributes(tables.postmeta, "post_id", ["_refund_amount"])
    items = (tables.order_items.where(F.col("order_item_type") == F.lit("line_item"))
             .select("order_item_id", F.col("order_id").alias("refund_id"))
             .join(refunds.select("refund_id"), "refund_id", "left_semi"))
    qty = picked_attributes(tables.order_itemmeta, "order_item_id", ["_qty"])
    returned = (items.join(qty, "order_item_id", "left").groupBy("refund_id")
                .agg((-F.sum(to_integer("_qty"))).alias("returned")))
    per_refund = (refunds.join(amounts, refunds["refund_id"] == amounts["post_id"], "left")
                  .join(returned, "refund_id", "left"))
    return (per_refund.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_refunds"), F.sum(to_amount("_refund_amount")).alias("refund_amount"),
                 F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned_qty"),
                 F.max("post_date").alias("last_refund_at")))


CHARGE_KEYS = {"shipping": "cost", "tax": "tax_amount", "fee": "_line_total", "coupon": "discount_amount"}


def order_charges(tables: ShopTables) -> DataFrame:
    """Per order: shipping, tax, fee and discount sums and the coupon codes used, from its items."""
    items = (tables.order_items.where(F.col("order_item_type").isin(*CHARGE_KEYS))
             .select("order_item_id", "order_id", "order_item_type", "order_item_name"))
    attrs = picked_attributes(tables.order_itemmeta, "order_item_id", sorted(set(CHARGE_KEYS.values())))
    joined = items.join(attrs, "order_item_id", "left")

    def charge(kind: str):
        return F.sum(F.when(F.col("order_item_type") == F.lit(kind), to_amount(CHARGE_KEYS[kind])))

    code = F.when(F.col("order_item_type") == F.lit("coupon"), normalized_text("order_item_name"))
    return (joined.groupBy("order_id")
            .agg(charge("shipping").alias("shipping_cost"), charge("tax").alias("tax"), charge("fee").alias("fees"),
                 charge("coupon").alias("discount"), F.array_sort(F.collect_set(code)).alias("coupons")))


def coupon_usage(tables: ShopTables) -> DataFrame:
    """Per normalized coupon code: orders, uses, total discount, first and last use."""
    orders = tables.posts.where(F.col("post_type") == F.lit(ORDER_POST_TYPE)).select(
        F.col("ID").alias("order_id"), "post_date")
    coupons = (tables.order_items.where(F.col("order_item_type") == F.lit("coupon"))
               .select("order_item_id", "order_id", normalized_text("order_item_name").alias("code"))
               .join(orders, "order_id"))
    discount = picked_attributes(tables.order_itemmeta, "order_item_id", ["discount_amount"])
    return (coupons.join(discount, "order_item_id", "left").groupBy("code")
            .agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("uses"),
                 F.sum(to_amount("discount_amount")).alias("discount"),
                 F.min("post_date").alias("first_used_at"), F.max("post_date").alias("last_used_at")))


# Reference SQL (DuckDB) of the reports above, over tables registered under their names.
def _greatest(table: str, entity: str, keys: list[str]) -> str:
    cols = ", ".join(f"max(meta_value) FILTER (WHERE meta_key = '{k}') AS {k}" for k in keys)
    return f"SELECT {entity}, {cols} FROM {table} GROUP BY {entity}"


def _num(col: str) -> str:
    return f"CAST(NULLIF(trim({col}, ' '), '') AS DECIMAL(38,9))"


REFUNDS_BY_ORDER_SQL = f"""
WITH refunds AS (SELECT ID AS refund_id, post_parent AS order_id, post_date FROM posts
                 WHERE post_type = 'shop_order_refund'),
amounts AS ({_greatest("postmeta", "post_id", ["_refund_amount"])}),
qty AS ({_greatest("order_itemmeta", "order_item_id", ["_qty"])}),
returned AS (
  SELECT i.order_id AS refund_id, -sum(CAST(NULLIF(trim(q._qty, ' '), '') AS BIGINT)) AS returned
  FROM order_items i LEFT JOIN qty q USING (order_item_id)
  WHERE i.order_item_type = 'line_item' GROUP BY i.order_id)
SELECT r.order_id, count(*) AS n_refunds, sum({_num("a._refund_amount")}) AS refund_amount,
  CAST(coalesce(sum(t.returned), 0) AS BIGINT) AS returned_qty, max(r.post_date) AS last_refund_at
FROM refunds r LEFT JOIN amounts a ON a.post_id = r.refund_id LEFT JOIN returned t USING (refund_id)
GROUP BY r.order_id
"""

ORDER_CHARGES_SQL = f"""
WITH a AS ({_greatest("order_itemmeta", "order_item_id", ["_line_total", "cost", "discount_amount", "tax_amount"])})
SELECT i.order_id,
  sum({_num("a.cost")}) FILTER (WHERE i.order_item_type = 'shipping') AS shipping_cost,
  sum({_num("a.tax_amount")}) FILTER (WHERE i.order_item_type = 'tax') AS tax,
  sum({_num("a._line_total")}) FILTER (WHERE i.order_item_type = 'fee') AS fees,
  sum({_num("a.discount_amount")}) FILTER (WHERE i.order_item_type = 'coupon') AS discount,
  coalesce(list_sort(list(DISTINCT lower(trim(i.order_item_name, ' ')))
    FILTER (WHERE i.order_item_type = 'coupon')), []) AS coupons
FROM order_items i LEFT JOIN a USING (order_item_id)
WHERE i.order_item_type IN ('shipping', 'tax', 'fee', 'coupon')
GROUP BY i.order_id
"""

COUPON_USAGE_SQL = f"""
WITH d AS ({_greatest("order_itemmeta", "order_item_id", ["discount_amount"])})
SELECT lower(trim(i.order_item_name, ' ')) AS code, count(DISTINCT i.order_id) AS orders, count(*) AS uses,
  sum({_num("d.discount_amount")}) AS discount, min(p.post_date) AS first_used_at, max(p.post_date) AS last_used_at
FROM order_items i JOIN posts p ON p.ID = i.order_id AND p.post_type = 'shop_order'
LEFT JOIN d USING (order_item_id)
WHERE i.order_item_type = 'coupon'
GROUP BY ALL
"""

PRODUCT_DIMENSION_SQL = f"""
WITH a AS ({_greatest("postmeta", "post_id", ["_sku", "_price", "_stock_status"])}),
links AS (
  SELECT r.object_id, x.taxonomy, t.name FROM term_relationships r
  JOIN term_taxonomy x USING (term_taxonomy_id) JOIN terms t ON t.term_id = x.term_id),
agg AS (
  SELECT object_id,
    list_sort(list(DISTINCT name) FILTER (WHERE taxonomy = 'product_cat')) AS categories,
    list_sort(list(DISTINCT name) FILTER (WHERE taxonomy = 'product_tag')) AS tags,
    max(name) FILTER (WHERE taxonomy = 'product_type') AS product_type
  FROM links GROUP BY object_id)
SELECT p.ID AS product_id, p.post_title AS title, p.post_status AS status, a._sku AS sku,
  {_num("a._price")} AS price, a._stock_status AS stock_status, g.product_type,
  coalesce(g.categories, []) AS categories, coalesce(g.tags, []) AS tags
FROM posts p LEFT JOIN a ON a.post_id = p.ID LEFT JOIN agg g ON g.object_id = p.ID
WHERE p.post_type = 'product'
"""

CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE cats AS (SELECT DISTINCT term_id, parent FROM term_taxonomy WHERE taxonomy = 'product_cat'),
walk(term_id, ancestor, depth, path) AS (
  SELECT DISTINCT term_id, term_id, 0, [term_id] FROM cats
  UNION ALL
  SELECT w.term_id, c.parent, w.depth + 1, list_append(w.path, c.parent)
  FROM walk w JOIN cats c ON c.term_id = w.ancestor
  WHERE c.parent IN (SELECT term_id FROM cats) AND NOT list_contains(w.path, c.parent))
SELECT w.term_id, t.name, w.ancestor AS ancestor_term_id, a.name AS ancestor_name, CAST(min(w.depth) AS INTEGER) AS depth
FROM walk w JOIN terms t ON t.term_id = w.term_id JOIN terms a ON a.term_id = w.ancestor
GROUP BY w.term_id, t.name, w.ancestor, a.name
"""

CATEGORY_ROLLUP_SQL = f"""
WITH anc AS ({CATEGORY_ANCESTORS_SQL}),
roots AS (
  SELECT a.term_id, a.ancestor_term_id AS root_term_id, a.ancestor_name AS root_name FROM anc a
  WHERE a.depth = (SELECT max(depth) FROM anc b WHERE b.term_id = a.term_id)),
product_roots AS (
  SELECT DISTINCT r.object_id AS product_id, o.root_term_id, o.root_name
  FROM term_relationships r JOIN term_taxonomy x USING (term_taxonomy_id) JOIN roots o ON o.term_id = x.term_id
  WHERE x.taxonomy = 'product_cat'),
a AS ({_greatest("order_itemmeta", "order_item_id", ["_product_id", "_qty", "_line_total"])}),
lines AS (
  SELECT i.order_item_id, year(p.post_date) AS year, TRY_CAST(a._product_id AS BIGINT) AS product_id,
    CAST(NULLIF(trim(a._qty, ' '), '') AS BIGINT) AS qty, {_num("a._line_total")} AS revenue
  FROM order_items i JOIN posts p ON p.ID = i.order_id AND p.post_type = 'shop_order'
  LEFT JOIN a USING (order_item_id)
  WHERE i.order_item_type = 'line_item')
SELECT r.root_term_id, r.root_name, CAST(l.year AS INTEGER) AS year, count(*) AS lines, sum(l.revenue) AS revenue,
  sum(l.qty) AS qty
FROM lines l JOIN product_roots r USING (product_id) GROUP BY ALL
"""
