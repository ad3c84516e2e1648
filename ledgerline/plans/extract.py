"""Extract: raw order lines of one date window, uncast.

Three building blocks, each a lazy DataFrame:

* ``order_attributes`` -- one row per post with its 26 pivoted attributes and
  decoded status;
* ``item_attributes`` -- one row per order item with product, variation,
  quantity and line total as text;
* ``product_categories`` -- the category names of every product that some
  shop order ever contained.

``extract_order_lines`` joins them into one row per (order, item, category
name), or one row with a NULL category.  Order-level values repeat on every
line of the order.

Plan notes.  Both pivots aggregate first (partial aggregation map-side, so a
post with a hot retry loop of attribute rows shrinks before the shuffle) and
join their entity table afterwards on the entity id, which the aggregate has
already partitioned.  The date window is a typed predicate on ``posts`` that
Parquet and JDBC scans receive as a pushed filter.  The category map is
reduced to distinct product-id texts before the taxonomy joins, and the
taxonomy link list is made distinct first so the final result needs no
further de-duplication.  Before the pivots, attribute rows are limited to the
classes of ids that the window's posts and items fall in, so a daily run
doesn't pivot the whole history.  There are a fixed number of classes, so this
list stays small however long the window is.  Lists of ids that grow with the
history are merged, not broadcast: the planner's size estimate comes from
compressed files, which hold ids in far fewer bytes than memory does.  Other
joins are left to the planner.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import decode_status, read_integer
from ledgerline.operators.eav import pivot_attributes
from ledgerline.operators.lines import in_window
from ledgerline.schema import (
    CATEGORY_TAXONOMY,
    EXTRACT_COLUMNS,
    ITEM_ATTRIBUTES,
    ITEM_COLUMNS,
    ORDER_ATTRIBUTES,
    ORDER_COLUMNS,
    ORDER_POST_TYPE,
)
from ledgerline.sources.tables import ShopTables


# Ids are dealt into this many classes to pick a window's rows.  A day's orders fall in few of them.
ID_CLASSES = 2 ** 17


def _class_of(id_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(ID_CLASSES))


def _rows_near(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id shares its class with one of ``ids`` (a single column).

    These are all rows of ``ids`` and few others, which a later join on the id itself must drop.
    """
    classes = ids.select(_class_of(ids.columns[0]).alias("id_class")).distinct()
    return rows.withColumn("id_class", _class_of(id_column)).join(F.broadcast(classes), "id_class", "left_semi").drop("id_class")


def order_attributes(tables: ShopTables, start=None, end=None) -> DataFrame:
    """One row per post with at least one attribute row, optionally only posts dated in [start, end]."""
    posts = tables.posts.select("ID", "post_date", "post_status")
    meta = tables.postmeta.select("post_id", "meta_key", "meta_value")
    if start is not None and end is not None:
        posts = in_window(posts, "post_date", start, end)
        meta = _rows_near(meta, "post_id", posts.select("ID"))
    wide = pivot_attributes(meta, "post_id", ORDER_ATTRIBUTES)
    joined = posts.hint("merge").join(wide, posts["ID"] == wide["post_id"], "inner")
    columns = {c: F.col(c) for _, c in ORDER_ATTRIBUTES}
    columns["id"] = F.col("ID")
    columns["post_date"] = F.col("post_date")
    columns["purchase_status"] = decode_status("post_status")
    return joined.select(*(columns[c].alias(c) for c in ORDER_COLUMNS))


def item_attributes(tables: ShopTables, posts: DataFrame | None = None) -> DataFrame:
    """One row per order item with at least one attribute row; values stay text.

    With ``posts``, most items of other posts are left out; a join with the orders drops the rest.
    """
    items = tables.order_items.select("order_id", "order_item_id", "order_item_name", "order_item_type")
    meta = tables.order_itemmeta.select("order_item_id", "meta_key", "meta_value")
    if posts is not None:
        items = _rows_near(items, "order_id", posts.select("ID"))
        meta = _rows_near(meta, "order_item_id", items.select("order_item_id"))
    wide = pivot_attributes(meta, "order_item_id", ITEM_ATTRIBUTES)
    return items.hint("merge").join(wide, "order_item_id", "inner").select("order_id", *ITEM_COLUMNS)


def ordered_product_ids(tables: ShopTables) -> DataFrame:
    """Distinct ``_product_id`` texts of items that belong to a shop order of any date."""
    orders = tables.posts.where(F.col("post_type") == F.lit(ORDER_POST_TYPE)).select("ID").hint("merge")
    items = tables.order_items.select("order_item_id", "order_id")
    order_items = items.join(orders, items["order_id"] == orders["ID"], "left_semi").select("order_item_id").hint("merge")
    product_rows = (tables.order_itemmeta
                    .where((F.col("meta_key") == F.lit("_product_id")) & F.col("meta_value").isNotNull())
                    .select("order_item_id", "meta_value"))
    return product_rows.join(order_items, "order_item_id", "left_semi").select("meta_value").distinct()


def category_links(tables: ShopTables, taxonomy: str = CATEGORY_TAXONOMY) -> DataFrame:
    """Distinct (object_id, name) pairs linking objects to terms of one taxonomy."""
    tax = tables.term_taxonomy.where(F.col("taxonomy") == F.lit(taxonomy)).select("term_taxonomy_id", "term_id")
    return (tables.term_relationships.select("object_id", "term_taxonomy_id")
            .join(tax, "term_taxonomy_id")
            .join(tables.terms.select("term_id", "name"), "term_id")
            .select("object_id", "name")
            .distinct())


def product_categories(tables: ShopTables, products: DataFrame | None = None) -> DataFrame:
    """Category names of every ordered product: one row per distinct (name, product-id text).

    ``products`` gives the ordered products' ids (``meta_value``) where ``tables`` hold only some orders.
    """
    products = ordered_product_ids(tables) if products is None else products
    links = category_links(tables)
    return (products.join(links, read_integer(products["meta_value"]) == links["object_id"], "inner")
            .select("name", "meta_value"))


def tables_of_orders(tables: ShopTables, orders: DataFrame) -> ShopTables:
    """The source tables with only the posts and items of ``orders`` (order_id), to extract their lines.

    Attribute rows of most other orders are left out, and the extract drops the rest; the taxonomy stays whole.
    """
    items = tables.order_items.join(orders.hint("merge"), "order_id", "left_semi")
    return replace(
        tables, posts=tables.posts.join(orders.withColumnRenamed("order_id", "ID").hint("merge"), "ID", "left_semi"),
        postmeta=_rows_near(tables.postmeta, "post_id", orders),
        order_items=items, order_itemmeta=_rows_near(tables.order_itemmeta, "order_item_id", items.select("order_item_id")))


def extract_order_lines(tables: ShopTables, start, end, catalog: ShopTables | None = None,
                        products: DataFrame | None = None) -> DataFrame:
    """Raw order lines for orders dated in [start, end]: 37 text-valued columns.

    ``catalog`` supplies the tables the category map is built from when ``tables`` hold only some orders (the map
    needs every order ever placed); ``products`` supplies just the ordered products' ids.  A line without a product gets a join key of its own that matches nothing, so
    shipping, tax and coupon lines don't meet in one task.
    """
    orders = order_attributes(tables, start, end)
    items = item_attributes(tables, in_window(tables.posts, "post_date", start, end))
    lines = orders.join(items, orders["id"] == items["order_id"], "inner").drop(items["order_id"])
    categories = product_categories(catalog or tables, products)
    product = F.coalesce(lines["_product_id"], F.concat(F.lit("\0"), lines["order_item_id"].cast("string")))
    joined = lines.join(categories, product == categories["meta_value"], "left")
    return joined.select(*(F.col(c) for c in EXTRACT_COLUMNS[:-1]), F.col("name").alias("product_categories"))


# Reference SQL (DuckDB dialect) over tables registered under their names, used
# by the tests to check the DataFrame plans above in plain join-and-group form.
def _filtered_max(keys_and_columns) -> str:
    return ",\n    ".join(
        f"max(meta_value) FILTER (WHERE meta_key = '{k}') AS {c}" for k, c in keys_and_columns)


ORDER_ATTRIBUTES_SQL = f"""
SELECT p.ID AS id, p.post_date,
  {", ".join(f"w.{c}" for _, c in ORDER_ATTRIBUTES[:22])},
  CASE p.post_status WHEN 'wc-completed' THEN 'Completed' WHEN 'wc-cancelled' THEN 'Cancelled'
    WHEN 'wc-delivered' THEN 'Delivered' ELSE 'Unknown' END AS purchase_status,
  {", ".join(f"w.{c}" for _, c in ORDER_ATTRIBUTES[22:])}
FROM posts p
JOIN (SELECT post_id,
    {_filtered_max(ORDER_ATTRIBUTES)}
  FROM postmeta GROUP BY post_id) w ON w.post_id = p.ID
"""

ITEM_ATTRIBUTES_SQL = f"""
SELECT i.order_id, i.order_item_id, i.order_item_name, i.order_item_type,
  w._product_id, w._variation_id, w._qty, w._line_total
FROM order_items i
JOIN (SELECT order_item_id,
    {_filtered_max(ITEM_ATTRIBUTES)}
  FROM order_itemmeta GROUP BY order_item_id) w ON w.order_item_id = i.order_item_id
"""

PRODUCT_CATEGORIES_SQL = """
SELECT DISTINCT t.name, m.meta_value
FROM order_itemmeta m
JOIN order_items i ON i.order_item_id = m.order_item_id
JOIN posts p ON p.ID = i.order_id AND p.post_type = 'shop_order'
JOIN term_relationships r ON r.object_id = TRY_CAST(m.meta_value AS BIGINT)
JOIN term_taxonomy x ON x.term_taxonomy_id = r.term_taxonomy_id AND x.taxonomy = 'product_cat'
JOIN terms t ON t.term_id = x.term_id
WHERE m.meta_key = '_product_id'
"""


def extracted_lines_sql(start: str, end: str, bounds_are_sql: bool = False) -> str:
    """Reference SQL of the raw order lines of orders dated in [start, end] (midnight bounds).

    With ``bounds_are_sql`` the bounds are SQL expressions instead of date text.
    """
    if not bounds_are_sql:
        start, end = f"TIMESTAMP '{start}'", f"TIMESTAMP '{end}'"
    return f"""
SELECT o.*, i.order_item_id, i.order_item_name, i.order_item_type,
  i._product_id, i._variation_id, i._qty, i._line_total, c.name AS product_categories
FROM ({ORDER_ATTRIBUTES_SQL}) o
JOIN ({ITEM_ATTRIBUTES_SQL}) i ON i.order_id = o.id
LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON c.meta_value = i._product_id
WHERE o.post_date BETWEEN {start} AND {end}
"""


ORDER_LINES_EXTRACT_SQL = extracted_lines_sql("2018-01-01", "2021-12-01")
