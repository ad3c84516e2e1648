"""Data-quality checks over the source tables and the loaded order-line table.

All checks run over whole tables.  Existence checks are anti-joins; profiles
are two-level aggregates (per entity and key, then per key), so a hot entity
holding a large share of the rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.casts import AMOUNT_FORM, AMOUNT_TYPE, INTEGER_FORM, TIME_FORM, is_readable
from ledgerline.functions import format_day
from ledgerline.operators.versions import latest_per_key, latest_rows_sql, version_order_sql
from ledgerline.schema import (
    ITEM_ATTRIBUTES,
    LOAD_COLUMNS,
    ORDER_ATTRIBUTES,
    ORDER_POST_TYPE,
    REFUND_POST_TYPE,
    STORE_LINE_KEY,
)
from ledgerline.sources.tables import ShopTables

ORDER_KEYS = tuple(k for k, _ in ORDER_ATTRIBUTES)
ITEM_KEYS = tuple(k for k, _ in ITEM_ATTRIBUTES)


def orphan_attribute_rows(tables: ShopTables) -> DataFrame:
    """Attribute and item rows whose parent (post or item) does not exist."""
    posts = tables.posts.select(F.col("ID").alias("parent_id"))
    items = tables.order_items.select(F.col("order_item_id").alias("parent_id"))
    meta = (tables.postmeta.join(posts, tables.postmeta["post_id"] == posts["parent_id"], "left_anti")
            .select(F.lit("postmeta").alias("source_table"), F.col("meta_id").alias("row_id"),
                    F.col("post_id").alias("parent_id"), "meta_key", "meta_value"))
    item_meta = (tables.order_itemmeta.join(items, tables.order_itemmeta["order_item_id"] == items["parent_id"],
                                            "left_anti")
                 .select(F.lit("order_itemmeta").alias("source_table"), F.col("meta_id").alias("row_id"),
                         F.col("order_item_id").alias("parent_id"), "meta_key", "meta_value"))
    lone_items = (tables.order_items.join(posts, tables.order_items["order_id"] == posts["parent_id"], "left_anti")
                  .select(F.lit("order_items").alias("source_table"), F.col("order_item_id").alias("row_id"),
                          F.col("order_id").alias("parent_id"), F.lit(None).cast("string").alias("meta_key"),
                          F.col("order_item_name").alias("meta_value")))
    return meta.unionByName(item_meta).unionByName(lone_items)


def _meta_rows(tables: ShopTables) -> DataFrame:
    """Both attribute tables as (source_table, meta_id, entity_id, meta_key, meta_value)."""
    posts = tables.postmeta.select(F.lit("postmeta").alias("source_table"), "meta_id",
                                   F.col("post_id").alias("entity_id"), "meta_key", "meta_value")
    items = tables.order_itemmeta.select(F.lit("order_itemmeta").alias("source_table"), "meta_id",
                                         F.col("order_item_id").alias("entity_id"), "meta_key", "meta_value")
    return posts.unionByName(items)


def conflicting_attribute_values(tables: ShopTables) -> DataFrame:
    """Listed attributes stored more than once with different values, and the value the pivot keeps."""
    listed = ((F.col("source_table") == "postmeta") & F.col("meta_key").isin(*ORDER_KEYS)) | (
        (F.col("source_table") == "order_itemmeta") & F.col("meta_key").isin(*ITEM_KEYS))
    rows = _meta_rows(tables).where(listed)
    per_value = (rows.groupBy("source_table", "entity_id", "meta_key", "meta_value")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("source_table", "entity_id", "meta_key")
            .agg(F.sum("n").alias("n_rows"), F.count("meta_value").alias("n_values"),
                 F.max("meta_value").alias("kept_value"))
            .where(F.col("n_values") >= 2))


AMOUNT_KEYS = {"postmeta": ("_order_shipping", "_order_total", "_order_tax"), "order_itemmeta": ("_line_total",)}
INTEGER_KEYS = {"order_itemmeta": ("_product_id", "_variation_id", "_qty")}
TIME_KEYS = {"postmeta": ("_paid_date",)}


def _keys_of(groups: dict[str, tuple[str, ...]]) -> Column:
    cond = F.lit(False)
    for table, keys in groups.items():
        cond = cond | ((F.col("source_table") == table) & F.col("meta_key").isin(*keys))
    return cond


def uncastable_attribute_values(tables: ShopTables) -> DataFrame:
    """Attribute rows whose value the load's strict casts would reject (NULL and '' pass)."""
    ok = (F.when(_keys_of(AMOUNT_KEYS), is_readable("meta_value", AMOUNT_TYPE, AMOUNT_FORM))
          .when(_keys_of(INTEGER_KEYS), is_readable("meta_value", "bigint", INTEGER_FORM))
          .when(_keys_of(TIME_KEYS), is_readable("meta_value", "timestamp_ntz", TIME_FORM)))
    checked = _keys_of(AMOUNT_KEYS) | _keys_of(INTEGER_KEYS) | _keys_of(TIME_KEYS)
    return (_meta_rows(tables).where(checked & ~ok)
            .select("source_table", "meta_id", "entity_id", "meta_key", "meta_value"))


def attribute_key_profile(tables: ShopTables) -> DataFrame:
    """Per table and key: rows, entities, NULL and empty values, most rows of one entity."""
    per_entity = (_meta_rows(tables).groupBy("source_table", "meta_key", "entity_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("meta_value").isNull(), 1)).alias("nulls"),
                       F.count(F.when(F.col("meta_value") == F.lit(""), 1)).alias("empties")))
    return (per_entity.groupBy("source_table", "meta_key")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_entities"),
                 F.sum("nulls").alias("n_null"), F.sum("empties").alias("n_empty"),
                 F.max("n").alias("max_per_entity")))


def _ids_in(rows: DataFrame, id_column: str) -> DataFrame:
    """Each id of ``rows`` once, to test whether an entity has rows.

    One post can hold a tenth of all attribute rows; they become one row in the tasks that read them.
    """
    return rows.select(id_column).distinct().hint("merge")


def extract_dropouts(tables: ShopTables) -> DataFrame:
    """Orders and items the extract drops because they have no attribute row at all."""
    orders = tables.posts.where(F.col("post_type").isin(ORDER_POST_TYPE, REFUND_POST_TYPE)).select("ID")
    meta = _ids_in(tables.postmeta, "post_id")
    lone_orders = (orders.join(meta, orders["ID"] == meta["post_id"], "left_anti")
                   .select(F.lit("order").alias("kind"), F.col("ID").alias("entity_id"), F.col("ID").alias("order_id")))
    items = tables.order_items.select("order_item_id", "order_id")
    lone_items = (items.join(_ids_in(tables.order_itemmeta, "order_item_id"), "order_item_id", "left_anti")
                  .select(F.lit("item").alias("kind"), F.col("order_item_id").alias("entity_id"), "order_id"))
    return lone_orders.unionByName(lone_items)


def duplicate_loaded_rows(lines: DataFrame) -> DataFrame:
    """Rows loaded more than once as exact copies (all 39 columns equal, NULLs equal)."""
    return (lines.groupBy(*LOAD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("_env", "order_id", "order_item_id", "_batched_at", "product_categories", "copies"))


def cross_store_key_collisions(lines: DataFrame) -> DataFrame:
    """Line keys used by more than one store in a shared table."""
    per_env = lines.groupBy("order_id", "order_item_id", "_env").agg(F.count(F.lit(1)).alias("n"))
    return (per_env.groupBy("order_id", "order_item_id")
            .agg(F.count("_env").alias("n_envs"), F.array_sort(F.collect_list("_env")).alias("envs"),
                 F.sum("n").alias("n_rows"))
            .where(F.col("n_envs") >= 2))


COMPARED_COLUMNS = ("post_date", "purchase_status", "order_total", "order_shipping", "order_tax", "paid_date",
                    "payment_method", "_product_id", "_variation_id", "_qty", "_line_total")


def reconcile(source: DataFrame, loaded: DataFrame, keys=("order_id", "order_item_id"),
              compared=COMPARED_COLUMNS) -> DataFrame:
    """Keys missing on either side, or whose compared columns differ (NULLs equal NULLs)."""
    s = source.select(*keys, *(F.col(c).alias(f"s_{c}") for c in compared), F.lit(True).alias("s_present"))
    t = loaded.select(*keys, *(F.col(c).alias(f"t_{c}") for c in compared), F.lit(True).alias("t_present"))
    joined = s.join(t, list(keys), "full_outer")
    differs = [F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in sorted(compared)]
    diff = (F.when(F.col("t_present").isNull(), F.lit("missing_in_loaded"))
            .when(F.col("s_present").isNull(), F.lit("missing_in_source"))
            .otherwise(F.lit("changed")))
    changed = F.concat_ws(",", *differs)
    out = joined.select(*keys, diff.alias("diff"), changed.alias("changed_columns"))
    out = out.withColumn("changed_columns",
                         F.when(F.col("diff") == F.lit("changed"), F.col("changed_columns")))
    return out.where((F.col("diff") != F.lit("changed")) | (F.col("changed_columns") != F.lit("")))


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id): the smallest category name, NULLs last."""
    return latest_per_key(lines, ["order_id", "order_item_id"])


def cursor_day(lines: DataFrame) -> str | None:
    """Day ('yyyy-MM-dd') of the newest ``post_date`` among ``lines``."""
    return lines.agg(format_day(F.max("post_date")).alias("d")).first()["d"]


def orders_needing_backfill(tables: ShopTables, store_lines: DataFrame, cursor: str) -> DataFrame:
    """Orders dated before ``cursor`` that an incremental sync would miss: never loaded, or edited since."""
    before = F.col("post_date") < F.lit(cursor).cast("timestamp_ntz")
    orders = (tables.posts.where((F.col("post_type") == F.lit(ORDER_POST_TYPE)) & before)
              .select(F.col("ID").alias("order_id"), "post_date", "post_modified"))
    with_meta = orders.join(_ids_in(tables.postmeta.withColumnRenamed("post_id", "order_id"), "order_id"), "order_id", "left_semi")
    items = tables.order_items.select("order_item_id", "order_id").join(
        _ids_in(tables.order_itemmeta, "order_item_id"), "order_item_id", "left_semi")
    candidates = with_meta.join(_ids_in(items, "order_id"), "order_id", "left_semi")
    last = store_lines.groupBy("order_id").agg(F.max("_batched_at").alias("last_batched_at"))
    joined = candidates.join(last, "order_id", "left")
    reason = (F.when(F.col("last_batched_at").isNull(), F.lit("never_loaded"))
              .when(F.col("post_modified") > F.col("last_batched_at"), F.lit("edited_after_load")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "reason", "post_date", "post_modified", "last_batched_at"))


def load_batch_summary(lines: DataFrame) -> DataFrame:
    """Per (store, batch): rows, distinct lines and orders, new vs reloaded lines, date range."""
    per_line = (lines.groupBy("_env", "_batched_at", "order_id", "order_item_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("post_date").alias("lo"), F.max("post_date").alias("hi")))
    first = (per_line.groupBy("_env", "order_id", "order_item_id").agg(F.min("_batched_at").alias("first_batch")))
    new = (first.groupBy("_env", F.col("first_batch").alias("_batched_at"))
           .agg(F.count(F.lit(1)).alias("new_lines")))
    batches = (per_line.groupBy("_env", "_batched_at")
               .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lines"),
                    F.countDistinct("order_id").alias("orders"),
                    F.min("lo").alias("min_post_date"), F.max("hi").alias("max_post_date")))
    joined = batches.join(new, ["_env", "_batched_at"], "left")
    new_lines = F.coalesce(F.col("new_lines"), F.lit(0))
    return joined.select("_env", "_batched_at", "rows", "lines", new_lines.alias("new_lines"),
                         (F.col("lines") - new_lines).alias("reloaded_lines"), "orders",
                         "min_post_date", "max_post_date")


def order_status_history(lines: DataFrame) -> DataFrame:
    """Per order: one row per run of unchanged status across its load batches, with validity interval."""
    per_batch = (lines.groupBy("_env", "order_id", "_batched_at")
                 .agg(F.max("purchase_status").alias("status")))
    order = Window.partitionBy("_env", "order_id").orderBy("_batched_at")
    starts = (per_batch.withColumn("prev", F.lag("status").over(order))
              .where(F.col("prev").isNull() | (F.col("prev") != F.col("status"))))
    return starts.select("_env", "order_id", "status", F.col("_batched_at").alias("valid_from"),
                         F.lead("_batched_at").over(order).alias("valid_to"))


def compact_lines(lines: DataFrame, keys=STORE_LINE_KEY) -> DataFrame:
    """The newest version of each line (see ``latest_per_key``)."""
    return latest_per_key(lines, list(keys))


# Reference SQL (DuckDB) of the checks above, over tables registered under their names.
_LOAD = ", ".join(LOAD_COLUMNS)
_ORDER_KEYS_SQL = ", ".join(f"'{k}'" for k in ORDER_KEYS)
_ITEM_KEYS_SQL = ", ".join(f"'{k}'" for k in ITEM_KEYS)

LOADED_LINE_VERSIONS_SQL = f"""
SELECT {_LOAD}, CAST(row_number() OVER (PARTITION BY _env, order_id, order_item_id
  ORDER BY {version_order_sql(LOAD_COLUMNS, STORE_LINE_KEY)}) AS INTEGER) AS row_num
FROM loaded_lines
"""

COMPACTED_LOADED_LINES_SQL = latest_rows_sql("SELECT * FROM loaded_lines", LOAD_COLUMNS, STORE_LINE_KEY)

ORPHAN_ROWS_SQL = """
SELECT 'postmeta' AS source_table, meta_id AS row_id, post_id AS parent_id, meta_key, meta_value
FROM postmeta WHERE post_id NOT IN (SELECT ID FROM posts)
UNION ALL
SELECT 'order_itemmeta', meta_id, order_item_id, meta_key, meta_value
FROM order_itemmeta WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items)
UNION ALL
SELECT 'order_items', order_item_id, order_id, NULL, order_item_name
FROM order_items WHERE order_id NOT IN (SELECT ID FROM posts)
"""

CONFLICTING_VALUES_SQL = f"""
WITH rows AS (
  SELECT 'postmeta' AS source_table, post_id AS entity_id, meta_key, meta_value FROM postmeta
  WHERE meta_key IN ({_ORDER_KEYS_SQL})
  UNION ALL
  SELECT 'order_itemmeta', order_item_id, meta_key, meta_value FROM order_itemmeta
  WHERE meta_key IN ({_ITEM_KEYS_SQL}))
SELECT source_table, entity_id, meta_key, count(*) AS n_rows, count(DISTINCT meta_value) AS n_values,
  max(meta_value) AS kept_value
FROM rows GROUP BY source_table, entity_id, meta_key HAVING count(DISTINCT meta_value) >= 2
"""

KEY_PROFILE_SQL = """
WITH rows AS (
  SELECT 'postmeta' AS source_table, post_id AS entity_id, meta_key, meta_value FROM postmeta
  UNION ALL
  SELECT 'order_itemmeta', order_item_id, meta_key, meta_value FROM order_itemmeta),
per_entity AS (
  SELECT source_table, meta_key, entity_id, count(*) AS n FROM rows GROUP BY ALL)
SELECT r.source_table, r.meta_key, count(*) AS n_rows, count(DISTINCT r.entity_id) AS n_entities,
  count(*) FILTER (WHERE r.meta_value IS NULL) AS n_null, count(*) FILTER (WHERE r.meta_value = '') AS n_empty,
  (SELECT max(n) FROM per_entity p WHERE p.source_table = r.source_table
     AND p.meta_key IS NOT DISTINCT FROM r.meta_key) AS max_per_entity
FROM rows r GROUP BY r.source_table, r.meta_key
"""

DROPOUTS_SQL = """
SELECT 'order' AS kind, ID AS entity_id, ID AS order_id FROM posts
WHERE post_type IN ('shop_order', 'shop_order_refund') AND ID NOT IN (SELECT post_id FROM postmeta)
UNION ALL
SELECT 'item', order_item_id, order_id FROM order_items
WHERE order_item_id NOT IN (SELECT order_item_id FROM order_itemmeta)
"""

DUPLICATE_ROWS_SQL = f"""
SELECT _env, order_id, order_item_id, _batched_at, product_categories, count(*) AS copies
FROM loaded_lines GROUP BY {_LOAD} HAVING count(*) >= 2
"""

KEY_COLLISIONS_SQL = """
SELECT order_id, order_item_id, count(DISTINCT _env) AS n_envs, list_sort(list(DISTINCT _env)) AS envs,
  count(*) AS n_rows
FROM loaded_lines GROUP BY order_id, order_item_id HAVING count(DISTINCT _env) >= 2
"""

BATCH_SUMMARY_SQL = """
WITH firsts AS (
  SELECT _env, order_id, order_item_id, min(_batched_at) AS first_batch FROM loaded_lines GROUP BY ALL),
news AS (SELECT _env, first_batch AS _batched_at, count(*) AS new_lines FROM firsts GROUP BY ALL),
batches AS (
  SELECT _env, _batched_at, count(*) AS rows, count(DISTINCT (order_id, order_item_id)) AS lines,
    count(DISTINCT order_id) AS orders, min(post_date) AS min_post_date, max(post_date) AS max_post_date
  FROM loaded_lines GROUP BY ALL)
SELECT b._env, b._batched_at, b.rows, b.lines, coalesce(n.new_lines, 0) AS new_lines,
  b.lines - coalesce(n.new_lines, 0) AS reloaded_lines, b.orders, b.min_post_date, b.max_post_date
FROM batches b LEFT JOIN news n USING (_env, _batched_at)
"""

STATUS_HISTORY_SQL = """
WITH per_batch AS (
  SELECT _env, order_id, _batched_at, max(purchase_status) AS status FROM loaded_lines GROUP BY ALL),
marked AS (
  SELECT *, lag(status) OVER (PARTITION BY _env, order_id ORDER BY _batched_at) AS prev FROM per_batch),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> status)
SELECT _env, order_id, status, _batched_at AS valid_from,
  lead(_batched_at) OVER (PARTITION BY _env, order_id ORDER BY _batched_at) AS valid_to
FROM starts
"""

UNCASTABLE_VALUES_SQL = """
WITH rows AS (
  SELECT 'postmeta' AS source_table, meta_id, post_id AS entity_id, meta_key, meta_value FROM postmeta
  WHERE meta_key IN ('_order_shipping', '_order_total', '_order_tax', '_paid_date')
  UNION ALL
  SELECT 'order_itemmeta', meta_id, order_item_id, meta_key, meta_value FROM order_itemmeta
  WHERE meta_key IN ('_line_total', '_product_id', '_variation_id', '_qty')),
checked AS (
  SELECT *, trim(meta_value, ' ') AS t FROM rows WHERE meta_value IS NOT NULL AND trim(meta_value, ' ') <> '')
SELECT source_table, meta_id, entity_id, meta_key, meta_value FROM checked
WHERE NOT CASE
  WHEN meta_key IN ('_order_shipping', '_order_total', '_order_tax', '_line_total') THEN
    regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(TRY_CAST(t AS DOUBLE) AS DECIMAL(38,9)) IS NOT NULL
  WHEN meta_key IN ('_product_id', '_variation_id', '_qty') THEN
    regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
  ELSE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
    AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL
  END
"""


def _reconcile_sql() -> str:
    from ledgerline.plans.conform import ORDER_LINES_CONFORM_SQL
    source = latest_rows_sql(ORDER_LINES_CONFORM_SQL, LOAD_COLUMNS, ("order_id", "order_item_id"))
    loaded = f"SELECT * FROM ({COMPACTED_LOADED_LINES_SQL}) c WHERE _env = 'EN'"
    diffs = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in sorted(COMPARED_COLUMNS))
    return f"""
WITH s AS ({source}), t AS ({loaded}),
j AS (
  SELECT coalesce(s.order_id, t.order_id) AS order_id, coalesce(s.order_item_id, t.order_item_id) AS order_item_id,
    s.order_id IS NOT NULL AS in_source, t.order_id IS NOT NULL AS in_loaded,
    concat_ws(',', {diffs}) AS changed
  FROM s FULL OUTER JOIN t ON s.order_id = t.order_id AND s.order_item_id = t.order_item_id)
SELECT order_id, order_item_id,
  CASE WHEN NOT in_loaded THEN 'missing_in_loaded' WHEN NOT in_source THEN 'missing_in_source' ELSE 'changed' END AS diff,
  CASE WHEN in_loaded AND in_source THEN changed END AS changed_columns
FROM j WHERE NOT (in_loaded AND in_source) OR changed <> ''
"""


RECONCILE_SQL = _reconcile_sql()

BACKFILL_CANDIDATES_SQL = """
WITH store AS (SELECT * FROM loaded_lines WHERE _env = 'EN'),
cursor AS (SELECT date_trunc('day', max(post_date)) AS c FROM store),
last AS (SELECT order_id, max(_batched_at) AS last_batched_at FROM store GROUP BY order_id),
cands AS (
  SELECT p.ID AS order_id, p.post_date, p.post_modified FROM posts p
  WHERE p.post_type = 'shop_order' AND p.post_date < (SELECT c FROM cursor)
    AND EXISTS (SELECT 1 FROM postmeta m WHERE m.post_id = p.ID)
    AND EXISTS (SELECT 1 FROM order_items i JOIN order_itemmeta im USING (order_item_id) WHERE i.order_id = p.ID))
SELECT c.order_id,
  CASE WHEN l.last_batched_at IS NULL THEN 'never_loaded' ELSE 'edited_after_load' END AS reason,
  c.post_date, c.post_modified, l.last_batched_at
FROM cands c LEFT JOIN last l USING (order_id)
WHERE l.last_batched_at IS NULL OR c.post_modified > l.last_batched_at
"""

RESOLVED_WINDOW_SQL = """
SELECT strftime(max(post_date), '%Y-%m-%d') AS start, '2022-01-01' AS "end" FROM loaded_lines WHERE _env = 'EN'
"""

HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', post_date) AS window_start, count(*) AS orders FROM posts
WHERE post_type = 'shop_order' GROUP BY ALL
"""
