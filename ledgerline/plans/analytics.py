"""Sales reports over the conformed load.

Each report starts from ``loaded_orders`` (one row per order) or
``loaded_items`` / ``loaded_lines`` and is a single grouped aggregate, so Spark
runs it as partial aggregation, one shuffle on the grouping key and a final
aggregate.  Customer identity is the billing email trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import format_month, normalized_text
from ledgerline.operators.lines import ntz_literal
from ledgerline.plans.conform import HISTORY_LINES_SQL, ORDER_LOAD_COLUMNS
from ledgerline.plans.orders import loaded_items, loaded_orders
from ledgerline.sources.tables import ShopTables


def order_facts(tables: ShopTables, start, end) -> DataFrame:
    """Per order: date, status, stated total, and line-item totals recomputed from its items."""
    orders = loaded_orders(tables, start, end).select(
        "order_id", "post_date", "purchase_status", "order_currency", "order_total")
    items = loaded_items(tables, orders.select("order_id"))
    is_line = F.col("order_item_type") == F.lit("line_item")
    per_order = items.groupBy("order_id").agg(
        F.count(F.when(is_line, F.col("order_item_id"))).alias("n_items"),
        F.sum(F.when(is_line, F.col("_qty"))).alias("qty"),
        F.sum(F.when(is_line, F.col("_line_total"))).alias("lines_total"),
        F.count(F.when(~is_line, F.col("order_item_id"))).alias("n_other_items"),
    )
    return orders.join(per_order, "order_id", "left").select(
        "order_id", "post_date", "purchase_status", "order_currency", "order_total",
        F.coalesce("n_items", F.lit(0)).alias("n_items"), "qty", "lines_total",
        F.coalesce("n_other_items", F.lit(0)).alias("n_other_items"))


def daily_revenue_by_category(lines: DataFrame) -> DataFrame:
    """Per day and category name: line revenue, quantity, orders and items (line items only).

    An item has at most one row per category name, so ``items`` is a plain
    count within a (day, category) group; only ``orders`` needs a distinct.
    """
    li = lines.where(F.col("order_item_type") == F.lit("line_item"))
    return (li.groupBy(F.to_date("post_date").alias("day"), "product_categories")
            .agg(F.sum("_line_total").alias("revenue"), F.sum("_qty").alias("qty"),
                 F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items")))


def campaign_attribution(orders: DataFrame) -> DataFrame:
    """Orders and order value per normalized (utm source, medium, campaign) and currency."""
    return (orders.groupBy(normalized_text("_afl_wc_utm_utm_source").alias("source"),
                           normalized_text("_afl_wc_utm_utm_medium").alias("medium"),
                           normalized_text("_afl_wc_utm_utm_campaign").alias("campaign"),
                           "order_currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value")))


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Monthly orders and value per payment method (as stored) and currency."""
    return (orders.groupBy(format_month("post_date").alias("month"), "payment_method", "order_currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value")))


def with_customer(orders: DataFrame) -> DataFrame:
    """Orders with ``email``: the normalized billing email; orders without one are left out."""
    email = normalized_text("_billing_email")
    return orders.withColumn("email", email).where(F.col("email").isNotNull() & (F.col("email") != F.lit("")))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer and currency: orders, first and last order time, order value."""
    return (with_customer(orders).groupBy("email", "order_currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("post_date").alias("first_order_at"),
                 F.max("post_date").alias("last_order_at"), F.sum("order_total").alias("value")))


def acquisition_channel_value(orders: DataFrame, before: str, days: int = 365) -> DataFrame:
    """Per marketing channel and currency: customers won, and their orders and order value in their first ``days`` days.

    A customer belongs to the source and medium of their first order.  Only those whose first order is dated before
    ``before`` count, so that all have had the full time.  ``customers`` covers the channel in all currencies.
    """
    orders = with_customer(orders).select(
        "email", "order_id", "post_date", "order_currency", "order_total",
        normalized_text("_afl_wc_utm_utm_source").alias("source"), normalized_text("_afl_wc_utm_utm_medium").alias("medium"))
    first = (orders.groupBy("email").agg(F.min(F.struct("post_date", "order_id", "source", "medium")).alias("first"))
             .where(F.col("first.post_date") < ntz_literal(before)))
    channels = first.groupBy(F.col("first.source").alias("s"), F.col("first.medium").alias("m")).agg(F.count(F.lit(1)).alias("customers"))
    year = F.col("post_date") < F.col("first.post_date") + F.make_dt_interval(F.lit(days))
    value = (orders.drop("source", "medium").join(first, "email").where(year)
             .groupBy("first.source", "first.medium", "order_currency")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value")))
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("medium").eqNullSafe(F.col("m"))
    return value.join(channels, same).select("source", "medium", "order_currency", "customers", "orders", "value")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort active k months later (k = 0 is the cohort size)."""
    month_index = F.year("post_date") * 12 + F.month("post_date") - 1
    active = with_customer(orders).select("email", month_index.alias("m")).distinct()
    cohort = active.groupBy("email").agg(F.min("m").alias("c"))
    joined = active.join(cohort, "email")
    label = F.format_string("%04d-%02d", F.floor(F.col("c") / 12), F.col("c") % 12 + 1)
    return (joined.groupBy(label.alias("cohort_month"), (F.col("m") - F.col("c")).cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


def top_products_per_month(items: DataFrame, top: int = 5) -> DataFrame:
    """Each month's ``top`` products by quantity (refunds subtract), ties by smaller product id."""
    li = items.where((F.col("order_item_type") == F.lit("line_item")) & F.col("_product_id").isNotNull())
    per_product = (li.groupBy(format_month("post_date").alias("month"), "_product_id")
                   .agg(F.sum("_qty").alias("qty")))
    order = Window.partitionBy("month").orderBy(F.col("qty").desc_nulls_last(), F.col("_product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "_product_id", "qty")


def orders_by_country(orders: DataFrame) -> DataFrame:
    """Orders and value per (billing country, shipping country, currency), as stored."""
    return (orders.groupBy("_billing_country", "_shipping_country", "order_currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value")))


# Reference SQL (DuckDB) of the reports over the whole order history, built on
# the reference SQL of the conformed lines.
_LINES = HISTORY_LINES_SQL
_ORDERS = f"""SELECT DISTINCT {", ".join(ORDER_LOAD_COLUMNS)} FROM ({_LINES}) l"""
_CUSTOMER_ORDERS = f"""SELECT *, lower(trim(_billing_email, ' ')) AS email FROM ({_ORDERS}) o
WHERE _billing_email IS NOT NULL AND lower(trim(_billing_email, ' ')) <> ''"""

ORDER_FACTS_SQL = f"""
WITH items AS (SELECT DISTINCT order_id, order_item_id, order_item_type, _qty, _line_total FROM ({_LINES}) l)
SELECT o.order_id, o.post_date, o.purchase_status, o.order_currency, o.order_total,
  count(*) FILTER (WHERE i.order_item_type = 'line_item') AS n_items,
  sum(i._qty) FILTER (WHERE i.order_item_type = 'line_item') AS qty,
  sum(i._line_total) FILTER (WHERE i.order_item_type = 'line_item') AS lines_total,
  count(*) FILTER (WHERE i.order_item_type <> 'line_item') AS n_other_items
FROM ({_ORDERS}) o JOIN items i USING (order_id)
GROUP BY o.order_id, o.post_date, o.purchase_status, o.order_currency, o.order_total
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(post_date AS DATE) AS day, product_categories, sum(_line_total) AS revenue, sum(_qty) AS qty,
  count(DISTINCT order_id) AS orders, count(DISTINCT order_item_id) AS items
FROM ({_LINES}) l WHERE order_item_type = 'line_item' GROUP BY ALL
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
SELECT lower(trim(_afl_wc_utm_utm_source, ' ')) AS source, lower(trim(_afl_wc_utm_utm_medium, ' ')) AS medium,
  lower(trim(_afl_wc_utm_utm_campaign, ' ')) AS campaign, order_currency, count(*) AS orders,
  sum(order_total) AS value
FROM ({_ORDERS}) o GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT strftime(post_date, '%Y-%m') AS month, payment_method, order_currency, count(*) AS orders,
  sum(order_total) AS value
FROM ({_ORDERS}) o GROUP BY ALL
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT email, order_currency, count(*) AS orders, min(post_date) AS first_order_at,
  max(post_date) AS last_order_at, sum(order_total) AS value
FROM ({_CUSTOMER_ORDERS}) c GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT email, year(post_date) * 12 + month(post_date) - 1 AS m FROM ({_CUSTOMER_ORDERS}) c),
cohorts AS (SELECT email, min(m) AS c FROM active GROUP BY email)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, CAST(m - c AS INTEGER) AS month_offset,
  count(*) AS customers
FROM active JOIN cohorts USING (email) GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
WITH per_product AS (
  SELECT strftime(post_date, '%Y-%m') AS month, _product_id, sum(_qty) AS qty
  FROM (SELECT DISTINCT order_item_id, post_date, _product_id, _qty FROM ({_LINES}) l
        WHERE order_item_type = 'line_item' AND _product_id IS NOT NULL) i
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY qty DESC NULLS LAST, _product_id) AS INTEGER) AS rank
  FROM per_product)
SELECT month, rank, _product_id, qty FROM ranked WHERE rank <= 5
"""

ORDERS_BY_COUNTRY_SQL = f"""
SELECT _billing_country, _shipping_country, order_currency, count(*) AS orders, sum(order_total) AS value
FROM ({_ORDERS}) o GROUP BY ALL
"""

CHANNEL_VALUE_SQL = f"""
WITH orders AS (SELECT DISTINCT order_id, post_date, order_currency, order_total, lower(trim(_billing_email, ' ')) AS email,
    lower(trim(_afl_wc_utm_utm_source, ' ')) AS source, lower(trim(_afl_wc_utm_utm_medium, ' ')) AS medium
  FROM ({HISTORY_LINES_SQL}) l WHERE lower(trim(_billing_email, ' ')) <> ''),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY post_date, order_id) AS n FROM orders) o
  WHERE n = 1 AND post_date < TIMESTAMP '2021-01-01')
SELECT f.source, f.medium, o.order_currency,
  (SELECT count(*) FROM first c WHERE c.source IS NOT DISTINCT FROM f.source AND c.medium IS NOT DISTINCT FROM f.medium) AS customers,
  count(*) AS orders, sum(o.order_total) AS value
FROM orders o JOIN first f ON f.email = o.email WHERE o.post_date < f.post_date + INTERVAL 365 DAY
GROUP BY f.source, f.medium, o.order_currency
"""
