"""Reporting jobs: sales, customers, products, baskets and data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import analytics, baskets, catalog, customers, models, quality, recommend, tax
from ledgerline.plans import defaults as D
from ledgerline.plans.orders import loaded_items, loaded_lines, loaded_orders
from ledgerline.sources.tables import read_loaded_lines, read_shop_tables


def _orders(spark, source_dir, start, end):
    return loaded_orders(read_shop_tables(spark, source_dir), start, end)


def order_facts(spark: SparkSession, source_dir: str, start=D.HISTORY_START, end=D.HISTORY_END) -> DataFrame:
    """One row per loaded order with its stated total and totals recomputed from its items."""
    return analytics.order_facts(read_shop_tables(spark, source_dir), start, end)


def daily_revenue_by_category(spark: SparkSession, source_dir: str, start=D.HISTORY_START,
                              end=D.HISTORY_END) -> DataFrame:
    """Daily line revenue, quantity, orders and items per category name."""
    lines = loaded_lines(read_shop_tables(spark, source_dir), start, end, D.DEFAULT_ENV, D.DEFAULT_BATCH_TIME)
    return analytics.daily_revenue_by_category(lines)


def campaign_attribution(spark: SparkSession, source_dir: str, start=D.HISTORY_START, end=D.HISTORY_END) -> DataFrame:
    """Orders and order value per marketing campaign (normalized utm values) and currency."""
    return analytics.campaign_attribution(_orders(spark, source_dir, start, end))


def payment_method_mix(spark: SparkSession, source_dir: str, start=D.HISTORY_START, end=D.HISTORY_END) -> DataFrame:
    """Monthly orders and value per payment method and currency."""
    return analytics.payment_method_mix(_orders(spark, source_dir, start, end))


def customer_order_summary(spark: SparkSession, source_dir: str, start=D.HISTORY_START,
                           end=D.HISTORY_END) -> DataFrame:
    """Per customer email and currency: orders, first and last order time, value."""
    return analytics.customer_order_summary(_orders(spark, source_dir, start, end))


def monthly_cohort_retention(spark: SparkSession, source_dir: str, start=D.HISTORY_START,
                             end=D.HISTORY_END) -> DataFrame:
    """Customers of each first-order-month cohort still ordering k months later."""
    return analytics.monthly_cohort_retention(_orders(spark, source_dir, start, end))


def top_products_per_month(spark: SparkSession, source_dir: str, start=D.HISTORY_START,
                           end=D.HISTORY_END) -> DataFrame:
    """Each month's five best-selling products by quantity."""
    tables = read_shop_tables(spark, source_dir)
    orders = loaded_orders(tables, start, end).select("order_id", "post_date")
    return analytics.top_products_per_month(loaded_items(tables, orders))


def orders_by_country(spark: SparkSession, source_dir: str, start=D.HISTORY_START, end=D.HISTORY_END) -> DataFrame:
    """Orders and value per billing country, shipping country and currency."""
    return analytics.orders_by_country(_orders(spark, source_dir, start, end))


def refunds_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund count, amount, returned quantity and last refund time per refunded order."""
    return catalog.refunds_by_order(read_shop_tables(spark, source_dir))


def order_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping, tax, fees, discounts and coupon codes per order, from its non-product items."""
    return catalog.order_charges(read_shop_tables(spark, source_dir))


def coupon_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uses, orders, discount and first/last use per normalized coupon code."""
    return catalog.coupon_usage(read_shop_tables(spark, source_dir))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product with SKU, price, stock status, type, categories and tags."""
    return catalog.product_dimension(read_shop_tables(spark, source_dir))


def category_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product category with all its ancestors and their distance."""
    return catalog.category_ancestors(read_shop_tables(spark, source_dir))


def category_rollup_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly line revenue and quantity per top-level category."""
    return catalog.category_rollup_revenue(read_shop_tables(spark, source_dir))


def product_co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought together in at least two orders."""
    return baskets.product_co_purchase_pairs(read_shop_tables(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets contained in at least 1% of order baskets."""
    return baskets.frequent_product_sets(read_shop_tables(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products on the most order lines."""
    return baskets.approx_top_products(read_shop_tables(spark, source_dir))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders grouped into customers by shared email or postal address, transitively."""
    return customers.customer_identity_clusters(read_shop_tables(spark, source_dir))


def approx_distinct_customers_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct customers ordering each day."""
    return customers.approx_distinct_customers_per_day(read_shop_tables(spark, source_dir))


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per currency."""
    return customers.approx_order_total_quantiles(read_shop_tables(spark, source_dir))


def conflicting_attribute_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes stored more than once with different values, and the value kept."""
    return quality.conflicting_attribute_values(read_shop_tables(spark, source_dir))


def attribute_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrence, entity, NULL, empty and repeat counts per attribute key."""
    return quality.attribute_key_profile(read_shop_tables(spark, source_dir))


def extract_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and items without any attribute row, which the extract drops."""
    return quality.extract_dropouts(read_shop_tables(spark, source_dir))


def duplicate_loaded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rows that occur more than once as exact copies."""
    return quality.duplicate_loaded_rows(read_loaded_lines(spark, source_dir))


def cross_store_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line keys used by more than one store in the shared loaded table."""
    return quality.cross_store_key_collisions(read_loaded_lines(spark, source_dir))


def load_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, lines, new and reloaded lines, orders and date range per load batch."""
    return quality.load_batch_summary(read_loaded_lines(spark, source_dir))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loaded order's status runs with their validity intervals."""
    return quality.order_status_history(read_loaded_lines(spark, source_dir))


def reconcile_source_and_loaded(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END,
                                env: str = D.DEFAULT_ENV) -> DataFrame:
    """Lines missing on either side, or changed, between the source and the newest loaded versions."""
    tables = read_shop_tables(spark, source_dir)
    source = quality.one_row_per_line(loaded_lines(tables, start, end, env, D.DEFAULT_BATCH_TIME))
    loaded = quality.compact_lines(read_loaded_lines(spark, source_dir)).where(F.col("_env") == F.lit(env))
    return quality.reconcile(source, loaded)


def orders_needing_backfill(spark: SparkSession, source_dir: str, env: str = D.DEFAULT_ENV) -> DataFrame:
    """Orders an incremental sync cannot pick up: dated before its cursor and never loaded or edited since."""
    store = read_loaded_lines(spark, source_dir).where(F.col("_env") == F.lit(env))
    cursor = quality.cursor_day(store)
    if cursor is None:
        raise ValueError(f"store {env} has no loaded lines, so there is no cursor")
    return quality.orders_needing_backfill(read_shop_tables(spark, source_dir), store, cursor)


def repeat_purchase_propensity(spark: SparkSession, source_dir: str,
                               cutoff: dt.datetime = dt.datetime(2021, 10, 1)) -> DataFrame:
    """Each customer's modelled chance of ordering again within 90 days after ``cutoff``."""
    return models.repeat_purchase_propensity(read_shop_tables(spark, source_dir), cutoff)


def weekly_demand_forecast(spark: SparkSession, source_dir: str, horizon: int = 8) -> DataFrame:
    """Each product's forecast weekly ordered quantity for the next ``horizon`` weeks."""
    return models.weekly_demand_forecast(models.weekly_quantities(read_shop_tables(spark, source_dir)), horizon)


def sales_tax_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales tax per tax code and currency, net of refunds."""
    return tax.sales_tax_report(read_shop_tables(spark, source_dir))


def acquisition_channel_value(spark: SparkSession, source_dir: str, before: str = "2021-01-01") -> DataFrame:
    """First-year orders and value of the customers that each marketing channel won."""
    return analytics.acquisition_channel_value(_orders(spark, source_dir, D.HISTORY_START, D.HISTORY_END), before)


def recommend_products(spark: SparkSession, source_dir: str, cutoff: str = "2021-07-01") -> DataFrame:
    """Five products for each customer that they hadn't bought before ``cutoff``."""
    return recommend.recommendations_at(read_shop_tables(spark, source_dir), cutoff)
