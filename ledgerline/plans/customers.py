"""Customer-level views: identity clusters and approximate per-day / per-currency statistics.

Shop orders here are ``posts`` of type shop_order with only the attributes a
view needs pivoted (the key filter is pushed into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalized_text, try_amount
from ledgerline.operators.graph import connected_components
from ledgerline.plans.catalog import picked_attributes
from ledgerline.schema import ORDER_POST_TYPE
from ledgerline.sources.tables import ShopTables


def shop_orders_with(tables: ShopTables, keys: list[str]) -> DataFrame:
    """Shop orders (ID, post_date) with the greatest value of each listed attribute key."""
    orders = tables.posts.where(F.col("post_type") == F.lit(ORDER_POST_TYPE)).select("ID", "post_date")
    attrs = picked_attributes(tables.postmeta, "post_id", keys)
    return orders.join(attrs, orders["ID"] == attrs["post_id"], "left").drop("post_id")


def _filled(c):
    return c.isNotNull() & (c != F.lit(""))


def customer_identity_clusters(tables: ShopTables) -> DataFrame:
    """Orders grouped into customers: linked by equal email or equal postal address, transitively."""
    address_keys = ["_billing_address_1", "_billing_postcode", "_billing_country"]
    orders = shop_orders_with(tables, ["_billing_email", *address_keys])
    email = normalized_text("_billing_email")
    parts = [normalized_text(k) for k in address_keys]
    address_ok = _filled(parts[0]) & _filled(parts[1]) & _filled(parts[2])
    by_email = orders.where(_filled(email)).select(F.col("ID").alias("entity"),
                                                   F.concat(F.lit("e:"), email).alias("key"))
    by_address = orders.where(address_ok).select(
        F.col("ID").alias("entity"), F.concat(F.lit("a:"), F.to_json(F.array(*parts))).alias("key"))
    components = connected_components(orders.select(F.col("ID").alias("entity")),
                                      by_email.unionByName(by_address))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("entity").alias("order_id"), F.col("component").alias("cluster_id"), "cluster_size")


def approx_distinct_customers_per_day(tables: ShopTables, precision: int = 14) -> DataFrame:
    """Estimated distinct customer emails per order day (one HyperLogLog sketch of 2**precision cells per day)."""
    orders = shop_orders_with(tables, ["_billing_email"]).withColumn("email", normalized_text("_billing_email"))
    return (orders.where(_filled(F.col("email")))
            .groupBy(F.to_date("post_date").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("email", F.lit(precision))).cast("double").alias("customers")))


def approx_order_total_quantiles(tables: ShopTables, accuracy: int = 10000) -> DataFrame:
    """Per currency: exact order count and approximate median, 90th and 99th percentile of order totals.

    Totals that are not numbers leave their order out, like NULL and ''.
    """
    orders = shop_orders_with(tables, ["_order_total", "_order_currency"])
    amount = try_amount("_order_total").cast("double")
    typed = orders.select(F.col("_order_currency").alias("order_currency"), amount.alias("amount")).where(
        F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (typed.groupBy("order_currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("order_currency", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
