"""Product recommendations learned from what all customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import normalized_text, try_integer
from ledgerline.operators.lines import ntz_literal
from ledgerline.operators.pairs import pair_counts
from ledgerline.operators.versions import number_versions_spread
from ledgerline.plans.catalog import order_line_items
from ledgerline.plans.customers import shop_orders_with
from ledgerline.schema import PRODUCT_POST_TYPE
from ledgerline.session import stored
from ledgerline.sources.tables import ShopTables

#: Products that a bought one brings up: those that most of its buyers bought too.
NEIGHBOURS = 30


def purchases(tables: ShopTables) -> DataFrame:
    """(email, product_id, post_date) of every ordered line item with a known customer and product."""
    orders = shop_orders_with(tables, ["_billing_email"]).select(
        F.col("ID").alias("order_id"), normalized_text("_billing_email").alias("email"))
    lines = order_line_items(tables).select("order_id", "post_date", try_integer("_product_id").alias("product_id"))
    return (lines.where("product_id IS NOT NULL").join(orders.where("email <> ''"), "order_id")
            .select("email", "product_id", "post_date"))


def products_on_sale(tables: ShopTables) -> DataFrame:
    return tables.posts.where((F.col("post_type") == PRODUCT_POST_TYPE) & (F.col("post_status") == "publish")).select(
        F.col("ID").alias("product_id"))


def recommend_products(bought: DataFrame, on_sale: DataFrame, count: int = 5) -> DataFrame:
    """For each customer in ``bought`` (email, product_id; rows distinct) the ``count`` best products not bought yet.

    A product's score is its share of buyers among all customers, plus its average share among the buyers of each
    product that the customer has.  Candidates are the neighbours of those products and as many of the best sellers as
    are needed to fill the list even if all of the customer's products are best sellers.
    """
    parts = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buyers = stored(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "buyers")
    customers = stored(bought.groupBy("email").agg(F.count(F.lit(1)).alias("products")), "customers")
    everyone = customers.count()
    ranked = stored(number_versions_spread(
        on_sale.join(buyers, "product_id", "left").na.fill(0, ["buyers"]), [], parts, version="buyers",
        first_tie="product_id", name="place"), "best-sellers")

    pairs = pair_counts(bought.select(F.col("email").alias("basket"), F.col("product_id").alias("item")))
    both = pairs.select("a", "b", "baskets").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "baskets"))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("share"), "other")
    neighbours = (both.select(F.col("a").alias("product_id"), F.col("b").alias("other"), "baskets").join(buyers, "product_id")
                  .join(on_sale.select(F.col("product_id").alias("other")), "other", "left_semi")
                  .select("product_id", "other", (F.col("baskets") / F.col("buyers")).alias("share"))
                  .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= NEIGHBOURS).drop("n"))
    liked = bought.join(neighbours, "product_id").select("email", F.col("other").alias("product_id"), "share")
    sellers = (customers.select("email", F.explode(F.sequence(F.lit(1), (F.col("products") + count).cast("int"))).alias("place"))
               .join(ranked.select("place", "product_id"), "place").select("email", "product_id", F.lit(0.0).alias("share")))
    scored = (liked.unionByName(sellers).groupBy("email", "product_id").agg(F.sum("share").alias("share"))
              .join(bought, ["email", "product_id"], "left_anti").join(customers, "email").join(ranked, "product_id")
              .withColumn("score", F.col("buyers") / F.lit(max(1, everyone)) + F.col("share") / F.col("products")))
    best = Window.partitionBy("email").orderBy(F.desc("score"), "product_id")
    return (scored.select("email", F.row_number().over(best).alias("rank"), "product_id").where(F.col("rank") <= count))


def recommendations_at(tables: ShopTables, cutoff, count: int = 5) -> DataFrame:
    """Recommendations from purchases before ``cutoff``; later orders have no influence."""
    earlier = purchases(tables).where(F.col("post_date") < ntz_literal(cutoff))
    return recommend_products(stored(earlier.select("email", "product_id").distinct(), "bought"), products_on_sale(tables), count)
