"""Recommendations: complete lists of unbought products on sale, and hits in the 90 days after the cut-off."""

import collections

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import reports
from ledgerline.plans import recommend
from ledgerline.sources.tables import read_shop_tables
from table_checks import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommendations_are_complete_and_find_later_purchases(spark, folder):
    tables = read_shop_tables(spark, data_dir(folder))
    bought, later = collections.defaultdict(set), collections.defaultdict(set)
    for row in recommend.purchases(tables).withColumn("days", F.datediff("post_date", F.lit("2021-07-01").cast("date"))).collect():
        if row["days"] < 90:
            (bought if row["days"] < 0 else later)[row["email"]].add(row["product_id"])
    on_sale = {row["product_id"] for row in recommend.products_on_sale(tables).collect()}
    lists = collections.defaultdict(dict)
    for row in reports.recommend_products(spark, data_dir(folder)).collect():
        lists[row["email"]][row["rank"]] = row["product_id"]
    assert lists.keys() == bought.keys()
    for email, found in lists.items():
        size = min(5, len(on_sale - bought[email]))
        assert sorted(found) == list(range(1, size + 1)) and len(set(found.values())) == size
        assert set(found.values()) <= on_sale - bought[email]
    buyers = collections.Counter(product for products in bought.values() for product in products)
    best = sorted(on_sale, key=lambda product: (-buyers[product], product))
    popular = sum(len(later[email] & set([p for p in best if p not in products][:5])) for email, products in bought.items())
    hits = sum(len(later[email] & set(found.values())) for email, found in lists.items())
    assert hits >= 0.7 * popular, (hits, popular)


def test_neighbours_outrank_best_sellers(spark):
    # Made-up purchases: buyers of product 1 also buy 2; most others buy 9.
    rows = [(f"a{i}", p) for i in range(10) for p in (1, 2)] + [(f"b{i}", 9) for i in range(12)] + [("new", 1)]
    bought = spark.createDataFrame(rows, "email string, product_id long")
    on_sale = spark.createDataFrame([(p,) for p in (1, 2, 3, 9)], "product_id long")
    found = {r["rank"]: r["product_id"] for r in recommend.recommend_products(bought, on_sale, 3).where("email = 'new'").collect()}
    assert found == {1: 2, 2: 9, 3: 3}
