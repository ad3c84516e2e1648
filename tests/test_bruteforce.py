"""Queries without exact reference SQL, checked against brute force in Python."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from table_checks import data_dir, duck
from ledgerline.jobs import reports
from ledgerline.plans.baskets import BASKETS_SQL

FOLDERS = ["sf0.01", "odd"]


def _baskets(folder):
    rows = duck(data_dir(folder)).sql(BASKETS_SQL).fetchall()
    baskets = defaultdict(set)
    for order_id, product in rows:
        baskets[order_id].add(product)
    return list(baskets.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_product_sets(spark, folder):
    baskets = _baskets(folder)
    n = len(baskets)
    threshold = max(1, math.ceil(0.01 * n - 1e-9))
    singles = Counter(p for b in baskets for p in b)
    frequent_items = {p for p, c in singles.items() if c >= threshold}
    want = {}
    size = 1
    while True:
        counts = Counter()
        for b in baskets:
            for combo in itertools.combinations(sorted(b & frequent_items), size):
                counts[combo] += 1
        level = {k: v for k, v in counts.items() if v >= threshold}
        if not level:
            break
        want.update(level)
        size += 1
    got_rows = reports.frequent_product_sets(spark, data_dir(folder)).collect()
    got = {tuple(r.products): r.orders for r in got_rows}
    assert got == want
    for r in got_rows:
        assert r.support == pytest.approx(r.orders / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_identity_clusters(spark, folder):
    rows = duck(data_dir(folder)).sql("""
        SELECT p.ID,
          lower(trim(max(m.meta_value) FILTER (WHERE m.meta_key = '_billing_email'), ' ')),
          lower(trim(max(m.meta_value) FILTER (WHERE m.meta_key = '_billing_address_1'), ' ')),
          lower(trim(max(m.meta_value) FILTER (WHERE m.meta_key = '_billing_postcode'), ' ')),
          lower(trim(max(m.meta_value) FILTER (WHERE m.meta_key = '_billing_country'), ' '))
        FROM posts p LEFT JOIN postmeta m ON m.post_id = p.ID
        WHERE p.post_type = 'shop_order' GROUP BY p.ID""").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for order_id, email, addr, post, country in rows:
        keys = []
        if email:
            keys.append(("e", email))
        if addr and post and country:
            keys.append(("a", addr, post, country))
        for key in keys:
            if key in first_by_key:
                a, b = find(order_id), find(first_by_key[key])
                parent[max(a, b)] = min(a, b)
            else:
                first_by_key[key] = order_id
    members = defaultdict(list)
    for order_id in parent:
        members[find(order_id)].append(order_id)
    want = {o: (min(m), len(m)) for m in members.values() for o in m}
    got = {r.order_id: (r.cluster_id, r.cluster_size)
           for r in reports.customer_identity_clusters(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_customers_within_five_percent(spark, folder):
    exact = dict(duck(data_dir(folder)).sql("""
        WITH o AS (
          SELECT p.ID, CAST(p.post_date AS DATE) AS day,
            lower(trim(max(m.meta_value) FILTER (WHERE m.meta_key = '_billing_email'), ' ')) AS email
          FROM posts p LEFT JOIN postmeta m ON m.post_id = p.ID WHERE p.post_type = 'shop_order' GROUP BY ALL)
        SELECT day, count(DISTINCT email) FROM o WHERE email IS NOT NULL AND email <> '' GROUP BY day""").fetchall())
    got = {r.day: r.customers for r in reports.approx_distinct_customers_per_day(spark, data_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, folder):
    rows = duck(data_dir(folder)).sql("""
        WITH o AS (
          SELECT max(m.meta_value) FILTER (WHERE m.meta_key = '_order_total') AS total,
                 max(m.meta_value) FILTER (WHERE m.meta_key = '_order_currency') AS currency
          FROM posts p LEFT JOIN postmeta m ON m.post_id = p.ID WHERE p.post_type = 'shop_order' GROUP BY p.ID)
        SELECT currency, TRY_CAST(NULLIF(trim(total, ' '), '') AS DOUBLE) AS amount FROM o""").fetchall()
    groups = defaultdict(list)
    for currency, amount in rows:
        if amount is not None:
            groups[currency].append(amount)
    got = {r.order_currency: r for r in reports.approx_order_total_quantiles(spark, data_dir(folder)).collect()}
    assert got.keys() == groups.keys()
    for currency, values in groups.items():
        values.sort()
        n = len(values)
        row = got[currency]
        assert row.orders == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not an amount of {currency}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products(spark, folder):
    con = duck(data_dir(folder))
    counts = dict(con.sql(f"""
        SELECT TRY_CAST(a.pid AS BIGINT), count(*) FROM order_items i
        JOIN posts p ON p.ID = i.order_id AND p.post_type = 'shop_order'
        JOIN (SELECT order_item_id, max(meta_value) FILTER (WHERE meta_key = '_product_id') AS pid
              FROM order_itemmeta GROUP BY order_item_id) a USING (order_item_id)
        WHERE i.order_item_type = 'line_item' AND TRY_CAST(a.pid AS BIGINT) IS NOT NULL GROUP BY 1""").fetchall())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = sorted(reports.approx_top_products(spark, data_dir(folder)).collect(), key=lambda r: r.rank)
    assert [(r._product_id, r.lines) for r in got] == [(p, float(c)) for p, c in want]
    assert [r.rank for r in got] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_basket_pairs_any_block_size(spark, block):
    from ledgerline.plans.baskets import basket_pairs
    # Made-up baskets for the test: one large basket, a repeated product and a single-product basket.
    rows = [(1, p) for p in range(1, 12)] + [(2, 3), (2, 5), (2, 7), (3, 4)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = sorted(tuple(r) for r in basket_pairs(df, block).collect())
    want = sorted((o, a, b) for o in {1, 2, 3} for a in range(1, 12) for b in range(1, 12)
                  if a < b and (o, a) in set(rows) and (o, b) in set(rows))
    assert got == want


@pytest.mark.parametrize("block", [2, 256])
def test_co_purchase_pairs_any_split(spark, block):
    from ledgerline.plans.baskets import CO_PURCHASE_PAIRS_SQL, product_co_purchase_pairs
    from ledgerline.sources import read_shop_tables
    from table_checks import assert_same_rows
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    assert_same_rows(product_co_purchase_pairs(tables, block=block), CO_PURCHASE_PAIRS_SQL,
                     data_dir("sf0.01"))


def _pair_counts(baskets, min_orders):
    counts = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    return sorted((a, b, n) for (a, b), n in counts.items() if n >= min_orders)


@pytest.mark.parametrize("block", [1, 2, 100])
@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_co_purchase_counts_large_baskets(spark, block, min_orders):
    from ledgerline.plans.baskets import co_purchase_counts
    # Made-up baskets for the test: two large baskets sharing products 1-4, a pair (5, 6) found only
    # in large baskets, a pair (1, 7) in one large and one small basket, a product in a single
    # basket, and a basket with one product.
    baskets = {10: {1, 2, 3, 4, 5, 6, 7}, 11: {1, 2, 3, 4, 5, 6, 8}, 12: {5, 6, 9, 1, 2},
               20: {1, 7}, 21: {2, 3}, 22: {9}, 23: {1, 2, 3}, 24: {42, 8}}
    rows = [(o, p) for o, ps in baskets.items() for p in ps]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = sorted(tuple(r) for r in co_purchase_counts(df, min_orders, block).collect())
    assert got == _pair_counts(list(baskets.values()), min_orders)


def _frequent_sets(baskets, threshold):
    want, size = {}, 1
    while True:
        counts = Counter(c for b in baskets for c in itertools.combinations(sorted(b), size))
        level = {k: v for k, v in counts.items() if v >= threshold}
        if not level:
            return want
        want.update(level)
        size += 1


@pytest.mark.parametrize("min_fraction", [0.2, 0.3, 0.5])
def test_frequent_itemsets_large_baskets(spark, min_fraction):
    from ledgerline.operators.itemsets import frequent_itemsets
    # Made-up baskets for the test: several large ones sharing a four-item set, small ones repeating
    # parts of it, a basket with one item and repeated (basket, item) rows.
    baskets = {1: {1, 2, 3, 4, 5, 6}, 2: {1, 2, 3, 4, 7}, 3: {1, 2, 3, 9, 10, 11}, 4: {1, 2}, 5: {2, 3},
               6: {3, 4, 1}, 7: {8}, 8: {1, 2, 3, 4}, 9: {5, 6, 7, 1}, 10: {2, 4}}
    rows = [(b, i) for b, items in baskets.items() for i in items] + [(1, 1), (4, 2)]
    df = spark.createDataFrame(rows, "basket bigint, item bigint")
    sets, n = frequent_itemsets(df, min_fraction)
    got = {tuple(r["items"]): r["baskets"] for r in sets.collect()}
    assert n == len(baskets)
    assert got == _frequent_sets(list(baskets.values()), math.ceil(min_fraction * n - 1e-9))


@pytest.mark.parametrize("folder", FOLDERS)
def test_co_purchase_pairs_brute_force(spark, folder):
    from ledgerline.plans.baskets import product_co_purchase_pairs
    from ledgerline.sources import read_shop_tables
    tables = read_shop_tables(spark, data_dir(folder))
    got = sorted(tuple(r) for r in product_co_purchase_pairs(tables).collect())
    assert got == _pair_counts(_baskets(folder), 2)
