"""Connected components against a union-find, on long chains, hot keys and random graphs."""

import random

from ledgerline.operators.graph import connected_components, link_components


def _expected(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def _found(spark, pairs):
    return {r["node"]: r["component"] for r in link_components(spark.createDataFrame(pairs, "x long, y long")).collect()}


def test_chain_of_a_thousand_links(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    pairs = list(zip(ids, ids[1:]))
    assert set(_found(spark, pairs).values()) == {0}


def test_random_graph_with_nulls_loops_and_repeats(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    pairs += pairs[:20] + [(7, 7), (None, 3), (4, None)]
    assert _found(spark, pairs) == _expected(pairs)


def test_no_links(spark):
    assert _found(spark, []) == {}


def test_one_key_shared_by_most_entities(spark):
    entities = spark.range(3000).withColumnRenamed("id", "entity")
    links = entities.where("entity % 3 > 0").selectExpr("entity", "'shared' AS key")
    found = {r["entity"]: r["component"] for r in connected_components(entities, links).collect()}
    assert found == {i: (1 if i % 3 else i) for i in range(3000)}
