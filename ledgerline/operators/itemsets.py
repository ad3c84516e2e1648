"""Frequent itemsets (Apriori) over (basket, item) rows, counted with joins.

Frequent pairs are counted directly from the baskets' frequent items (see
``ledgerline.operators.pairs``: small baskets form their pairs, large ones are
matched against candidates), so level 2 costs about one row per pair of
frequent items inside a small basket rather than one per candidate pair and
basket of either item.  Level k > 2 candidates are built from the frequent
(k-1)-sets that share their first k-2 items; each candidate is then counted by
joining its items with the (item, basket) membership rows and keeping the
baskets that matched all k items, so baskets are never expanded into their
subsets.  Only items that are frequent on their own take part beyond level 1.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.pairs import pair_counts


def extend_candidates(level: DataFrame, k: int) -> DataFrame:
    """(k)-item candidates from frequent (k-1)-sets sharing their first k-2 items (an equi-join on that prefix)."""
    left = level.select(F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", -1).alias("x"))
    right = level.select(F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", -1).alias("y"))
    return (left.join(right, "prefix").where(F.col("x") < F.col("y"))
            .select(F.concat("prefix", F.array("x", "y")).alias("items")))


def frequent_itemsets(membership: DataFrame, min_fraction: float, basket: str = "basket",
                      item: str = "item") -> tuple[DataFrame, int]:
    """All item sets contained in at least ``min_fraction`` of the baskets.

    Returns (sets, n_baskets), sets having ``items`` (sorted array) and
    ``baskets`` (how many baskets contain the set).  ``membership`` holds
    (basket, item) rows; repeats are ignored.
    """
    rows = membership.select(F.col(basket).alias("b"), F.col(item).alias("i")).distinct().checkpoint()
    n_baskets = rows.select("b").distinct().count()
    threshold = math.ceil(min_fraction * n_baskets - 1e-9) if n_baskets else 1
    threshold = max(threshold, 1)
    level = (rows.groupBy("i").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= threshold)
             .select(F.array(F.col("i")).alias("items"), "baskets").checkpoint())
    found = [level]
    frequent_rows = rows.join(level.select(F.col("items")[0].alias("i")), "i").checkpoint()
    k = 1
    while not level.isEmpty():
        k += 1
        if k == 2:
            counted = pair_counts(frequent_rows.select(F.col("b").alias("basket"), F.col("i").alias("item")),
                                  threshold).select(F.array("a", "b").alias("items"), "baskets")
        else:
            candidates = extend_candidates(level, k).withColumn("cid", F.xxhash64("items"))
            members = candidates.select("cid", "items", F.explode("items").alias("i"))
            counted = (members.join(frequent_rows, "i")
                       .groupBy("cid", "items", "b").agg(F.count(F.lit(1)).alias("hits"))
                       .where(F.col("hits") == k)
                       .groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
                       .where(F.col("baskets") >= threshold))
        level = counted.checkpoint()
        found.append(level)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result, n_baskets
