"""Pairs of items that occur together in baskets.

Rows are distinct (basket, item) pairs.  Every basket is split into blocks of
items by a hash, and each pair of blocks is a join key of its own, so no task
forms more than block x block pairs, however large a basket is.  Pairs are
counted before they are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items per block when a basket is split for pair forming.
PAIR_BLOCK = 256


def basket_pairs(rows: DataFrame, block: int = PAIR_BLOCK, key: str = "basket") -> DataFrame:
    """(key, a, b) for every pair a < b of items in one group of ``key``; ``rows`` has ``key`` and ``item``.

    A group of n items is split into ceil(n / block) blocks by a hash of the
    item; each pair of blocks (i <= j) of a group is its own join key, so a
    very large group is spread over many tasks, each forming at most
    block x block pairs.  Groups of up to ``block`` items are one block.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block))).cast("int")
    tagged = (rows.join(sizes, key).withColumn("nb", blocks)
              .withColumn("blk", F.pmod(F.xxhash64("item"), F.col("nb")).cast("int")))
    left = tagged.select(key, F.col("item").alias("x"), F.col("blk").alias("i"),
                         F.explode(F.sequence(F.col("blk"), F.col("nb") - 1)).alias("j"))
    right = tagged.select(key, F.col("item").alias("y"), F.col("blk").alias("j"),
                          F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("i"))
    joined = left.join(right, [key, "i", "j"])
    keep = ((F.col("i") < F.col("j")) & (F.col("x") != F.col("y"))) | (F.col("x") < F.col("y"))
    return joined.where(keep).select(key, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def pair_counts(rows: DataFrame, min_baskets: int = 2, block: int = PAIR_BLOCK) -> DataFrame:
    """(a, b, baskets): item pairs a < b found together in at least ``min_baskets`` baskets.

    ``rows`` holds distinct (basket, item) rows.  Items in fewer than
    ``min_baskets`` baskets cannot be part of a qualifying pair and are
    dropped first.
    """
    popular = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    kept = rows.join(popular.select("item"), "item", "left_semi")
    return (basket_pairs(kept, block).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets))
