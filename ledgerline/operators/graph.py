"""Connected components of large graphs, as a few rounds of joins.

Each round alternates two star operations: every node hangs its larger neighbours on its smallest
neighbour, then every node hangs its smaller neighbours and itself on the smallest of them.  Chains
shorten by a constant factor a round, so the number of rounds grows with the logarithm of the longest
chain.  The edges of a round are written to the shared folder, which cuts the lineage and survives lost
executors.  Nothing but one row (a count and a checksum) reaches the Spark driver in a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest_neighbours(both).select("a", F.least("a", "least").alias("least"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = _smallest_neighbours(edges)
    moved = edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), "least")
    return moved.unionByName(least).select("a", F.col("least").alias("b")).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` joins to another node.

    ``links`` holds the two ends of each link in its first two columns; null ends and links of a node to
    itself count for nothing.  ``component`` is the smallest node that can be reached.
    """
    left, right = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = stored(links.where(left != right)
                   .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")


def connected_components(entities: DataFrame, links: DataFrame, entity: str = "entity",
                         key: str = "key") -> DataFrame:
    """(entity, component) with component = the smallest entity id linked to it, directly or not.

    ``entities`` lists every entity once; ``links`` holds (entity, key) pairs, and entities that share a
    key are linked.  A key's entities all hang on the smallest of them, so a key shared by a large share
    of the entities gives one link per entity.  Entities without links are their own component.
    """
    pairs = links.select(F.col(entity).alias("e"), F.col(key).alias("k")).where(F.col("k").isNotNull())
    first = pairs.groupBy("k").agg(F.min("e").alias("first"))
    found = link_components(pairs.join(first, "k").select("e", "first"))
    return (entities.join(found, entities[entity] == found["node"], "left")
            .select(entities[entity], F.coalesce("component", entities[entity]).alias("component")))
