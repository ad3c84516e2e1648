"""Exact similarity join of documents on the Jaccard distance of their word shingles.

One minus the Jaccard similarity is a metric, so distances to a pivot document bound distances between
documents.  Unrelated documents all lie at distance one from each other, where no pivot can tell them apart,
so the space is first cut into small neighbourhoods:

1. Documents with equal shingle sets become one set.
2. The sketch of a set is its SKETCH smallest shingle hashes, or the whole set.  Linked sets share three quarters
   of their sketches on average, and at least SHARED percent with a chance of missing it below 1e-11.  The
   smallest set that holds a shingle is the pivot of that shingle.  Every set that shares enough of its sketch
   joins the regions of the pivots that account for it, so linked sets always meet in a region, and boundary
   sets are in several.
3. A region is dealt over tasks of bounded size, each with a copy of the pivot.  Sets within the threshold of
   the pivot form one component without further comparison.  Each set left outside becomes a pivot in turn and
   is compared only with sets of other components that its known distances don't rule out.
4. In a region of several tasks, the outside sets meet the boundary sets of the other tasks in a second pass.

Ties, repeated rows and null ids need no care: sets are named by their content.  A document's component is the
smallest id among all documents it can reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shingles import shingle_sets
from ledgerline.llm.tables import by_batch, read_table, texts_of
from ledgerline.operators.graph import link_components
from ledgerline.session import stored

SHINGLE_WORDS = 5

#: Sets of one region that a task compares.
REGION_SETS = 2000

#: Hashes in a sketch, and the percentage of it that a set must share with others to be compared.
SKETCH = 128
SHARED = 45


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _set_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


class Region:
    """Shingle sets compared with one another in memory, by pivots and the triangle inequality."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, np.int64)
        self.codes = np.asarray(codes).reshape(-1)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.marks = np.zeros(int(self.codes.max()) + 1 if len(self.codes) else 1, np.int64)
        self.root = np.arange(len(sets))

    def distances(self, pivot: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(distance to ``pivot``, linked with it) of ``others``."""
        own = self.codes[self.bounds[pivot]:self.bounds[pivot + 1]]
        self.marks[own] = 1
        if len(others) * 4 > len(self.sizes):
            shared = np.add.reduceat(self.marks[self.codes], self.bounds[:-1])[others]
        else:
            shared = np.array([self.marks[self.codes[self.bounds[i]:self.bounds[i + 1]]].sum() for i in others], np.int64)
        self.marks[own] = 0
        union = self.sizes[others] + len(own) - shared
        return 1 - shared / union, 100 * shared >= self.percent * union

    def merge(self, pivot: int, linked: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(linked, pivot)])
        self.root[np.isin(self.root, roots)] = roots[0]

    def join(self, pivot: int, outside: np.ndarray | None = None, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Find the components; returns the distances to ``pivot`` and which sets are linked with it.

        With ``outside`` and ``others`` only links between these two groups are sought.
        """
        everyone = np.arange(len(self.sizes))
        first, inside = self.distances(pivot, everyone)
        self.merge(pivot, np.flatnonzero(inside))
        reach = 1 - self.percent / 100 + 1e-9
        known, resolved = [first], np.zeros(len(everyone), bool)
        resolved[pivot] = True
        queue = np.flatnonzero(~inside) if outside is None else outside
        partners = everyone if others is None else others
        for i in queue[np.argsort(first[queue], kind="stable")]:
            near = partners[(self.root[partners] != self.root[i]) & ~resolved[partners]]
            for seen in known:
                near = near[np.abs(seen[near] - seen[i]) <= reach]
            resolved[i] = True
            if len(near) * 4 > len(everyone) and len(known) < 8:
                far, linked = self.distances(i, everyone)
                self.merge(i, np.flatnonzero(linked))
                known.append(far)
            elif len(near):
                self.merge(i, near[self.distances(i, near)[1]])
        return first, inside


def _regions(pairs: DataFrame) -> DataFrame:
    """(pivot, member, part) with each region dealt over parts of about REGION_SETS members."""
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / REGION_SETS).alias("parts"))
    dealt = pairs.join(sizes, "pivot").select(
        "pivot", F.col("set_id").alias("member"), F.pmod(F.hash("set_id"), F.col("parts")).alias("part"), "parts")
    pivots = sizes.select("pivot", F.col("pivot").alias("member"),
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "parts")
    return dealt.unionByName(pivots)


def _region_links(percent: int):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """The links that hold a part's components together, and the sets that other parts must meet."""
        frame = frame.drop_duplicates("member").reset_index(drop=True)
        ids, pivot = frame["member"].to_numpy(), int(np.flatnonzero(frame["member"] == frame["pivot"])[0])
        region = Region([np.frombuffer(x, np.uint64) for x in frame["hashes"]], percent)
        distance, inside = region.join(pivot)
        out = pd.DataFrame({"pivot": frame["pivot"], "part": frame["part"], "a": ids, "b": ids[region.root],
                            "distance": distance, "inside": inside, "parts": frame["parts"]})
        return out[(out["a"] != out["b"]) | ((out["parts"] > 1) & (ids != ids[pivot]))]
    return links


def _cross_links(percent: int):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """Links between the outside sets of one part and the sets of another."""
        region = Region([np.frombuffer(x, np.uint64) for x in frame["hashes"]], percent)
        sides = frame["side"].to_numpy()
        ids = frame["member"].to_numpy()
        region.join(0, np.flatnonzero(sides == 0), np.flatnonzero(sides == 1))
        out = pd.DataFrame({"a": ids, "b": ids[region.root]})
        return out[out["a"] != out["b"]]
    return links


def linked_sets(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """(a, b) links between set ids that connect exactly the sets within the threshold, directly or by others.

    ``sets`` holds (set_id, hashes) and ``pairs`` the regions (set_id, pivot).
    """
    members = _regions(pairs).join(sets.withColumnRenamed("set_id", "member"), "member")
    found = stored(members.groupBy("pivot", "part").applyInPandas(
        _region_links(percent), "pivot long, part long, a long, b long, distance double, inside boolean, parts long"), "region-links")
    reach = 1 - percent / 100 + 1e-9
    large = found.where("parts > 1").select("pivot", "part", F.col("a").alias("member"), "distance", "inside",
                                           "parts")
    outside = large.where("NOT inside")
    nearest = outside.groupBy("pivot").agg(F.min("distance").alias("nearest"))
    boundary = large.join(nearest, "pivot").where(F.col("distance") >= F.col("nearest") - reach)
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = (outside.select("pivot", "member", F.col("part").alias("own"), others.alias("other"), F.lit(0).alias("side"))
           .unionByName(boundary.select("pivot", "member", others.alias("own"), F.col("part").alias("other"),
                                        F.lit(1).alias("side")))
           .where("own != other").join(sets.withColumnRenamed("set_id", "member"), "member"))
    crossed = met.groupBy("pivot", "own", "other").applyInPandas(_cross_links(percent), "a long, b long")
    return found.select("a", "b").where("a != b").unionByName(crossed)


def similar_documents(docs: DataFrame, percent: int = 75, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of both.  Null and blank texts have
    no shingles and link with nothing.  The component of a document is the smallest doc_id it reaches.
    """
    return _grouped(docs, percent, words).select("doc_id", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame, percent: int = 75, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest doc_id.  Null and blank texts all stay.

    Rows are told apart by id and text, so ids may repeat.
    """
    rows = _grouped(docs, percent, words).where("set_id IS NOT NULL")
    marked = stored(rows.groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_text"))
                    .agg(F.first(_rank() == F.col("keeper")).alias("kept"), F.count(F.lit(1)).alias("copies"))
                    .where("NOT kept OR copies > 1"), "near-copies")
    same = (docs["doc_id"].cast("long").eqNullSafe(marked["marked_id"])
            & (F.xxhash64(docs["text"].cast("string")) == marked["marked_text"]))
    repeated = docs.join(marked.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same, "left_anti").unionByName(repeated)


def _rank():
    """What orders the rows of a component: null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles, set_id, component_id, and the first rank in its component."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task give their sketch once
        for batch in batches:
            sets = shingle_sets(texts_of(batch), words)
            ids = [_set_id(s) if len(s) else None for s in sets]
            sketches = []
            for set_id, hashes in zip(ids, sets):
                sketches.append(None if set_id is None or set_id in seen else _signed(hashes[:SKETCH]))
                seen.add(set_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(ids, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "sketch"])

    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    described_docs = stored(keyed.mapInArrow(
        described, "doc_id long, text_key long, n_shingles long, set_id long, sketch array<long>"), "shingled")

    of_hash, of_set = Window.partitionBy("hash"), Window.partitionBy("set_id")
    met = (described_docs.select("set_id", F.size("sketch").alias("size"), F.explode("sketch").alias("hash"))
           .select("set_id", "size", F.min("set_id").over(of_hash).alias("pivot"), F.max("set_id").over(of_hash).alias("last"))
           .where("pivot != last").groupBy("set_id", "size", "pivot").agg(F.count(F.lit(1)).alias("n")))
    needed = F.col("size") * SHARED / 100
    pairs = stored(met.withColumns({"shared": F.sum("n").over(of_set), "regions": F.count(F.lit(1)).over(of_set)})
                   .where((F.col("shared") >= needed) & (F.col("n") * F.col("regions") >= needed) & (F.col("set_id") != F.col("pivot")))
                   .select("set_id", "pivot").distinct(), "regions")

    wanted = pairs.select("set_id").unionByName(pairs.select(F.col("pivot").alias("set_id"))).distinct()
    keys = described_docs.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))

    def hashed(batch: pa.RecordBatch) -> dict[str, object]:
        sets = shingle_sets(texts_of(batch), words)
        return {"set_id": [_set_id(s) for s in sets], "hashes": [s.tobytes() for s in sets]}

    sets = stored(keyed.join(keys.select("text_key"), "text_key", "left_semi").select("text")
                  .mapInArrow(by_batch(hashed, ["set_id", "hashes"], [pa.int64(), pa.binary()]),
                              "set_id long, hashes binary").dropDuplicates(["set_id"]), "sets")
    components = link_components(linked_sets(sets, pairs, percent))

    smallest = described_docs.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.min(_rank()).alias("keeper"))
    named = smallest.join(components, smallest["set_id"] == components["node"], "left").select(
        "set_id", "first", "keeper", F.coalesce("component", "set_id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"), F.min("keeper").alias("keeper"))
    of_set = named.select("set_id", "component").join(lowest, "component").select("set_id", "component_id", "keeper")
    return (described_docs.join(of_set, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", "set_id", "keeper",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``: five-word shingles, similarity of 0.75 or more."""
    return similar_documents(read_table(spark, folder, "documents"))
