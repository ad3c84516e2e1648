"""Exact search for the vectors with the largest inner products, in buckets of vectors of similar length.

Vectors are packed into blocks in order of length, and queries into blocks of their own.  Every query block meets
every vector block.  A query's k-th best product so far, divided by both lengths, is the cosine a bucket's vectors
must reach.  Above one, the bucket is skipped.  Where it is high, the query's largest coordinate bounds the same
coordinate of any such vector, which leaves few to verify.  Where it is low, shorter vectors are cut off and the
rest are verified by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.llm.vectors import matrix, usable

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512

#: Local cosine from which pruning by coordinate pays.
HIGH_COSINE = 0.9


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of one dimension: ids and components as binary."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, rows in frame.groupby(frame["v"].map(len)):
                for first in range(0, len(rows), size):
                    part = rows.iloc[first:first + size]
                    yield pd.DataFrame({"width": [width], "ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                                        "vectors": [np.stack(part["v"]).astype("<f8").tobytes()]})
    return vectors.mapInPandas(pack, "width long, ids binary, vectors binary")


class Best:
    """The k best (score, id) of each query of a block so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def add(self, row: int, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = (ids != self.ids[row]) & (scores >= self.scores[row, -1])
        scores, ids = scores[keep], ids[keep]
        if len(scores) > self.k:
            least = np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[scores >= least], ids[scores >= least]
        scores, ids = np.append(self.scores[row], scores), np.append(self.found[row], ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[row], self.found[row] = scores[order], ids[order]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with one bucket."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(self.scores[:, -1] / (self.lengths * lengths[0]), nan=-1, neginf=-1)
        high = (cosine > HIGH_COSINE) & (cosine <= 1 + 1e-9)
        for row in np.flatnonzero(high):
            near = self._by_coordinate(row, vectors, lengths, min(1.0, cosine[row]))
            self.add(row, vectors[near] @ self.queries[row], ids[near])
        low = np.flatnonzero(cosine <= HIGH_COSINE)
        if len(low):
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.nan_to_num(np.min(self.scores[low, -1] / self.lengths[low]), nan=-1, neginf=-1)
            reach = np.searchsorted(-lengths, -least + 1e-6, side="right") if least > 0 else len(lengths)
            products = self.queries[low] @ vectors[:reach].T
            for row, scores in zip(low, products):
                self.add(row, scores, ids[:reach])

    def _by_coordinate(self, row: int, vectors: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors whose coordinate along the query's largest one allows the needed cosine."""
        unit = self.queries[row] / self.lengths[row]
        focus = np.abs(unit).argmax()
        middle, spread = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(cosine)
        angle = np.arccos(np.clip(vectors[:, focus] / np.maximum(lengths, 1e-12), -1, 1))
        return np.flatnonzero((np.abs(angle - middle) <= spread + 1e-6) | (lengths == 0))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query, ties to smaller ids.

    Both tables hold (vec_id, v) with v an array of whole numbers as doubles; products are exact below 2**53.
    Vectors of different dimensions aren't compared, nor is a query with rows of its own id.
    """
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = _packed(vectors.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id")
                      .sortWithinPartitions(F.desc("length")).select("vec_id", "v"), BLOCK_VECTORS)
    blocks = (_packed(queries, BLOCK_QUERIES)
              .select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[bytes, Best] = {}
        for frame in frames:
            for row in frame.itertuples():
                if row.query_ids not in best:
                    best[row.query_ids] = Best(np.frombuffer(row.query_ids, "<i8"),
                                               np.frombuffer(row.queries, "<f8").reshape(-1, row.width), k)
                best[row.query_ids].meet(np.frombuffer(row.ids, "<i8"), np.frombuffer(row.vectors, "<f8").reshape(-1, row.width))
        for block in best.values():
            real = np.isfinite(block.scores)
            yield pd.DataFrame({"query_id": np.repeat(block.ids, real.sum(axis=1)), "vec_id": block.found[real],
                                "score": block.scores[real].astype(np.int64)})

    found = buckets.join(blocks, "width").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest products for each embedding whose id is divisible by 50.

    Components are scaled by 256 and rounded down first.  Unusable vectors take no part.
    """
    rows = read_table(spark, folder, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))
    return largest_products(rows, rows.where("vec_id % 50 = 0"), 5)
