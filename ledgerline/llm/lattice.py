"""Link near-equal vectors by hashing them to points of the E8 lattice.

In each of several tables a random projection takes a unit vector to eight dimensions, and the nearest point of
the E8 lattice is its cell.  A vector also visits the neighbouring cell that it lies closest to.  Vectors with one
label that meet in a cell are compared exactly.  A pair counts only in the first table, and there in one cell, in
which it meets, so links are counted without ever listing or exchanging pairs.  Large cells are dealt out in
blocks that meet one another, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.llm.vectors import matrix, usable
from ledgerline.operators.graph import link_components
from ledgerline.session import stored

TABLES = 8

#: Size of the projected vectors against the lattice: larger means smaller cells.
SCALE = 1.1

#: Vectors of one cell that a task compares with one another.
CELL_VECTORS = 1500


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even coordinate sum."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    gap = points[odd] - rounded[odd]
    worst = np.abs(gap).argmax(axis=1)
    rounded[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: whole or half coordinates throughout, with an even sum."""
    whole, half = _nearest_d8(points), _nearest_d8(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def cells(units: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """(own cell, neighbouring cell) of every unit vector in every table, as 64-bit keys."""
    rng = np.random.default_rng(units.shape[1])
    own, near = [], []
    mixer = np.random.default_rng(8).integers(1, 2 ** 62, 8) | 1
    for _ in range(tables):
        points = units @ rng.normal(size=(units.shape[1], 8)) * scale
        home = nearest_e8(points)
        rest = points - home
        over = home + rest / np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-12) * 1.001
        own.append((2 * home).astype(np.int64) @ mixer)
        near.append((2 * nearest_e8(over)).astype(np.int64) @ mixer)
    return np.stack(own, axis=1), np.stack(near, axis=1)


def _visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per vector, table and visited cell, with the vector's cells in all tables."""
    for frame in frames:
        for _, rows in frame.groupby(frame["v"].map(len)):
            units = np.stack(rows["v"]).astype(float)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            own, near = cells(units)
            keys = [row.tobytes() for row in np.concatenate([own, near], axis=1)]
            blobs = [row.tobytes() for row in units]
            for table in range(TABLES):
                for home, cell in ((True, own[:, table]), (False, near[:, table])):
                    yield pd.DataFrame({"vec_id": rows["vec_id"].to_numpy(), "label": rows["label"].to_numpy(), "bin": table,
                                        "cell": cell, "home": home, "keys": keys, "unit": blobs})


VISIT_COLUMNS = "vec_id long, label long, bin int, cell long, home boolean, keys binary, unit binary"


def _groups(frames: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of rows that agree in ``names``, from frames in which such rows are adjacent."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        keys = frame[names].to_numpy()
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first > 1:
                yield frame.iloc[first:last]
        held = frame.iloc[bounds[-1]:]
    if held is not None and len(held) > 1:
        yield held


def _linked(table: int, rows: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """Links that count in this cell: how many each vector has, and the component they make."""
    units, keys = matrix(rows["unit"]), matrix(rows["keys"], "<i8")
    home, ids = rows["home"].to_numpy(), rows["vec_id"].to_numpy()
    side = rows["part"].to_numpy()
    own, near = keys[:, :TABLES], keys[:, TABLES:]
    i, j = np.nonzero(np.triu(units @ units.T >= cosine, 1))
    count = (ids[i] != ids[j]) & (home[i] | home[j])
    if side.min() != side.max():
        count &= side[i] != side[j]
    i, j = i[count], j[count]
    if not len(i):
        return None
    met = (own[i] == own[j]) | (own[i] == near[j]) | (near[i] == own[j])
    first = met.argmax(axis=1) == table
    same = own[i, table] == own[j, table]
    low_home = np.where(ids[i] < ids[j], home[i], home[j])
    crossed = (own[i, table] == near[j, table]) & (near[i, table] == own[j, table])
    first &= np.where(same, home[i] & home[j], ~crossed | low_home)
    i, j = i[first], j[first]
    if not len(i):
        return None
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            break
    links = np.bincount(np.concatenate([i, j]), minlength=len(ids))
    has = links > 0
    return pd.DataFrame({"vec_id": ids[has], "n_links": links[has], "root": ids[root[has]]})


def near_equal_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per row of ``vectors`` (vec_id, label, v): n_links, component_id and kept (the smallest id of its component).

    Only vectors with the same label link, at a cosine of at least ``cosine``.  Null, zero and non-finite vectors,
    and those without a label, link with nothing.  Rows with the same vec_id count as one vector.
    """
    able = vectors.where(usable("v") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    visits = able.dropDuplicates(["vec_id"]).select("vec_id", F.col("label").cast("long").alias("label"), "v").mapInPandas(
        _visits, VISIT_COLUMNS)
    place = ["label", "bin", "cell"]
    sizes = (visits.select(*place).groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / CELL_VECTORS)))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (visits.join(sizes, place).withColumn("part", F.pmod(F.hash("vec_id"), F.col("parts")))
             .withColumn("other", others).withColumn("a", F.least("part", "other")).withColumn("b", F.greatest("part", "other")))
    groups = [*place, "a", "b"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = [], 0
        for group in _groups(frames, groups):
            links = _linked(int(group["bin"].iloc[0]), group, cosine)
            if links is not None:
                found.append(links)
                rows += len(links)
            if rows > 50_000:
                yield pd.concat(found)
                found, rows = [], 0
        if found:
            yield pd.concat(found)

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(dealt.select(*groups, "part", "vec_id", "home", "keys", "unit").repartition(parts, *groups)
                   .sortWithinPartitions(*groups).mapInPandas(compare, "vec_id long, n_links long, root long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = link_components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal embeddings of ``folder`` with equal labels, at a cosine of 0.98 or more."""
    return near_equal_vectors(read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v")))
