"""The tree of shared conversation beginnings, and how many tokens each shared beginning saves.

1. Every conversation becomes its path: one fixed-width entry for each turn, made of a digest of role and text and
   the text's length.  The texts themselves are never shuffled, except those of turns with equal numbers.
2. Paths are range-partitioned in sorted order, conversation ids included, so copies of one conversation can span
   several shards.  A shard numbers its distinct turns in order and inserts its paths into a ternary search tree,
   the middle one first, which keeps the tree balanced.
3. One pass over a shard's tree, from the last node to the first, adds up members, leaves and savings.
4. Only the beginnings at a shard's two ends can occur in other shards.  Each shard knows how many turns its ends
   share with its neighbours, so it leaves out of its sums what an earlier shard has counted or a later one will.
   Adding the shards' rows of such a node therefore gives its exact figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.session import stored

#: Bytes of a turn's digest and of its length in a path.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
ENTRY_BYTES = DIGEST_BYTES + LENGTH_BYTES
#: A shard's paths take about this much, so that its tree fits a task.
SHARD_BYTES = 8 << 20
#: At most so many first turns come from another conversation.
MOST_BORROWED = 5

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ("shard long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, "
               + ", ".join(f"{name} long" for name in COUNTS) + ", ends_sha256 string, ends string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's entries in order, as hexadecimal text."""
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    length = F.lpad(F.hex(F.length("text")), 2 * LENGTH_BYTES, "0")
    entry = F.concat(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")), length)
    turns = turns.withColumn("entry", entry)
    mark = F.xxhash64("entry")
    # Written first, so that the planner knows how few there are and needn't shuffle all texts to join them.
    tied = stored(turns.groupBy("conv_id", "turn").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low < high")
                  .select(F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.lit(True).alias("tied")), "tied-turns")
    same = (F.col("conv_id") == F.col("c")) & F.col("turn").eqNullSafe(F.col("t"))
    order = F.struct(F.col("turn").isNotNull(), "turn", "role", F.when(F.col("tied"), F.col("text")).alias("tie"), "entry")
    return (turns.join(tied, same, "left").groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("turns"))
            .select("conv_id", F.col("turns.entry").alias("turns")))


def rebuilt(turns: DataFrame) -> DataFrame:
    """Each conversation with its first turns replaced by those of the first conversation of its hundred.

    How many are replaced, none to five, depends on a checksum of the conversation's id.
    """
    first = (turns.where(F.col("conv_id") % 100 == 0)
             .select(F.col("conv_id").alias("opener"), F.slice("turns", 1, MOST_BORROWED).alias("opening")))
    count = (F.crc32(F.col("conv_id").cast("string")) % (MOST_BORROWED + 1)).cast("int")
    own = F.slice("turns", count + 1, F.greatest(F.size("turns") - count, F.lit(0)))
    opening = F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), count)
    return (turns.join(first, F.col("conv_id") - F.col("conv_id") % 100 == F.col("opener"), "left")
            .select("conv_id", F.concat(opening, own).alias("turns")))


class TernaryTree:
    """A ternary search tree of number sequences.  Node 0 is the empty sequence; parents come before their children."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.equal, self.high = [-1], [-1], [-1]

    def insert(self, turns: list[int]) -> int:
        """The node of the whole sequence."""
        node = 0
        for turn in turns:
            link, owner = self.equal, node
            while (at := link[owner]) >= 0 and self.turn[at] != turn:
                link, owner = self.low if turn < self.turn[at] else self.high, at
            if at < 0:
                at = link[owner] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                for other in (self.low, self.equal, self.high):
                    other.append(-1)
            node = at
        return node

    def line(self, node: int) -> list[int]:
        """The nodes from the empty sequence to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def middle_first(count: int) -> Iterator[int]:
    """0 to count-1, with the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(paths: list[bytes], ids: list[int], before: int, after: int) -> dict[str, list]:
    """The tree's nodes of one shard, given as sorted paths with their conversations' ids.

    ``before`` and ``after`` say how many turns its first and last path share with the neighbouring shards; -1 where
    there is no neighbour.  A node that other shards have too gets a key; its figures are this shard's part.
    """
    data = np.frombuffer(b"".join(paths), f"S{ENTRY_BYTES}")
    entries, numbers = np.unique(data, return_inverse=True)
    packed = entries.view(np.uint8).reshape(-1, ENTRY_BYTES)
    lengths = packed[:, DIGEST_BYTES:].copy().view(f">u{LENGTH_BYTES}").ravel().tolist()
    groups = [i for i, path in enumerate(paths) if i == 0 or path != paths[i - 1]]
    stops = np.cumsum([len(path) // ENTRY_BYTES for path in paths]).tolist()
    tree, ends = TernaryTree(), {}
    for g in middle_first(len(groups)):
        i, j = groups[g], groups[g + 1] if g + 1 < len(groups) else len(paths)
        node = tree.insert(numbers[stops[i] - len(paths[i]) // ENTRY_BYTES:stops[i]].tolist())
        ends[node] = ids[i:j]
        if i == 0:
            first = node
        if j == len(paths):
            last = node
    known, open_ended = tree.line(first)[:before + 1], tree.line(last)[:after + 1]

    count = len(tree.turn)
    members, least, children, leaves, saved = [0] * count, [None] * count, [0] * count, [0] * count, [0] * count
    for node, found in ends.items():
        members[node], least[node] = len(found), found[0]
    counted_before, goes_on = set(known), set(open_ended)
    for node in range(count - 1, -1, -1):
        new = node not in counted_before
        leaves[node] += tree.equal[node] < 0 and node not in goes_on
        if node:
            saved[node] += (members[node] - new) * lengths[tree.turn[node]]
            parent = tree.parent[node]
            children[parent] += new
            members[parent] += members[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])

    keys: dict[int, bytes] = {}
    for line in (known, open_ended):
        digest = hashlib.md5()
        for node in line:
            if node:
                digest.update(entries[tree.turn[node]].ljust(ENTRY_BYTES, b"\0"))
            keys[node] = digest.copy().digest()
    listed = {node: ",".join(map(str, found)) for node, found in ends.items()}
    return {"key": [keys.get(node) for node in range(count)], "parent_key": [keys.get(p) for p in tree.parent],
            "depth": tree.depth, "conv_id": least,
            "parent_conv_id": [least[p] if p >= 0 else None for p in tree.parent],
            "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends_sha256": [hashlib.sha256(listed[node].encode()).hexdigest() if node in listed else NO_ENDS
                            for node in range(count)],
            "ends": [listed.get(node) if node in keys else None for node in range(count)]}


def _shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two paths share; -1 if one is missing."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // ENTRY_BYTES
    a, b = (np.frombuffer(path, f"S{ENTRY_BYTES}", size) for path in (one, other))
    differs = np.flatnonzero(a != b)
    return int(differs[0]) if len(differs) else size


def _neighbours(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """By shard: turns that its first and its last path share with the shards beside it."""
    order = Window.orderBy("shard")
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, first, last, previous, following = (column.to_pylist() for column in batch.columns)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(shard, pa.int64()),
                "before": pa.array(list(map(_shared_turns, first, previous)), pa.int64()),
                "after": pa.array(list(map(_shared_turns, last, following)), pa.int64())})

    found = ends.mapInArrow(compared, "shard long, before long, after long").collect()
    return {shard: (before, after) for shard, before, after in found}


def _merged(parts: DataFrame) -> DataFrame:
    """One row for each node that several shards have, from their parts."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of a node's ends arrive in order, so one running checksum is enough."""
        key, running = None, None
        for batch in batches:
            for found, ends in zip(batch.column(0), batch.column(2)):
                if found.as_py() == key:
                    running.update(b",")
                elif running:
                    yield pa.RecordBatch.from_pydict({"end_key": [key], "digest": [running.hexdigest()]})
                if found.as_py() != key:
                    key, running = found.as_py(), hashlib.sha256()
                running.update(ends.as_py().encode())
        if running:
            yield pa.RecordBatch.from_pydict({"end_key": [key], "digest": [running.hexdigest()]})

    ends = (parts.where(F.col("ends").isNotNull()).select("key", "shard", "ends").repartition("key")
            .sortWithinPartitions("key", "shard").mapInArrow(digests, "end_key binary, digest string"))
    totals = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in COUNTS))
    return (totals.join(ends, F.col("key") == F.col("end_key"), "left")
            .withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("end_key", "digest"))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turns).

    ``conv_id`` is the smallest of the conversations that begin so (``n_convs``), ``parent_conv_id`` that of the
    beginning one turn shorter.  ``n_leaves`` and ``saved_tokens`` cover all longer beginnings too.  ``ends_sha256`` is
    a checksum of the ids of the conversations that end there, in order.  The empty beginning is the root; a table
    without conversations has none.
    """
    paths = stored(turns.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path")), "paths")
    size = paths.agg(F.sum(F.length("path") + 8)).first()[0] or 0
    parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES + 1)
    shards = stored(paths.repartitionByRange(parts, "path", "conv_id")
                    .withColumn("shard", F.spark_partition_id().cast("long")), "shards")
    neighbours = turns.sparkSession.sparkContext.broadcast(_neighbours(shards))
    types = {name: kind for name, kind in (field.split(" ") for field in NODE_SCHEMA.split(", "))}
    arrow = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}

    def nodes(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        rows = sorted(zip(shard["path"].to_pylist(), shard["conv_id"].to_pylist()))
        found = shard_nodes([path for path, _ in rows], [conv for _, conv in rows], *neighbours.value[number])
        found["shard"] = [number] * len(found["depth"])
        return pa.table({name: pa.array(found[name], arrow[kind]) for name, kind in types.items()})

    found = stored(shards.groupBy("shard").applyInArrow(nodes, NODE_SCHEMA), "nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    merged = stored(_merged(found.where(F.col("key").isNotNull())), "merged")
    inner = found.where(F.col("key").isNull())
    below = inner.where(F.col("parent_key").isNotNull()).drop("parent_conv_id", "key").unionByName(
        merged.drop("key"), allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.where(F.col("parent_key").isNull()).select(*columns)
            .unionByName(below.join(parents, F.col("parent_key") == F.col("above"), "left").select(*columns)))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of beginnings of ``conversations`` (conv_id, turn, role, text) after they were rebuilt.

    A null turn comes first, and turns with equal numbers are ordered by role, then text.  A null role or text is
    empty.  Repeated rows are turns of their own, and rows without conv_id are left out.  A conversation's turns
    have to fit one row, at 20 bytes each.
    """
    return prefix_tree(rebuilt(conversation_turns(conversations)))


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of beginnings of the conversations in ``folder``."""
    return conversation_tree(read_table(spark, folder, "conversations"))
