"""Pack tokenised documents into training sequences by the best-two-fit rule.

1. Every document is tokenised whole, closed by an end-of-text id, and cut into pieces only if it is longer
   than a sequence.  Cutting leaves full pieces and one shorter piece, which comes first.
2. The packing is planned on how many pieces there are of each length.  That table has at most one row per
   possible length, whatever the corpus size.  A bin starts with the longest length left and is filled
   greedily with the longest length that fits.  Then its smallest document is replaced by two unpacked ones
   if they fill the widened gap more tightly.  The same filling is repeated as often as its lengths last.
3. Every piece gets its rank among the pieces of its length and takes the place the plan holds for that rank.
   Pieces are ranked within many small groups, and the groups' sizes give each group its first rank, so no
   task holds more than its share, however many pieces have one length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import by_batch, read_table, texts_of
from ledgerline.llm.tokens import encoder, read_ranks
from ledgerline.session import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, after a first one that may be shorter."""
    first = tokens - (tokens - 1) // limit * limit
    return [(0, first), *((start, limit) for start in range(first, tokens, limit))]


def token_pieces(docs: DataFrame, ranks: bytes, limit: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of every document (a null text is empty) with a checksum of its token ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pieces(batch: pa.RecordBatch) -> dict[str, object]:
        encode = encoder(shared.value)
        rows: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch)):
            ids = encode(text).tobytes() + end_id.to_bytes(4, "little")
            for k, (start, length) in enumerate(cut(len(ids) // 4, limit)):
                for name, value in zip(rows, (doc_id, k, start, length,
                                              zlib.crc32(ids[4 * start:4 * (start + length)]))):
                    rows[name].append(value)
        return rows

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(by_batch(pieces, names, types), PIECE_COLUMNS)


class _Left:
    """Piece counts by length, with the longest available length up to a bound."""

    def __init__(self, counts: dict[int, int], limit: int):
        self.counts = np.zeros(limit + 1, np.int64)
        for length, count in counts.items():
            self.counts[length] = count

    def longest(self, bound: int, taken: list[int]) -> int:
        for length in np.flatnonzero(self.counts[:bound + 1])[::-1]:
            if self.counts[length] > taken.count(length):
                return int(length)
        return 0

    def tightest_pair(self, gap: int, taken: list[int]) -> tuple[int, int]:
        """Two lengths left over whose sum is the largest that fits ``gap``."""
        free = self.counts[:gap + 1].copy()
        for length in taken:
            if length <= gap:
                free[length] -= 1
        lengths = np.flatnonzero(free > 0)
        best = (0, 0)
        for long in lengths[::-1]:
            if 2 * long <= sum(best):
                break
            short = lengths[:np.searchsorted(lengths, min(long, gap - long), side="right")]
            if len(short) and short[-1] == long and free[long] < 2:
                short = short[:-1]
            if len(short) and long + short[-1] > sum(best):
                best = (int(long), int(short[-1]))
                if sum(best) == gap:
                    break
        return best


def plan_bins(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """(repeats, lengths in one bin) until every piece in ``counts`` (length: pieces) has a place."""
    left, plan = _Left(counts, limit), []
    while longest := left.longest(limit, []):
        taken, gap = [longest], limit - longest
        while gap and (length := left.longest(gap, taken)):
            taken.append(length)
            gap -= length
        if gap and len(taken) > 1:
            smallest = taken[-1]
            pair = left.tightest_pair(gap + smallest, taken[:-1])
            if sum(pair) > smallest and min(pair) > 0:
                taken[-1:] = pair
        repeats = min(int(left.counts[n]) // taken.count(n) for n in set(taken))
        for length in taken:
            left.counts[length] -= repeats
        plan.append((repeats, taken))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first rank, repeats' first sequence and offset of each run of places, in rank order."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for repeats, lengths in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            runs.setdefault(length, []).append((rank, sequence, offset))
            used[length] = rank + repeats
            offset += length
        sequence += repeats
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in runs.items()}


def pack_sequences(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ...) with sequence_id and offset.

    Every piece has one place, and sequences have no gaps.  ``pieces`` should be a stored table, as it is read
    twice.  Other columns stay as they are.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_bins(totals, limit)))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1).join(firsts, ["length", "_group"])
              .select(*pieces.columns, (F.col("_first") + F.col("_rank")).alias("_rank")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                first, base, at = places.value[int(length)]
                rank = frame["_rank"].to_numpy()[rows]
                run = np.searchsorted(first, rank, side="right") - 1
                sequence[rows], offset[rows] = base[run] + rank - first[run], at[run]
            yield frame.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text): one row per piece with its sequence and offset."""
    return pack_sequences(stored(token_pieces(docs, read_ranks(tokenizer_dir)), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
