"""Draw the documents that resemble a target collection most, by importance resampling over hashed word n-grams.

1. The tokenizers library splits each text, with A-Z lower-cased, into words with their offsets.  Windows over the
   offsets give all runs of one to three words, and a CRC sorts them into a fixed number of buckets.
2. The buckets' counts over all documents and over the target texts give each bucket a gain: how much likelier it is
   in the target.  A document's weight is the sum of the gains of its n-grams.
3. Weights plus seeded Gumbel noise rank the documents, so that taking the highest is a draw by weight without
   replacement that any later run repeats.

Each text is split only once: its bucket numbers are written to the shared folder, where both later steps read them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import by_batch, read_table, texts_of
from ledgerline.operators.versions import number_versions_spread
from ledgerline.session import stored

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST_RUN = 3
#: A word is a run of letters and digits; every character beyond ASCII counts as one.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Checksums of words with fewer bytes are joined through a table.
LONG_WORD = 64

#: Documents with fewer words aren't drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42


@lru_cache(maxsize=1)
def _splitter():
    from tokenizers import Regex, pre_tokenizers
    return pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)


@lru_cache(maxsize=1)
def _moved() -> np.ndarray:
    """What 0 to LONG_WORD-1 zero bytes turn a checksum into, by place of each of its bytes, number of zeros and value."""
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    one = np.array([[crc32(b"\0", value) ^ crc32(b"\0") for value in row] for row in steps[0].tolist()], np.uint32)
    while len(steps) < LONG_WORD:
        last = steps[-1]
        steps.append(one[0][last & 255] ^ one[1][last >> 8 & 255] ^ one[2][last >> 16 & 255] ^ one[3][last >> 24])
    return np.stack(steps, axis=1).reshape(4, -1)


def joined_checksums(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of first + second from the checksums of both and the byte sizes of the second."""
    table, row = _moved(), np.minimum(sizes, LONG_WORD - 1) << 8
    moved = (table[0].take(row + (first & 255)) ^ table[1].take(row + (first >> 8 & 255))
             ^ table[2].take(row + (first >> 16 & 255)) ^ table[3].take(row + (first >> 24)))
    for i in np.flatnonzero(sizes >= LONG_WORD).tolist():
        zeros = bytes(int(sizes[i]))
        moved[i] = crc32(zeros, int(first[i])) ^ crc32(zeros)
    return moved ^ second


def text_buckets(text: str) -> tuple[int, np.ndarray]:
    """(number of words, bucket of every run of one to three words) of a text."""
    from tokenizers import PreTokenizedString
    if not text:
        return 0, np.zeros(0, np.uint16)
    found = PreTokenizedString(text.encode("utf-8", "replace").lower().decode())
    _splitter().pre_tokenize(found)
    words = found.get_splits("original", "byte")
    sizes = np.fromiter((end - start for _, (start, end), _ in words), np.int64, len(words))
    sums = np.fromiter((crc32(word.encode()) for word, _, _ in words), np.uint32, len(words))
    # A run is the run before it plus a blank and one more word.
    spaced = joined_checksums(np.full(len(words), crc32(b" "), np.uint32), sums, sizes)
    runs = [sums]
    for size in range(1, LONGEST_RUN):
        runs.append(joined_checksums(runs[-1][:-1], spaced[size:], sizes[size:] + 1))
    return len(words), (np.concatenate(runs) % BUCKETS).astype(np.uint16)


def hashed(texts: DataFrame) -> DataFrame:
    """(doc_id, n_words, buckets) of each row of ``texts`` (doc_id, text); the bucket numbers are packed as bytes."""
    def split(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [text_buckets(text) for text in texts_of(batch)]
        return {"doc_id": batch.column(0), "n_words": [n for n, _ in rows], "buckets": [b.tobytes() for _, b in rows]}

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        by_batch(split, ["doc_id", "n_words", "buckets"], [pa.int64(), pa.int64(), pa.binary()]),
        "doc_id long, n_words long, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs; every task sums its own rows first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=BUCKETS)
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": kept, "n": total[kept]})

    rows = features.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's smoothed log-likelihood ratio between target and source, in thousandths, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(all_source) / (float(s + 1) * float(all_target))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """The document's Gumbel noise in thousandths, the same in every run with this seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32)))


def scored(features: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    shared = features.sparkSession.sparkContext.broadcast(gains)

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        packed = [np.frombuffer(value.as_buffer(), np.uint16) for value in batch.column(2)]
        weights = [int(shared.value[buckets].sum()) for buckets in packed]
        return {"doc_id": batch.column(0), "n_words": batch.column(1), "n_features": [len(b) for b in packed],
                "weight": weights,
                "score": [w + noise(doc_id, seed) for w, doc_id in zip(weights, batch.column(0).to_pylist())]}

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    return features.mapInArrow(by_batch(score, names, [pa.int64()] * 5), ", ".join(f"{name} long" for name in names))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """All ``docs`` (doc_id, text) with n_features, weight, score and, for those drawn, their rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down.  Equal scores go to the
    smaller doc_id, null last.  A null text has no words: its weight is 0 and it isn't drawn.  Repeated rows are
    documents of their own.  Without target texts all gains come from the smoothing alone.
    """
    features = stored(hashed(docs), "features")
    goal = bucket_counts(hashed(target.select(F.lit(None).cast("long").alias("doc_id"), "text")))
    rows = stored(scored(features, bucket_gains(bucket_counts(features), goal), seed), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = rows.where(F.col("n_words") >= least_words).select(*columns)
    drawn = eligible.count() * percent // 100
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = number_versions_spread(eligible, [], parts, version="score", first_tie="doc_id", name="rank")
    rank = F.col("rank").cast("long")
    return (ranked.select(*columns, F.when(rank <= drawn, rank).alias("rank"))
            .unionByName(rows.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` weighed and drawn by their likeness to its ``benchmark`` texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
