"""Byte-level BPE: fast encoding for packing, and encoding and decoding as DuckDB queries inside tasks.

A vocabulary is a text file of base64 tokens with their ranks.  The Spark driver reads it and broadcasts
its content (under 1 MB), so executors need no access to the folder.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.prefix_solver import PrefixSolver
from ledgerline.llm.tables import by_batch, read_table, texts_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One character stands for each byte: the byte's value plus this, which is always a printable letter.
BYTE_LETTERS = 0x100

#: Rounds of merging in one recursive query; a word that needs more goes on in the next query.
ROUNDS = 48

#: A query holds the rows of all its rounds, which longer words would fill memory with.  They are solved by their prefixes.
LONGEST_MERGED = 20_000

#: Characters of text that a task encodes and decodes at once, unless one text is longer.
CHUNK_CHARS = 3_000_000

#: Ids that one query decodes.
DECODED_IDS = 2_000_000

#: Words whose ids a Python worker keeps between batches.
KEPT_WORDS = 1_000_000

# Each word starts as one row per byte, with byte offsets from start to stop.  A round joins neighbouring rows
# to the merge table, finds each word's lowest rank and joins its occurrences from left to right.  Occurrences
# that overlap, as in "aaaa", form chains of which every other one is joined.  Words without a pair to join drop
# out of the recursion, so a word's last round holds its tokens.
MERGE_WORDS_SQL = f"""
WITH RECURSIVE parts(word, start, stop, id, round) AS (
    SELECT word, start, stop, id, 0 FROM letters
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT p.word, p.start, q.start AS second, q.stop, merges.rank
        FROM parts AS p JOIN parts AS q ON q.start = p.stop
        JOIN merges ON merges.pair = p.id * 65536 + q.id
        WHERE p.round < {ROUNDS}
    ), least AS MATERIALIZED (
        SELECT word, min(rank) AS rank FROM pairs GROUP BY word
    ), hits AS MATERIALIZED (
        SELECT pairs.* FROM pairs JOIN least ON least.word = pairs.word AND least.rank = pairs.rank
    ), chained AS MATERIALIZED (
        SELECT * FROM hits WHERE start IN (SELECT second FROM hits) OR second IN (SELECT start FROM hits)
    ), joined AS MATERIALIZED (
        SELECT * FROM hits WHERE start NOT IN (SELECT start FROM chained)
        UNION ALL
        SELECT word, start, second, stop, rank FROM (
            SELECT *, row_number() OVER (PARTITION BY chain ORDER BY start) AS place FROM (
                SELECT *, sum(fresh) OVER (ORDER BY start ROWS UNBOUNDED PRECEDING) AS chain FROM (
                    SELECT *, CASE WHEN lag(second) OVER (ORDER BY start) = start THEN 0 ELSE 1 END AS fresh
                    FROM chained)))
        WHERE place % 2 = 1
    )
    SELECT parts.word, parts.start, coalesce(joined.stop, parts.stop), coalesce(joined.rank, parts.id), round + 1
    FROM parts JOIN least ON least.word = parts.word
    LEFT JOIN joined ON joined.start = parts.start
    WHERE parts.start NOT IN (SELECT second FROM joined))
)
SELECT parts.* FROM parts
JOIN (SELECT word, max(round) AS round FROM parts GROUP BY word) AS last
  ON last.word = parts.word AND last.round = parts.round
ORDER BY start
"""

DECODE_SQL = """
SELECT doc, string_agg(piece, '' ORDER BY pos) AS letters
FROM ids JOIN tokens ON tokens.id = ids.id
GROUP BY doc
"""


def read_ranks(tokenizer_dir: str | None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _parsed(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function from text to its ids (unsigned 32-bit), without special tokens."""
    import tiktoken
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_parsed(ranks), special_tokens={})
    return lambda text: encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")


def _merges(parsed: dict[bytes, int]) -> Iterator[tuple[int, int, int]]:
    """(left, right, both): the two tokens that each longer token is merged from, in order of rank."""
    for token, rank in sorted(parsed.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((parsed.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            yield parsed[parts[0]], parsed[parts[1]], rank


@lru_cache(maxsize=1)
def _solver(ranks: bytes) -> PrefixSolver:
    parsed = _parsed(ranks)
    return PrefixSolver({rank: token for token, rank in parsed.items()}, _merges(parsed))


class WordMerger:
    """Ids of words by recursive DuckDB queries over token positions, and back."""

    def __init__(self, ranks: bytes):
        import duckdb
        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        parsed = _parsed(ranks)
        pairs = [(parsed[token[:k]] * 65536 + parsed[token[k:]], rank) for token, rank in parsed.items()
                 for k in range(1, len(token)) if token[:k] in parsed and token[k:] in parsed]
        self._load("merges", pa.table({"pair": pa.array([pair for pair, _ in pairs], pa.int64()),
                                       "rank": pa.array([rank for _, rank in pairs], pa.int64())}))
        self._load("tokens", pa.table({"id": pa.array(parsed.values(), pa.int64()),
                                       "piece": [_letters(token) for token in parsed]}))
        self.byte_ids = np.array([parsed[bytes([value])] for value in range(256)], np.int64)
        self.words: dict[str, bytes] = {}

    def _load(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def learn(self, words: set[str]) -> None:
        """Work out the ids of ``words`` and keep them."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        listed = [word for word in words if word not in self.words]
        for word in listed:
            if len(word) > LONGEST_MERGED:
                self.words[word] = np.array(_solver(self.ranks).encode(word.encode("utf-8", "replace")), "<u4").tobytes()
        listed = [word for word in listed if len(word) <= LONGEST_MERGED]
        encoded = [word.encode("utf-8", "replace") for word in listed]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        word = np.repeat(np.arange(len(listed)), [len(x) for x in encoded])
        start = np.arange(len(data)) + word  # a gap after each word keeps neighbours apart
        state = pa.table({"word": word, "start": start, "stop": start + 1, "id": self.byte_ids[data]})
        while state.num_rows:
            self.db.register("letters", state)
            word, start, stop, ids, rounds = (np.asarray(c) for c in self.db.execute(MERGE_WORDS_SQL).fetchnumpy().values())
            self.db.unregister("letters")
            done = rounds < ROUNDS
            numbers, found = word[done], ids[done].astype("<u4")
            bounds = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
            for low, high in zip(bounds[:-1], bounds[1:]):
                self.words[listed[numbers[low]]] = found[low:high].tobytes()
            state = pa.table({"word": word[~done], "start": start[~done], "stop": stop[~done], "id": ids[~done]})

    def decode(self, docs: list[np.ndarray]) -> list[bytes]:
        """The bytes that each array of ids stands for."""
        doc = np.repeat(np.arange(len(docs)), [len(ids) for ids in docs])
        ids = np.concatenate([*docs, np.zeros(0, "<u4")]).astype(np.int64)
        letters: list[list[str]] = [[] for _ in docs]
        for at in range(0, len(ids), DECODED_IDS):
            part = slice(at, at + DECODED_IDS)
            self.db.register("ids", pa.table({"doc": doc[part], "pos": np.arange(len(ids[part])), "id": ids[part]}))
            for number, found in self.db.execute(DECODE_SQL).fetchall():
                letters[number].append(found)
            self.db.unregister("ids")
        return [np.frombuffer("".join(parts).encode("utf-16-le"), "<u2").astype(np.uint8).tobytes() for parts in letters]


def _letters(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u2") + BYTE_LETTERS).tobytes().decode("utf-16-le")


@lru_cache(maxsize=1)
def _merger(ranks: bytes) -> WordMerger:
    return WordMerger(ranks)


@lru_cache(maxsize=1)
def _splitter() -> Callable[[str], list[str]]:
    import regex
    return regex.compile(SPLIT_PATTERN).findall


def encode_texts(texts: list[str], ranks: bytes) -> tuple[list[np.ndarray], list[bytes]]:
    """(ids, decoded bytes) of each text.  An empty text has no ids."""
    merger, split = _merger(ranks), _splitter()
    words = [split(text) for text in texts]
    merger.learn(set().union(*words))
    ids = [np.frombuffer(b"".join(map(merger.words.__getitem__, found)), "<u4") for found in words]
    return ids, merger.decode(ids)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        if chunk and chars + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
        chunk.append(text)
        chars += len(text)
    yield chunk


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, and SHA-256 of its ids and of the text decoded from them.

    A null text is empty.  Extra columns are left out; repeated rows give repeated results.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def digests(batch: pa.RecordBatch) -> dict[str, object]:
        rows: list[tuple[int, str, str]] = []
        for texts in _chunks(texts_of(batch)):
            rows += [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())
                     for ids, decoded in zip(*encode_texts(texts, ranks.value))]
        return {"doc_id": batch.column(0), **dict(zip(names[1:], zip(*rows)))}

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        by_batch(digests, names, [pa.int64(), pa.int64(), pa.string(), pa.string()]),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and decoded texts of all documents in ``folder``."""
    return token_digests(read_table(spark, folder, "documents"))
