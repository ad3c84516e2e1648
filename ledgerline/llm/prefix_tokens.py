"""Byte-level BPE by dynamic programming over the prefixes of each word, for vocabularies in tokenizers' JSON form.

Texts are split into words as the tokenizers library splits them, and each new word is solved by ``PrefixSolver``.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.prefix_solver import PrefixSolver
from ledgerline.llm.tables import by_batch, read_table, texts_of
from ledgerline.llm.tokens import SPLIT_PATTERN, read_ranks

#: Words whose ids a Python worker keeps; words longer than KEPT_CHARS are encoded each time.
KEPT_WORDS = 1_000_000
KEPT_CHARS = 64

#: Character classes of the split pattern.
CLASSES = (r"\p{L}", r"\p{N}", r"\s")


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a vocabulary file stands for.

    Printable Latin-1 characters stand for themselves.  The other bytes, in order, have the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {chr(0x100 + i): value for i, value in enumerate(hidden)}


@lru_cache(maxsize=1)
def _disputed() -> frozenset[str]:
    """Characters whose class differs between the regex module and the tokenizers library.

    The two know different versions of Unicode, so recently added characters can be a letter for only one of them.
    """
    import regex
    from tokenizers import Regex, pre_tokenizers
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    differs = np.zeros(len(every) + 1, np.int64)
    for name in CLASSES:
        runs = pre_tokenizers.Split(Regex(name + "+"), "removed", invert=True).pre_tokenize_str(every)
        for found in ([span for _, span in runs], [m.span() for m in regex.finditer(name + "+", every)]):
            edges = np.zeros(len(every) + 1, np.int64)
            for start, end in found:
                edges[start] += 1
                edges[end] -= 1
            differs ^= np.cumsum(edges) << CLASSES.index(name)
    return frozenset(every[i] for i in np.flatnonzero(differs[:-1]))


class PrefixEncoder:
    """Ids of texts and back, as the tokenizers library gives them for the vocabulary in ``content``."""

    def __init__(self, content: bytes):
        import regex
        from tokenizers import pre_tokenizers
        spec = json.loads(content)
        model, marks = spec["model"], spec["added_tokens"]
        shape = {name: spec["pre_tokenizer"].get(name) for name in ("type", "add_prefix_space", "use_regex")}
        if (spec["normalizer"] or shape != {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
                or any(mark["single_word"] or mark["lstrip"] or mark["rstrip"] for mark in marks)):
            raise ValueError("only plain byte-level vocabularies are supported")
        letters = _byte_of_letter()
        self.tokens = {number: bytes(map(letters.__getitem__, text)) for text, number in model["vocab"].items()}
        self.marks = {mark["content"]: mark["id"] for mark in marks}
        self.tokens |= {number: text.encode() for text, number in self.marks.items()}
        self.decimals = {number: str(number) for number in self.tokens}

        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.solver = PrefixSolver(self.tokens, (tuple(map(model["vocab"].__getitem__, (left, right, left + right)))
                                                 for left, right in merges))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.exact_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self.mark = re.compile("|".join(map(re.escape, sorted(self.marks, key=len, reverse=True)))) if marks else None
        self.words: dict[str, bytes] = {}

    def _learned(self, word: str) -> bytes:
        ids = np.array(self.solver.encode(word.encode("utf-8", "replace")), "<u4").tobytes()
        if len(word) <= KEPT_CHARS:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def _plain(self, text: str) -> Iterable[bytes]:
        """The ids of each word of a text without marks."""
        known = self.words.get
        words = self.split(text) if text.isascii() or _disputed().isdisjoint(text) else (
            text[start:end] for _, (start, end) in self.exact_split(text))
        return [known(word) or self._learned(word) for word in words]

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``; a mark such as <|endoftext|> in it has its own id."""
        found, at = [], 0
        for match in self.mark.finditer(text) if self.mark else ():
            found += [*self._plain(text[at:match.start()]), self.marks[match[0]].to_bytes(4, "little")]
            at = match.end()
        found += self._plain(text[at:] if at else text)
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_of(content: bytes) -> PrefixEncoder:
    return PrefixEncoder(content)


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """Per document: number of ids, SHA-256 of its comma-joined decimal ids, and of the text decoded from them.

    A null text is empty and has no ids.  Extra columns are left out; repeated rows give repeated results.
    ``tokenizer_dir`` is the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir, name))

    def digests(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = encoder_of(content.value)
        rows: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts_of(batch):
            ids = encoder.encode(text).tolist()
            rows["n_tokens"].append(len(ids))
            rows["ids_sha256"].append(hashlib.sha256(",".join(map(encoder.decimals.__getitem__, ids)).encode()).hexdigest())
            rows["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return {"doc_id": batch.column(0), **rows}

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        by_batch(digests, names, [pa.int64(), pa.int64(), pa.string(), pa.string()]),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and decoded texts of all documents in ``folder``."""
    return encoding_digests(read_table(spark, folder, "documents"))
