"""Prefix tokenizer, conversation tree and resampling against plain versions, with small and odd rows."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest

from ledgerline.llm import prefix_tokens, prefix_tree, resampling
from ledgerline.llm.tokens import read_ranks

# Texts made up for the tests: words, scripts, marks, long runs and characters that only some Unicode versions know.
ODD_TEXTS = ["", " ", "  two  blanks ", "a\n\n b\t", "don't we'll I'M", "x" * 40_000, "ab" * 500, "naïve café 日本語 🎉🎉",
             "a <|endoftext|> b<|endoftext|>", "<|endoftext", "\U0001915a中 ͸ ١٢٣ ½", "\0\x7f\xa0 ."]


@pytest.fixture(scope="module")
def encoder():
    return prefix_tokens.PrefixEncoder(read_ranks(None, "byte_bpe_50k.json"))


def _random_texts(count):
    rng = random.Random(8)
    alphabets = ["aeinrst ", "ab", "0123 .,", "the and ing", "\n \t-", "éüñß ao", "中文字 a", "".join(map(chr, range(33, 127)))]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60))) for _ in range(count)]


def test_ids_and_decoded_texts_match_the_tokenizers_library(encoder):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*ODD_TEXTS, *_random_texts(3000), *list(library.get_vocab())[::40]]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected, text[:80]
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_encoding_digests_of_odd_rows(spark, encoder):
    rows = [(1, None, "x"), (2, "", "x"), (3, "two words", "x"), (3, "two words", "x"), (None, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = collections.Counter(map(tuple, prefix_tokens.encoding_digests(docs).collect()))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = collections.Counter()
    for doc_id, text, _ in rows:
        ids = encoder.encode(text or "").tolist()
        expected[doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or "")] += 1
    assert found == expected
    assert prefix_tokens.encoding_digests(docs.limit(0)).count() == 0


def _tree(rows):
    turns = collections.defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv_id: [turn[2:] for turn in sorted(found)] for conv_id, found in turns.items()}
    members = collections.defaultdict(list)
    paths = {}
    for conv_id in sorted(own):
        count = zlib.crc32(str(conv_id).encode()) % 6
        paths[conv_id] = path = (*own.get(conv_id - conv_id % 100, [])[:count], *own[conv_id][count:])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return collections.Counter(
        (found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in found if paths[c] == node).encode()).hexdigest())
        for node, found in members.items())


@pytest.mark.parametrize("shard_bytes", [150, 1 << 20])
def test_conversation_tree_matches_plain_grouping(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(prefix_tree, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    # Made-up chat turns from few distinct texts, so that beginnings repeat; many copies of one conversation.
    rows = [(conv_id, turn, rng.choice(["user", "assistant", None]), rng.choice(["hi", "no", "", None, "日本 🎉"]))
            for conv_id in range(90, 260) for turn in range(rng.randrange(1, 7))]
    rows += [(conv_id, turn, "user", f"copy {turn}") for conv_id in range(300, 420) for turn in range(4)]
    rows += [(500, None, "user", "first"), (500, 1, "user", "b"), (500, 1, "user", "a"), (500, 1, "bot", "c"), (500, 1, "bot", "c"),
             (None, 1, "user", "lost"), *((777, turn, "user", f"t{turn}") for turn in range(300))]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, path string")
    assert collections.Counter(map(tuple, prefix_tree.conversation_tree(table).collect())) == _tree(rows)


def test_no_conversations_have_no_tree(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.conversation_tree(table).collect() == []


def _drawn(docs, target, percent, least_words):
    def features(text):
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    source = collections.Counter(bucket for *_, buckets in found for bucket in buckets)
    goal = collections.Counter(bucket for text in target for bucket in features(text)[1])
    ratio = (source.total() + 10_000) / (goal.total() + 10_000)
    rows = []
    for doc_id, words, buckets in found:
        weight = sum(math.floor(1000 * math.log((goal[b] + 1) * ratio / (source[b] + 1))) for b in buckets)
        part = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2 ** 32))), words))
    order = sorted((-row[3], row[0]) for row in rows if row[4] >= least_words)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(order[:len(order) * percent // 100])}
    return collections.Counter((*row[:4], rank.get(row[0])) for row in rows)


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(6)
    ours, theirs = [f"w{i}" for i in range(200)], [f"Goal{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(theirs if i % 5 == 0 else ours, k=rng.randrange(3, 60)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "... --"), (903, "Ünï çödé, x y日本 " * 10), (904, "long " * 30_000)]
    target = [" ".join(rng.choices(theirs, k=50)) for _ in range(10)] + [None]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, rank string")
    goal = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    rows = resampling.resample(table, goal, percent=10, least_words=10).collect()
    assert collections.Counter(map(tuple, rows)) == _drawn(docs, target, 10, 10)
    drawn = [row["doc_id"] for row in rows if row["rank"]]
    assert sum(doc_id % 5 == 0 for doc_id in drawn) >= 0.9 * len(drawn)


def test_resampling_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    goal = spark.createDataFrame([], "item_id long, text string")
    rows = resampling.resample(docs, goal, percent=100).collect()
    assert sorted(row["rank"] for row in rows) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), goal).collect() == []
