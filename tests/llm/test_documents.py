"""Text operators against brute force, exact round trips and held-out accuracy, on small and odd rows."""

import base64
import collections
import gzip
import itertools
import random
import zlib

import numpy as np
import pytest

from ledgerline.llm import crf, packing, pii, quality, secrets, similarity, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sketch string"
# Made-up texts for the tests: nulls, blanks, repeats, ties, very long texts, and a column named like an internal one.
WORDS = [f"w{i}" for i in range(300)]


def _texts():
    rng = random.Random(4)
    base = [" ".join(rng.choices(WORDS, k=60)) for _ in range(12)]
    near = [text.replace(text.split()[30], "changed", 1) for text in base[:6]]
    return [None, "", "  \n ", "one", "One", "two words", *base, *near, base[0].upper(), base[1],
            " ".join(rng.choices(WORDS, k=20_000)), "x" * 3000, "日本 🎉 <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 3 else "en", "s", None, "x") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "two words", None, None, None, None)], SCHEMA)


def _components(rows):
    sets = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().lower().split()]
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = collections.defaultdict(list)
    for (doc_id, _), x in zip(sets, label):
        least[x] += [doc_id] if doc_id is not None else []
    return collections.Counter((doc_id, len(s), min(least[x], default=None)) for (doc_id, s), x in zip(sets, label))


@pytest.mark.parametrize("region", [2, 2000])
def test_similar_documents_match_brute_force(docs, monkeypatch, region):
    monkeypatch.setattr(similarity, "REGION_SETS", region)
    found = collections.Counter(map(tuple, similarity.similar_documents(docs).collect()))
    assert found == _components([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_packing_leaves_no_gap_and_loses_no_token(docs):
    encode = tokens.encoder(tokens.read_ranks(None))
    rows = packing.pack_documents(docs).collect()
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert sum(r["length"] for r in rows) == sum(len(encode(r["text"] or "")) + 1 for r in docs.collect())


def test_bins_beat_or_match_plain_greedy_filling():
    counts = dict(collections.Counter(random.Random(1).choices(range(1, 1025), k=5000)))
    plan = packing.plan_bins(counts)
    used = collections.Counter()
    for repeats, lengths in plan:
        assert sum(lengths) <= 1024
        used.update({length: repeats * lengths.count(length) for length in set(lengths)})
    assert used == counts
    assert sum(repeats for repeats, _ in plan) <= 1.02 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_byte_pairs_match_the_reference_encoder_and_decode_exactly(docs):
    ranks, rng = tokens.read_ranks(None), random.Random(2)
    texts = [t or "" for t in _texts()] + ["a" * 500, "=-" * 90, "aaa aaaa aaaaa" * 9,
                                           *("".join(rng.choices("aabbcd ehtn.,!1 \n", k=80)) for _ in range(100))]
    ids, decoded = tokens.encode_texts(texts, ranks)
    encode = tokens.encoder(ranks)
    assert [x.tolist() for x in ids] == [encode(text).tolist() for text in texts]
    assert decoded == [text.encode() for text in texts]
    assert tokens.token_digests(docs).count() == docs.count()


def test_secrets_in_nested_encodings_map_to_their_place():
    plain = "password = hunter2hunter2"  # made up for the test
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(packed.encode()).decode()
    for wrapped in (packed, twice, "password%3Dhunter2hunter2", "\\u0070assword=hunter2hunter2"):
        _, found = secrets.secret_spans(f"see {wrapped} there")
        assert ("assign", 4, 4 + len(wrapped.rstrip("="))) in found or ("assign", 4, 4 + len(wrapped)) in found
    base, _ = secrets.secret_spans("token=short AKIA" + "A" * 12 + " " + "ab12" * 8)
    assert base == [("access", 12, 28), ("hex", 29, 61)]
    assert secrets.secret_spans("") == ([], [])


@pytest.mark.parametrize("text", [  # made up for the test
    "token: abc%2Bdefghijkl", "&#34;password&#34;: &#34;hunter2hunter2", "\\u0022password\\u0022 : \\u0022hunter2hunter2",
    "password%20=%20hunter2%2Bhunter2"])
def test_secrets_with_blanks_between_escaped_keys_and_values(text):
    _, found = secrets.secret_spans(f"é see {text}, there")
    start = text.index("token") if "token" in text else text.index("password")
    assert found == [("assign", 6 + start, 6 + len(text))]


def _in_lines(data, width):
    text = base64.b64encode(data).decode()
    return "\n".join(text[i:i + width] for i in range(0, len(text), width))


def test_secrets_in_repeated_compression_and_wrapped_lines():
    rng = random.Random(3)
    filler = " ".join(rng.choices(WORDS, k=90))
    plain = f"{filler} password = hunter2hunter2 {filler}".encode()  # made up for the test
    packed = gzip.compress(plain)
    for wrapped in (_in_lines(gzip.compress(packed), 10 ** 6), _in_lines(zlib.compress(packed), 76), _in_lines(packed, 64),
                    "".join(f"%{byte:02x}" for byte in packed), "".join(f"\\x{byte:02x}" for byte in packed),
                    repr(packed)[2:-1], _in_lines(_in_lines(packed, 76).encode(), 64)):
        for before in ("see: ", "see:\n", "Attachment\n"):
            _, found = secrets.secret_spans(f"{before}{wrapped}\nThanks to all")
            assert found == [("assign", len(before), len(before) + len(wrapped))]


def test_secrets_across_line_ends_are_found_once():
    for shift in range(70):
        text = _in_lines(b"." * shift + b" token=hunter2hunter2 " + b"." * 200, 64)  # made up for the test
        _, found = secrets.secret_spans(text)
        first, last = (shift + 1) * 4 // 3 // 64, ((shift + 20) * 4 // 3 + 1) // 64
        assert found == [("assign", first * 65, last * 65 + 64)]


def test_secrets_in_large_layers_are_found_in_any_window(monkeypatch):
    monkeypatch.setattr(secrets, "WINDOW_BYTES", 10_000)
    for before in range(0, 60_000, 4_999):
        plain = b"." * before + b" token=hunter2hunter2 " + b"." * 9_000  # made up for the test
        text = base64.b64encode(zlib.compress(plain)).decode()
        assert secrets.secret_spans(text)[1] == [("assign", 0, len(text))]


def test_personal_data_is_found_and_redacted(spark):
    # Numbers and addresses are made up for the test.
    rows = [(1, "call +1 (437) 555-0689 or (437) 555-0690"), (2, "jo.81@mail7.example.com, 10.0.0.7, 300.1.1.1"),
            (3, "card 4111 1111 1111 1111, not 4111 1111 1111 1112"), (4, None), (5, "nothing here in 2021")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    assert (found[1]["n_phone"], found[1]["spans"]) == (1, "phone:5:22,phone:26:40")
    assert (found[2]["n_email"], found[2]["n_ip"], found[3]["n_card"], found[4]["spans"]) == (1, 1, 1, "")
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[1] == "call [phone] or [phone]" and clean[4] is None and clean[5] == rows[4][1]


@pytest.mark.parametrize("text, kind, number", [  # numbers and addresses are made up for the test
    ("card 5500 0000 0000 0004 12/27", "card", "5500 0000 0000 0004"),
    ("paid with 5555-5555-5555-4444 01/30, thanks", "card", "5555-5555-5555-4444"),
    ("paid 5105.1051.0510.5100 today", "card", "5105.1051.0510.5100"),
    ("card 5500 0000 0000 0005 12/27", "card", None),
    ("it was new in 2019.10.1.30.4 is older", "ip", "10.1.30.4"),
    ("it was new in 2019.10.1.300.4 is older", "ip", None)])
def test_cards_and_addresses_beside_other_numbers(text, kind, number):
    [(base, more)] = pii.personal_spans([text], pii.trained_field())
    assert base == []
    assert [(k, text[a:b]) for k, a, b in more] == ([(kind, number)] if number else [])


def test_marginals_equal_those_over_all_labellings():
    rng = np.random.default_rng(0)
    names = [f"f{i}" for i in range(9)]
    model = crf.ChainModel(rng.normal(size=(toxicity.PLACES + 9, 2)), rng.normal(size=(2, 2)))
    tokens = [tuple(rng.choice([*names, "unseen"], toxicity.PLACES)) for _ in range(7)]
    found = toxicity.Field({name: toxicity.PLACES + i for i, name in enumerate(names)}, model)
    scores = model.emission[found.features(tokens)].sum(axis=1)
    total = np.zeros((7, 2))
    for labels in itertools.product((0, 1), repeat=7):
        weight = np.exp(sum(scores[i, label] for i, label in enumerate(labels))
                        + sum(model.step[pair] for pair in itertools.pairwise(labels)))
        total[range(7), labels] += weight
    assert np.allclose(total[:, 1] / total.sum(axis=1), found.chances(tokens))


def test_the_next_word_decides_whether_a_word_is_toxic():
    rng = random.Random(3)

    def text(after, times=2):  # made-up words; "vilest" is toxic before "person" and harmless before "weather"
        words = ["".join(rng.choices("aeiorstln", k=6)) for _ in range(60)]
        for at in rng.sample(range(0, 58, 3), times):
            words[at:at + 2] = ["vilest", after]
        return " ".join(words)

    truth = [int(i % 4 == 0) for i in range(400)]
    texts = [text("person") if label else text("weather", 2 * (i % 8 == 1)) for i, label in enumerate(truth)]
    model = toxicity.train(texts, truth)

    def chances(after):
        found = [(made, model.spans(made)[1]) for made in (text(after) for _ in range(20))]
        return [chance for made, spans in found for start, end, chance in spans if made[start:end] == "vilest"]

    assert len(chances("person")) == 40 and min(chances("person")) > 0.5 > max(chances("weather"))


def _labelled(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):  # made-up words; "vile..." marks the toxic texts
        words = ["".join(rng.choices("aeiorst", k=6)) for _ in range(50)]
        toxic = i % 5 == 0
        if toxic:
            words[5:8] = [f"vile{rng.choice('abc')}", "plain", f"vile{rng.choice('abc')}"]
        good = i % 4 > 0
        rows.append((i, (" " if good else "## !! ").join(words), "en", "s", toxic, good))
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, lang string, source string")
    return docs, spark.createDataFrame([(r[0], int(r[5]), int(r[4])) for r in rows], "doc_id long, quality int, toxic int")


def test_toxicity_and_quality_on_held_out_documents(spark, docs):
    texts, labels = _labelled(spark)
    model = toxicity.train_on(texts, labels)
    scored = toxicity.score_documents(texts, model).collect()
    aside = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert np.mean([r["toxic"] == (r["doc_id"] % 5 == 0) for r in aside]) > 0.95
    odd = toxicity.score_documents(docs.withColumnRenamed("sketch", "toxic_score"), model)
    assert odd.count() == docs.count() and odd.columns.count("toxic_score") == 1
    known = labels.where("doc_id % 7 > 0")
    rated = quality.score_documents(texts, quality.train_on(texts, known)).where("doc_id % 7 = 0").collect()
    assert np.mean([(r["quality_score"] > 0.5) == (r["doc_id"] % 4 > 0) for r in rated]) > 0.9


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert similarity.similar_documents(none).isEmpty() and packing.pack_documents(none).isEmpty()
    assert toxicity.score_documents(none, toxicity.train_on(none, labels)).isEmpty()
    assert quality.score_documents(docs, quality.train_on(docs, labels)).count() == docs.count()


def test_toxic_words_late_in_long_texts_train_the_field():
    rng = random.Random(5)

    def text(toxic):  # made-up words; "vile..." marks the toxic texts, after 450 others
        words = ["".join(rng.choices("aeiorstln", k=6)) for _ in range(500)]
        if toxic:
            words[450:453] = [f"vile{rng.choice('abc')}" for _ in range(3)]
        return " ".join(words)

    truth = [int(i % 4 == 0) for i in range(160)]
    model = toxicity.train([text(label) for label in truth], truth)
    found = [chance for _ in range(10) for _, _, chance in model.spans(text(1))[1]]
    assert len(found) >= 30 and np.median(found) > 0.9


def test_rare_toxic_words_decide_long_texts():
    rng = random.Random(11)

    def text(toxic):  # made-up words; "vile..." marks the toxic texts, once or twice in 300 words
        words = ["".join(rng.choices("aeiorstln", k=6)) for _ in range(300)]
        for _ in range(2 if toxic else 0):
            words[rng.randrange(300)] = f"vile{rng.choice('abcd')}"
        return " ".join(words)

    truth = [int(i % 8 == 0) for i in range(320)]
    model = toxicity.train([text(label) for label in truth], truth)
    assert all(model.score(model.spans(text(1))[0]) >= 0.3 for _ in range(20))
    assert all(model.score(model.spans(text(0))[0]) < 0.3 for _ in range(50))
