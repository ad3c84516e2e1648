"""Texts that used to be too deep or too long, and redaction of overlapping spans.  All texts here are made up."""

import random

import pytest

from ledgerline.llm import pii, secrets, tokens


@pytest.mark.parametrize("text", [
    "password%" + "25" * 3000 + "3Dhunter2hunter2", "password\\u005c" + "u005c" * 2000 + "u003dhunter2hunter2",
    "password&#38;" + "#38;" * 2000 + "#61;hunter2hunter2", "password%" + "25" * 200_000 + "3Dhunter2hunter2"])
def test_secrets_behind_thousands_of_escapes(text):
    _, found = secrets.secret_spans(f"é {text}, there")
    assert ("assign", 2, 2 + len(text)) in found


def test_words_of_any_length_have_the_ids_of_the_tiktoken_library(monkeypatch):
    ranks = tokens.read_ranks(None)
    encode = tokens.encoder(ranks)
    words = ["".join(random.Random(1).choices("aeinrstlo", k=30_000)), "x" * 3_000_000]
    monkeypatch.setattr(tokens, "DECODED_IDS", 1000)
    ids, decoded = tokens.encode_texts([words[0], "a b", "", words[0] + " end"], ranks)
    assert [found.tolist() for found in ids] == [encode(text).tolist() for text in (words[0], "a b", "", words[0] + " end")]
    assert decoded == [words[0].encode(), b"a b", b"", f"{words[0]} end".encode()]
    monkeypatch.undo()
    assert tokens.encode_texts(words[1:], ranks)[1] == [words[1].encode()]


def test_addresses_with_long_runs_of_zeros():
    assert pii.pattern_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    assert pii.pattern_spans("1.2.3." + "0" * 5000 + "256") == []


def test_no_character_of_a_span_survives_redaction():
    [(base, more)] = pii.personal_spans(["call +33.1.23.45.67.89 now"], pii.trained_field())
    assert pii.masked("call +33.1.23.45.67.89 now", base + more) == "call [phone] now"
    rng = random.Random(5)
    text = "".join(chr(0x4E00 + i) for i in range(60))
    for _ in range(300):
        starts = [rng.randrange(60) for _ in range(rng.randrange(6))]
        spans = [(rng.choice(pii.KINDS), start, rng.randrange(start + 1, 61)) for start in starts]
        hidden = {i for _, start, end in spans for i in range(start, end)}
        kept = "".join(c for c in pii.masked(text, spans) if c >= "一")
        assert kept == "".join(c for i, c in enumerate(text) if i not in hidden)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for function in (secrets.find_secrets, tokens.token_digests, pii.find_personal_data, pii.redact):
        assert function(docs).collect() == []
