"""Find personal data: exact patterns, plus spans tagged by a conditional random field over word shapes.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers.  The field
is trained from a small table of labelled lines and adds forms that the patterns miss, such as phone numbers
without a country code and cards with an expiry date after them.  A chain is a line with a digit or an at sign; other lines hold none of these kinds.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.crf import ChainModel, batches, fit, padded
from ledgerline.llm.spans import Span, joined, overlaps
from ledgerline.llm.tables import by_batch, read_table, texts_of

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")

#: Made-up labelled lines that the field is trained from: {kind|text} marks a span.
LABELLED_LINES = """
call {phone|(437) 555-0689} after six
Call us: {phone|(212) 555-0143}.
reach the office at {phone|437-555-0689} today
Tel {phone|212-555-0143}, ask for the desk
fax {phone|437.555.0689} or write
the number {phone|(325) 555 8094} is new
my cell is {phone|325 555 8094}, thanks
ring {phone|+1 (437) 555-0689} or {phone|(437) 555-0690}
ring {phone|+49 30 5550 1234} in the morning
write to {email|jo.81@mail7.example.com} soon
Mail {email|anna@example.org}, please.
server {ip|10.0.12.7} is down
from {ip|192.168.1.20} to {ip|10.1.1.2}
it failed in 2021.{ip|10.0.12.7} was down
we moved rack 512.{ip|192.168.1.20} is back
card {card|4111 1111 1111 1111} expires soon
card {card|4111-1111-1111-1111} on file
paid with {card|4111111111111111} today
card {card|4111 1111 1111 1111} 12/27
Visa {card|4012-8888-8888-1881} 08/2026, thanks
card {card|4111111111111111} 12/27 on file
pay by {card|4111.1111.1111.1111} now
number {card|4012.8888.8888.1881} 03/28
Amex {card|3782 822463 10005} 11/26
on 2021-03-04 at 10:30 we met
version 1.2.3 of 12 March 2019
it costs 12.50 or 1,299.00 in all
order 4637089055 has 3 items
pages 101-108, 325 in all
between 1996 and 2001 there were 555 of them
see section 4.2.1 (page 17) and note 12
ref 2020-555-12 and code A12-555
room 437, floor 12, building 555
| 437 | 555 | 0689 | total
id 46370890554562 in row 8
at 10 (or 12) we had 555 more
scores were 21-15, 21-18 and 22-20
the 437 555 tonnes of 1989
follow @anna on the site
3 @ 12.50 each
x = 3.14159 and y = 2.71828
""".strip().splitlines()

PIECE = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_|\w")
MARKS = "+-().@[]:/,|%$#_"
SHAPES = 16 + len(MARKS) + 2


def shape(piece: str, spaced: bool) -> int:
    """A small number for what a piece looks like: a number's length, a word's case, or which mark it is."""
    if piece[0] in "0123456789":
        base = min(len(piece), 10)
    elif piece.isalpha():
        base = 11 if piece.lower() == "at" else 12 if piece.islower() else 13 if piece.istitle() else 14
    else:
        base = 16 + MARKS.index(piece) if piece in MARKS else 15
    return 1 + 2 * base + spaced


def line_features(line: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Shape features of a line's pieces (own, with neighbours on either side, and both) and their offsets."""
    places = [m.span() for m in PIECE.finditer(line)]
    own = np.array([shape(line[a:b], a > 0 and line[a - 1].isspace()) for a, b in places], np.int64)
    wide = 2 * SHAPES + 2
    around = np.concatenate([[0, 0], own, [0, 0]])
    before, after = around[1:-3], around[3:-1]
    return np.stack([own, wide + before * wide + own, wide + wide ** 2 + own * wide + after,
                     wide + 2 * wide ** 2 + around[:-4] * wide + own,
                     wide + 3 * wide ** 2 + own * wide + around[4:]], axis=1), places


@lru_cache(maxsize=1)
def trained_field() -> ChainModel:
    """The field fitted on LABELLED_LINES; label 0 is ordinary text, then one label per kind."""
    chains, labels = [], []
    for marked in LABELLED_LINES:
        line, spans = "", []
        for part in re.split(r"(\{[^}]*\})", marked):
            if part.startswith("{"):
                kind, part = part[1:-1].split("|")
                spans.append((KINDS.index(kind) + 1, len(line), len(line) + len(part)))
            line += part
        features, places = line_features(line)
        chains.append(features)
        labels.append(np.array([next((k for k, s, e in spans if s <= a < e), 0) for a, _ in places]))
    wide = 2 * SHAPES + 2
    return fit(chains, labels, wide + 4 * wide ** 2, len(KINDS) + 1, rounds=60)


def _passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def pattern_spans(text: str) -> list[Span]:
    """The leftmost matches of each kind's pattern that also pass its check."""
    found: list[Span] = []
    last = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    parts = lambda found: (part.lstrip("0") or "0" for part in found.split("."))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in parts(m[0]))]
    for match in CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return found


def _plausible(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return "." in text and ("@" in text or "at" in text.lower())


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span from its first digit to its last."""
    places = [i for i in range(start, end) if text[i] in "0123456789"] or [start]
    return places[0], places[-1] + 1


def tagged_spans(texts: list[str], field: ChainModel) -> list[list[Span]]:
    """Spans that the field tags in each text, decoded in padded batches of lines."""
    owners, offsets, chains, places = [], [], [], []
    for i, text in enumerate(texts):
        if TELLING.search(text):
            start = 0
            for line in text.split("\n"):
                if TELLING.search(line):
                    features, where = line_features(line)
                    owners.append(i)
                    offsets.append(start)
                    chains.append(features)
                    places.append(where)
                start += len(line) + 1
    found: list[list[Span]] = [[] for _ in texts]
    for chosen in batches(np.array([len(c) for c in chains], np.int64)):
        labels = field.best(*padded([chains[i] for i in chosen]))
        for i, row in zip(chosen, labels):
            row = row[:len(chains[i])]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], row, [0]])))
            for first, last in zip(edges[:-1], edges[1:]):
                if row[first]:
                    a, b = offsets[i] + places[i][first][0], offsets[i] + places[i][last - 1][1]
                    kind = KINDS[row[first] - 1]
                    if kind in ("card", "ip"):  # marks around the number aren't part of it
                        a, b = _trimmed(texts[owners[i]], a, b)
                    if _plausible(kind, texts[owners[i]][a:b]):
                        found[owners[i]].append((kind, a, b))
    return found


def personal_spans(texts: list[str], field: ChainModel) -> list[tuple[list[Span], list[Span]]]:
    """(spans by pattern, further spans by the field) of each text."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, field)):
        base = pattern_spans(text) if TELLING.search(text) else []
        out.append((base, [span for span in tagged if not overlaps(span, base)]))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): counts by kind, a digest of the pattern spans, and all spans.

    A null text is empty; other columns are left out.
    """
    field = docs.sparkSession.sparkContext.broadcast(trained_field())

    def found(batch: pa.RecordBatch) -> dict[str, object]:
        rows = personal_spans(texts_of(batch), field.value)
        counts = {f"n_{kind}": [sum(s[0] == kind for s in base) for base, _ in rows] for kind in KINDS}
        return {"doc_id": batch.column(0), **counts,
                "base_sha256": [hashlib.sha256(joined(base, KINDS).encode()).hexdigest() for base, _ in rows],
                "spans": [joined(base + more, KINDS) for base, more in rows]}

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        by_batch(found, names, [pa.int64()] * 5 + [pa.string()] * 2),
        ", ".join(f"{n} {'string' if n in ('base_sha256', 'spans') else 'long'}" for n in names))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets, as in [email].

    Spans that overlap are replaced as one, named after the one that starts first, or the longer if two start together.
    """
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.  A null text stays null."""
    field = docs.sparkSession.sparkContext.broadcast(trained_field())
    at = docs.columns.index("text")

    def cleaned(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(at).to_pylist()
        found = personal_spans([text or "" for text in texts], field.value)
        out = [text and masked(text, base + more) for text, (base, more) in zip(texts, found)]
        return {name: out if i == at else batch.column(i) for i, name in enumerate(batch.schema.names)}

    types = [None if i != at else pa.string() for i in range(len(docs.columns))]
    return docs.mapInArrow(by_batch(cleaned, docs.columns, types), docs.schema)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of ``folder``."""
    return find_personal_data(read_table(spark, folder, "documents"))
