"""Tag toxic spans with a conditional random field and score whole documents from its marginals.

Training takes a bounded sample of labelled documents of any length, without near copies.  It counts how often
words, and the word beginnings that inflected forms share, occur in toxic and in clean documents.  Words that go with
toxic documents are telling: they, and the stretches of other words between them, form the chain that the field tags.
It sees each telling word itself, how it begins, its shape, the words beside it and its counts, less what its own
document adds to them.  So a word can be toxic beside one neighbour and clean beside another.  Only the text enters a
score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.crf import ChainModel, fit
from ledgerline.llm.shingles import shingle_sets
from ledgerline.llm.tables import read_table, texts_of

#: Labelled documents that the model is fitted on: at most so many toxic ones and four times as many clean ones.
TRAINING_TOXIC = 2000

#: Features of a token, texts of the sample that must hold one for it to get a weight, and times the words are labelled.
PLACES, FEATURE_TEXTS, LABELLINGS = 6, 3, 2

BEGINNINGS = (5, 6)
WORD = re.compile(r"[^\W\d_]+")

#: Evidence is a likelihood ratio, in levels of EVIDENCE_STEP above what chance gives among all words tried.
LEAST_EVIDENCE, EVIDENCE_STEP, LEVELS = 8.0, 4.0, 16

KEPT_WORDS = 1_000_000


def _keys(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def words_of(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text)]


def without_copies(texts: list[str]) -> list[int]:
    """Numbers of the texts that share none of their four smallest shingle hashes with an earlier text."""
    seen, kept = set(), []
    for i, hashes in enumerate(shingle_sets(texts)):
        smallest = set(hashes[:4].tolist())
        if smallest and not smallest & seen:
            kept.append(i)
        seen |= smallest
    return kept


@dataclass
class Evidence:
    """Toxic and clean sample documents by word or beginning, the share of toxic ones, and the least ratio that counts."""
    counts: dict[str, tuple[int, int]]
    share: float
    least: float

    def level(self, word: str, toxic: int = 0, clean: int = 0) -> int:
        """How strongly a word goes with toxic documents, not counting ``toxic`` and ``clean`` documents."""
        best = 0.0
        for key in _keys(word):
            if key in self.counts:
                hits, misses = self.counts[key]
                hits, misses = hits - toxic, max(0, misses - clean)
                if hits > (hits + misses) * self.share:
                    rate = hits / (hits + misses)
                    ratio = hits * log(rate / self.share)
                    if misses:
                        ratio += misses * log((1 - rate) / (1 - self.share))
                    best = max(best, 2 * ratio)
        return 0 if best < self.least else min(LEVELS - 1, 1 + int((best - self.least) / EVIDENCE_STEP))


def evidence(texts: list[str], toxic: list[int]) -> Evidence:
    """Counts of the words and beginnings that occur in at least three toxic texts."""
    hits: Counter = Counter()
    for text, label in zip(texts, toxic):
        if label:
            hits.update({key for word in set(words_of(text)) for key in _keys(word)})
    misses = dict.fromkeys((key for key, count in hits.items() if count > 2), 0)
    for text, label in zip(texts, toxic):
        if not label:
            for key in {key for word in set(words_of(text)) for key in _keys(word) if key in misses}:
                misses[key] += 1
    share = min(0.9, max(1, sum(toxic)) / max(2, len(toxic)))
    return Evidence({key: (hits[key], count) for key, count in misses.items()
                     if hits[key] > share * (hits[key] + count)}, share,
                    max(LEAST_EVIDENCE, 2 * log(len(hits) + 1) - 6))


@dataclass
class Field:
    """A conditional random field over the telling words of a text, and one token for each stretch of other words."""
    ids: dict[str, int]
    chain: ChainModel

    def features(self, tokens: list[tuple[str, ...]]) -> np.ndarray:
        """The number of each feature; features that the sample didn't repeat share one number for each place."""
        return np.array([[self.ids.get(name, place) for place, name in enumerate(token)] for token in tokens], np.int64)

    def chances(self, tokens: list[tuple[str, ...]]) -> np.ndarray:
        """Marginal chance of the toxic label for every token, by forward-backward."""
        found, _ = self.chain.marginals(self.features(tokens)[None], np.ones((1, len(tokens)), bool))
        return found[0, :, 1]


def describe(words: list[str], levels: list[int]) -> tuple[list[tuple[str, ...]], list[int]]:
    """(features of each token, position of its word or -1 for a stretch of words without evidence)."""
    tokens, at, last = [], [], -1
    for i in (i for i, level in enumerate(levels) if level):
        if i > last + 1:
            tokens.append((f"gap={min(4, (i - last - 1).bit_length())}",) + ("",) * (PLACES - 1))
            at.append(-1)
        word = words[i]
        shape = "upper" if word.isupper() and len(word) > 1 else "title" if word[:1].isupper() else "lower"
        before, after = words[i - 1] if i else "^", words[i + 1] if i + 1 < len(words) else "$"
        tokens.append((f"level={levels[i]}", f"word={word.lower()}", f"start={word[:5].lower()}",
                       f"shape={shape}{min(12, len(word)) // 4}", f"before={before.lower()}", f"after={after.lower()}"))
        at.append(i)
        last = i
    return tokens, at


def fit_field(chains: list[list[tuple[str, ...]]], toxic: list[int]) -> Field:
    """Fit the field on the tokens of labelled texts.

    Labels are known for texts, not for words.  At first every telling word of a toxic text counts as toxic.  Then
    the field itself decides: words that it finds clean among their neighbours lose the label, but each toxic text
    keeps its likeliest one.
    """
    seen = Counter(name for tokens in chains for name in {name for token in tokens for name in token if name})
    names = sorted(name for name, texts in seen.items() if texts >= FEATURE_TEXTS)
    model = Field({name: PLACES + i for i, name in enumerate(names)},
                  ChainModel(np.zeros((PLACES + len(names), 2)), np.zeros((2, 2))))
    chosen = [i for i, tokens in enumerate(chains) if tokens]
    if not chosen:
        return model
    rows = [model.features(chains[i]) for i in chosen]
    words = [np.array([len(token[1]) > 0 for token in chains[i]]) for i in chosen]
    labels = [(is_word & (toxic[i] == 1)).astype(np.int64) for i, is_word in zip(chosen, words)]
    penalty = 1 / sum(map(len, rows))
    for _ in range(LABELLINGS):
        model.chain = fit(rows, labels, PLACES + len(names), 2, rounds=60, penalty=penalty)
        for k, i in enumerate(chosen):
            if toxic[i]:
                chances = np.where(words[k], model.chances(chains[i]), 0)
                labels[k] = ((chances >= 0.5) | (chances == chances.max())).astype(np.int64)
    return model


@dataclass
class ToxicityModel:
    evidence: Evidence
    field: Field
    slope: float = 1.0
    offset: float = 0.0
    kept: dict[str, int] = field(default_factory=dict)

    def level(self, word: str) -> int:
        """A word's evidence as a small number; 0 for a word that says nothing."""
        level = self.kept.get(word)
        if level is None:
            if len(self.kept) > KEPT_WORDS:
                self.kept.clear()
            level = self.kept[word] = self.evidence.level(word.lower())
        return level

    def spans(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """(summed log of the chance of no toxic word, [(start, end, chance)] of the telling words)."""
        words = WORD.findall(text)
        levels = list(map(self.level, words))
        if not any(levels):
            return 0.0, []
        tokens, at = describe(words, levels)
        chances = self.field.chances(tokens)
        where = [m.span() for m in WORD.finditer(text)]
        return clean_chance(chances, at), [(*where[i], float(p)) for i, p in zip(at, chances) if i >= 0]

    def score(self, clean: float) -> float:
        """Chance, from 0 to 1, that a document is labelled toxic, from its log chance of no toxic word."""
        return 1 / (1 + exp(-(self.slope * min(10.0, -clean) + self.offset)))


def clean_chance(chances: np.ndarray, at: list[int]) -> float:
    """Log chance that no word is toxic."""
    return float(np.log1p(-np.minimum(chances[np.array(at) >= 0], 1 - 1e-9)).sum())


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """A model from labelled texts.  Without toxic texts every document gets a low score.

    The scores are calibrated on texts that the field at hand wasn't fitted on: each half is judged by the other's.
    """
    kept = without_copies(texts)
    texts, toxic = [texts[i] for i in kept], [toxic[i] for i in kept]
    found = evidence(texts, toxic)
    chains = []
    for text, label in zip(texts, toxic):
        words = WORD.findall(text)
        known = {word: found.level(word.lower(), toxic=label, clean=1 - label) for word in set(words)}
        chains.append(describe(words, [known[word] for word in words]))
    signals = np.zeros(len(texts))
    for half in (0, 1):
        # labels alternate within each half, so both hold toxic texts
        order = sorted(range(len(texts)), key=lambda i: toxic[i])
        judge = fit_field([chains[i][0] for i in order[half::2]], [toxic[i] for i in order[half::2]])
        for i in order[1 - half::2]:
            tokens, at = chains[i]
            signals[i] = min(10.0, -clean_chance(judge.chances(tokens), at)) if tokens else 0.0
    model = ToxicityModel(found, fit_field([tokens for tokens, _ in chains], toxic))
    model.slope, model.offset = calibrate(signals, np.array(toxic, float))
    return model


def calibrate(signals: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from signals to the chance of a label, slightly pulled to (1, -3)."""
    weights, prior = np.array([1.0, -3.0]), np.array([1.0, -3.0])
    x = np.stack([signals, np.ones(len(signals))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (truth - p) - 0.1 * (weights - prior)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        weights = np.clip(weights, [0.05, -20], [20, 8])
    return float(weights[0]), float(weights[1])


def held_out(doc_id: str = "doc_id"):
    """Documents kept for measuring the model: a fixed quarter by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that aren't held out."""
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("toxic = 1").orderBy(*order).limit(TRAINING_TOXIC)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(4 * TRAINING_TOXIC)))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda row: row["doc_id"])
    return train([row["text"] for row in rows], [int(row["toxic"]) for row in rows])


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with toxic_score, toxic (0 or 1) and toxic_spans (start, end, chance of the telling words).

    Null and empty texts hold no telling word and get the lowest score.  Offsets count characters.
    Columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxic_score", "toxic", "toxic_spans")
    at = docs.columns.index("text")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, spans = [], []
            for text in texts_of(batch, batch.schema.names[at]):
                clean, found = model.spans(text)
                scores.append(model.score(clean))
                spans.append([{"start": s, "end": e, "chance": p} for s, e, p in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array([int(x >= threshold) for x in scores], pa.int32()),
                 pa.array(spans, pa.list_(span))],
                names=[*batch.schema.names, "toxic_score", "toxic", "toxic_spans"])

    schema = docs.withColumns({
        "toxic_score": F.lit(0.0), "toxic": F.lit(0),
        "toxic_spans": F.lit(None).cast("array<struct<start:long,end:long,chance:double>>")}).schema
    return docs.mapInArrow(scored, schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents in ``folder``, by a model fitted on its labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_on(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("toxic_score").alias("score"),
        F.col("toxic").alias("predicted"), F.col("toxic_spans").alias("spans"))
