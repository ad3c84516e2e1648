"""Score document quality by co-training two classifiers with separate views.

One classifier sees the text's content (words, letter case, symbols, repetition), the other its metadata
(language, source, length, layout).  Both start from a bounded sample of labelled documents.  In each round each
labels the unlabelled sample documents it is surest of, and the other learns from them.  At the end both scores
are calibrated on labelled documents kept aside and combined, and every document is scored whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

#: Documents of each label, and without labels, that the classifiers are fitted on.
TRAINING_LABELLED = 3000
TRAINING_UNLABELLED = 4000
ROUNDS = 5

#: Share of the unlabelled sample that a classifier labels for the other in a round.
TAUGHT = 0.05

#: Documents that score less are of poor quality.
LEAST_QUALITY = 0.5

SYMBOLS = "#%&*$!|=+@<>{}"
LANGUAGES, SOURCES = 8, 32


def content_view(text: str) -> list[float]:
    """What the words of a text look like; all zero but the first value for a blank text."""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * 8
    letters = sum(map(len, words))
    upper = sum(word.isupper() and len(word) > 1 for word in words) / len(words)
    symbols = sum(text.count(symbol) for symbol in SYMBOLS) / len(words)
    lines = text.split("\n")
    return [0.0, len(set(words)) / len(words) ** 0.8, letters / len(words) / 10, upper, min(symbols, 5.0),
            text.count(",") / len(words), text.count(".") / len(words), len(set(lines)) / len(lines),
            float(len(set(words)) < 0.3 * len(words))]


def metadata_view(text: str, lang: str | None, source: str | None) -> list[float]:
    """Language and source (hashed), and the length and layout of a document."""
    row = [0.0] * (LANGUAGES + SOURCES)
    row[zlib.crc32((lang or "").encode()) % LANGUAGES] = 1.0
    row[LANGUAGES + zlib.crc32((source or "").encode()) % SOURCES] = 1.0
    lines = text.count("\n") + 1
    return [*row, np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10,
            float(len(text) < 200), float(len(text) > 20_000)]


@dataclass
class Logistic:
    """A logistic classifier on standardised features."""
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, truth: np.ndarray, penalty: float = 1.0) -> Logistic:
        middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        x = np.column_stack([(rows - middle) / spread, np.ones(len(rows))])
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
            weights = weights + np.linalg.solve(bend, x.T @ (truth - p) - penalty * weights)
        return cls(middle, spread, weights)

    def signal(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((np.clip((rows - self.middle) / self.spread, -8, 8)) @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    content: Logistic
    metadata: Logistic
    combined: Logistic

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        signals = np.column_stack([self.content.signal(content), self.metadata.signal(metadata)])
        return 1 / (1 + np.exp(-self.combined.signal(signals)))


def co_train(views: tuple[np.ndarray, np.ndarray], truth: np.ndarray) -> QualityModel:
    """Fit both classifiers; ``truth`` is 1, 0, or -1 for a document without a label.

    Without labels of both kinds every document gets the same score.
    """
    known = np.flatnonzero(truth >= 0)
    aside, known = known[::3], np.setdiff1d(known, known[::3])
    free = np.flatnonzero(truth < 0)
    taught = [dict.fromkeys([], 0.0), dict.fromkeys([], 0.0)]

    def learn(view: int) -> Logistic:
        extra = np.array(list(taught[view]), np.int64)
        rows = np.concatenate([known, extra])
        return Logistic.fit(views[view][rows], np.concatenate([truth[known], list(taught[view].values())]).astype(float))

    models = [learn(0), learn(1)]
    share = truth[known].mean() if len(known) else 0.5
    for _ in range(ROUNDS if len(free) else 0):
        for view in (0, 1):
            order = free[np.argsort(models[view].signal(views[view][free]))]
            low, high = (int(np.ceil(TAUGHT * part * len(free))) for part in (1 - share, share))
            for rows, label in ((order[:low], 0.0), (order[len(order) - high:], 1.0)):
                signal = models[view].signal(views[view][rows])
                taught[1 - view].update({int(i): label for i, s in zip(rows, signal) if (s > 0) == bool(label) and abs(s) > 2})
        models = [learn(0), learn(1)]
    signals = np.column_stack([models[v].signal(views[v][aside]) for v in (0, 1)])
    return QualityModel(*models, Logistic.fit(signals, truth[aside].astype(float)))


def _views(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = [text or "" for text in frame["text"]]
    return (np.array([content_view(text) for text in texts]),
            np.array([metadata_view(*row) for row in zip(texts, frame["lang"], frame["source"])]))


def train_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on bounded samples of labelled and unlabelled documents, whose features alone reach the driver."""
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").cast("int").alias("truth")))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = ids.join(known, "doc_id", "left_anti").orderBy(*order).limit(TRAINING_UNLABELLED).withColumn("truth", F.lit(-1))
    for label in (0, 1):
        chosen = chosen.unionByName(known.where(F.col("truth") == label).orderBy(*order).limit(TRAINING_LABELLED))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            content, metadata = _views(frame)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "truth": frame["truth"], "content": list(content),
                                "metadata": list(metadata)})

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
            .join(F.broadcast(chosen), "doc_id")
            .mapInPandas(features, "doc_id long, truth int, content array<double>, metadata array<double>").collect())
    rows.sort(key=lambda row: zlib.crc32(str(row["doc_id"]).encode()))
    if len({row["truth"] for row in rows} - {-1}) < 2:
        rows = []
    width = len(content_view("")), len(metadata_view("", None, None))
    views = tuple(np.array([row[name] for row in rows]).reshape(-1, n) if rows else np.zeros((6, n))
                  for name, n in zip(("content", "metadata"), width))
    return co_train(views, np.array([row["truth"] for row in rows]) if rows else np.array([1, 1, 1, 1, 1, 1]))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with quality_score: the chance, from 0 to 1, that a document is of good quality.

    Null and blank texts are scored as such.  A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(*_views(pd.DataFrame({"text": text, "lang": lang, "source": source}))))

    return docs.withColumn("quality_score", score("text", "lang", "source"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents in ``folder``, by classifiers fitted on its labels."""
    docs = read_table(spark, folder, "documents")
    model = train_on(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select("doc_id", F.col("quality_score").alias("score"),
                                               (F.col("quality_score") >= LEAST_QUALITY).cast("int").alias("predicted"))
