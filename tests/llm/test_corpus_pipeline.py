"""Stages of the corpus pipeline on small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import quality


def test_documents_rated_poor_leave_the_corpus(spark, monkeypatch):
    docs = spark.createDataFrame([(i, i / 10) for i in range(10)], "doc_id long, score double")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(quality, "train_on", lambda *_: None)
    monkeypatch.setattr(quality, "score_documents", lambda docs, _: docs.withColumn("quality_score", F.col("score")))
    kept = corpus_pipeline.drop_poor(spark, docs, "")
    assert sorted(row["doc_id"] for row in kept.collect()) == [5, 6, 7, 8, 9]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(80)]
    text, near, other, third = " ".join(words), " ".join(words[:79]), " ".join(words[::-1]), " ".join(words[::3])
    rows = [(1, text, "a"), (1, text, "a"), (2, near, "a"), (2, other, "a"), (3, other, "a"), (3, third, "a"),
            (3, third, "b"), (None, near, "a"), (None, "only here", "a"), (None, "only here", "a"), (4, None, "a"),
            (4, None, "a"), (5, " ", "a")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    found = sorted(((row["doc_id"], row["text"]) for row in kept.collect()), key=str)
    assert found == sorted([(1, text), (2, other), (3, third), (None, "only here"), (4, None), (4, None), (5, " ")], key=str)
