"""Prepare the documents of a corpus for training: clean, deduplicate, redact and pack them.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet into the shared folder and hands the next stage what it reads back.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import packing, pii, quality, similarity, toxicity
from ledgerline.llm.tables import read_table
from ledgerline.session import stored

#: Documents with a toxicity of this much or more go.
MOST_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the corpus's labels, doesn't reject."""
    model = toxicity.train_on(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model, MOST_TOXICITY).where("toxic = 0").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained quality classifiers don't reject."""
    model = quality.train_on(docs, read_table(spark, folder, "labels"))
    return quality.score_documents(docs, model).where(F.col("quality_score") >= quality.LEAST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.  Blank documents stay."""
    return similarity.without_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    redacted = pii.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
