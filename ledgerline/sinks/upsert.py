"""Upserts into warehouse tables, used by the streaming jobs' micro-batches.

Without a transactional table format, an upsert is a replace: the table's
rows whose key is not in the update, plus the update, written to a fresh
version folder that the table is then repointed to.  A micro-batch that is
replayed after a failure produces the same table again, so the sink is
idempotent and the stream's checkpoint gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.versions import latest_per_key
from ledgerline.sinks.tables import create_table, replace_table, table_exists


def upsert_by_key(spark: SparkSession, name: str, updates: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Rows of ``updates`` replace the table's rows with the same key; other rows stay."""
    if not table_exists(spark, name):
        create_table(spark, name, updates, folder)
        return
    current = spark.table(name)
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    replace_table(spark, name, kept.unionByName(updates.select(*current.columns)), folder)


def upsert_newest(spark: SparkSession, name: str, updates: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Merge ``updates`` into the table keeping the newest version per key (late rows never win)."""
    if not table_exists(spark, name):
        create_table(spark, name, latest_per_key(updates, list(keys)), folder)
        return
    current = spark.table(name)
    touched = current.join(updates.select(*keys).distinct(), list(keys), "left_semi")
    untouched = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    merged = latest_per_key(touched.unionByName(updates.select(*current.columns)), list(keys))
    replace_table(spark, name, untouched.unionByName(merged), folder)
