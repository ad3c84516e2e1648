"""Jobs of the load itself: extract, conform, pivots, compaction, window and version reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.versions import number_versions_spread
from ledgerline.plans import defaults as D
from ledgerline.plans.conform import conform_order_lines
from ledgerline.plans.extract import extract_order_lines, item_attributes, order_attributes, product_categories
from ledgerline.plans.quality import compact_lines
from ledgerline.plans.sync import compact_table, resolve_window
from ledgerline.schema import STORE_LINE_KEY
from ledgerline.session import fresh_database_name, fresh_folder
from ledgerline.sinks.tables import ensure_database, qualified, register_table
from ledgerline.sources.tables import read_loaded_lines, read_shop_tables, table_path


def order_lines_extract(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                        end=D.BACKFILL_END) -> DataFrame:
    """Raw (uncast) order lines of orders dated in [start, end]."""
    return extract_order_lines(read_shop_tables(spark, source_dir), start, end)


def order_lines_conform(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END,
                        env: str = D.DEFAULT_ENV, batched_at: dt.datetime = D.DEFAULT_BATCH_TIME) -> DataFrame:
    """The window's order lines in the 39-column load schema, stamped with store and batch time."""
    tables = read_shop_tables(spark, source_dir)
    return conform_order_lines(extract_order_lines(tables, start, end), env, batched_at)


def pivot_order_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every post with attribute rows as one wide row of its 26 order attributes and decoded status."""
    return order_attributes(read_shop_tables(spark, source_dir))


def pivot_item_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order item with attribute rows, with product, variation, quantity and line total as text."""
    return item_attributes(read_shop_tables(spark, source_dir)).select(
        "order_id", "order_item_id", "order_item_name", "order_item_type",
        "_product_id", "_variation_id", "_qty", "_line_total")


def ordered_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names of every product some shop order contains, any date."""
    return product_categories(read_shop_tables(spark, source_dir))


def number_line_versions(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Every loaded row with its version number within its (store, order, item), newest first.

    Numbered with ``number_versions_spread``, so a line key holding a large
    share of the rows is still numbered by many tasks.
    """
    lines = read_loaded_lines(spark, source_dir)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return number_versions_spread(lines, list(STORE_LINE_KEY), parts)


def latest_loaded_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each (store, order, item) of the loaded table (no table is changed)."""
    return compact_lines(read_loaded_lines(spark, source_dir))


def compact_loaded_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the loaded order-line table in place of its catalog entry and return its new content.

    The loaded table is registered as an external table over its folder (no
    copy); the compacted version is written to a fresh folder under the shared
    checkpoint folder and the table is repointed there.  The original files
    are never touched.
    """
    database = fresh_database_name("compact")
    folder = fresh_folder(spark, "compact")
    ensure_database(spark, database, folder)
    name = qualified(database, "loaded_lines")
    register_table(spark, name, table_path(source_dir, "loaded_lines"))
    compact_table(spark, name, STORE_LINE_KEY, folder=f"{folder}/loaded_lines")
    return spark.table(name)


def resolve_sync_window(spark: SparkSession, source_dir: str, start=None, end=D.BACKFILL_END,
                        now: dt.datetime = dt.datetime(2022, 1, 1, 12, 0, 0), env: str = D.DEFAULT_ENV) -> DataFrame:
    """The window a sync of ``env`` would use, as one row (start, end)."""
    lines = read_loaded_lines(spark, source_dir).where(F.col("_env") == F.lit(env))
    s, e = resolve_window(lines, start, end, now)
    return spark.createDataFrame([(s, e)], "start string, end string")
