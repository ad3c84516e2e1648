"""Store tables in blocks of orders: only touched blocks are written again, and changed orders are reloaded."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from ledgerline.plans.maintenance import route_by_store
from ledgerline.session import fresh_database_name, fresh_folder
from ledgerline.sinks import blocks
from ledgerline.sinks.tables import ensure_database, qualified
from ledgerline.sources.tables import read_loaded_lines
from table_checks import data_dir

EDITED = dt.datetime(2021, 12, 5)


@pytest.fixture()
def db(spark):
    database, folder = fresh_database_name("blocks"), fresh_folder(spark, "blocks")
    ensure_database(spark, database, folder)
    return database, folder


def _files(spark, name):
    """Each block's files with their times of change."""
    found = Counter()
    for file in spark.table(name).select("order_block", F.col("_metadata.file_path").alias("file")).distinct().collect():
        path = file["file"].removeprefix("file:")
        found[file["order_block"], path, os.stat(path).st_mtime_ns] += 1
    return found


def test_routing_writes_once_and_appends(spark, db):
    database, folder = db
    lines = read_loaded_lines(spark, data_dir("odd"))
    expected = Counter(row["_env"] for row in lines.select("_env").collect())
    for times in (1, 2):
        report = route_by_store(spark, lines, "order_lines", folder, database).collect()
        assert {row["_env"]: row["rows_written"] for row in report} == expected
        for env, rows in expected.items():
            found = blocks.store_lines(spark, qualified(database, f"order_lines_{env}"))
            assert found.count() == times * rows
            assert found.where(F.col("_env") != env).isEmpty()
    assert len([path for path in os.listdir(f"{folder.removeprefix('file:')}/routed")]) == 2
    assert route_by_store(spark, lines.limit(0), "order_lines", folder, database).collect() == []
