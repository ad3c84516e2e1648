"""Warehouse tables: append, replace without overwriting, failure safety, routing, JSON loads."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from table_checks import data_dir
from ledgerline.plans.maintenance import read_snapshot, route_by_store, snapshot_tables
from ledgerline.schema import LOAD_COLUMNS
from ledgerline.session import fresh_database_name, fresh_folder
from ledgerline.sinks.tables import append_rows, ensure_database, qualified, replace_table
from ledgerline.sources.json_lines import read_json_lines
from ledgerline.sources.tables import read_loaded_lines, read_shop_tables


@pytest.fixture()
def db(spark):
    database = fresh_database_name("tables")
    folder = fresh_folder(spark, "tables")
    ensure_database(spark, database, folder)
    return database, folder


def test_append_creates_then_appends(spark, db):
    database, folder = db
    lines = read_loaded_lines(spark, data_dir("sf0.001"))
    name = qualified(database, "lines")
    assert append_rows(spark, name, lines, f"{folder}/lines") == lines.count()
    assert append_rows(spark, name, lines.limit(0), f"{folder}/lines") == 0
    assert append_rows(spark, name, lines, f"{folder}/lines") == lines.count()
    assert spark.table(name).count() == 2 * lines.count()


def test_failed_rewrite_leaves_the_table_readable(spark, db):
    database, folder = db
    lines = read_loaded_lines(spark, data_dir("sf0.001"))
    name = qualified(database, "lines")
    append_rows(spark, name, lines, f"{folder}/lines")
    before = spark.table(name).count()
    broken = spark.table(name).withColumn("order_id", F.col("_billing_email").cast("bigint"))
    with pytest.raises(PySparkException):
        replace_table(spark, name, broken.where(F.col("_billing_email").isNotNull()))
    assert spark.table(name).count() == before


def test_route_by_store_refuses_bad_env_before_writing(spark, db):
    database, folder = db
    lines = read_loaded_lines(spark, data_dir("sf0.001"))
    bad = lines.withColumn("_env", F.when(F.col("_env") == "DE", F.lit("D E")).otherwise(F.col("_env")))
    with pytest.raises(ValueError):
        route_by_store(spark, bad, "order_lines", folder, database)
    assert spark.sql(f"SHOW TABLES IN `{database}`").count() == 0


def test_json_lines_round_trip_and_failfast(spark, tmp_path):
    lines = read_loaded_lines(spark, data_dir("sf0.001"))
    path = str(tmp_path / "json")
    lines.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path)
    back = read_json_lines(spark, path)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    bad = tmp_path / "bad"
    bad.mkdir()
    # Made-up corrupted record for the test: a quantity that is not a number.
    (bad / "part.json").write_text('{"order_id": 1, "_qty": "two"}\n{"order_id": 2}\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_lines(spark, str(bad)).select("order_id").collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_lines(spark, str(bad)).count()
    (bad / "part.json").write_text('{"order_id": 1, "post_date": "2021-01-01T10:00:00", "extra": 5}\nnot json\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_lines(spark, str(bad)).collect()
    assert os.path.exists(path)
    assert list(back.columns) == list(LOAD_COLUMNS)
    assert dt.datetime(2000, 1, 1) < back.agg(F.max("_batched_at")).first()[0]


def test_snapshot_without_manifest_is_refused(spark, tmp_path):
    tables = read_shop_tables(spark, data_dir("sf0.001"))
    counts = {r["table_name"]: r["row_count"] for r in snapshot_tables(spark, tables, str(tmp_path / "whole")).collect()}
    again = read_snapshot(spark, str(tmp_path / "whole"))
    assert {name: df.count() for name, df in again.as_dict().items()} == counts
    tables.posts.write.parquet(str(tmp_path / "stopped" / "posts"))  # as if the job had ended after one table
    with pytest.raises(ValueError):
        read_snapshot(spark, str(tmp_path / "stopped"))
