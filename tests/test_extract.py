"""The extract and conform plans against plain SQL over the same tables."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from ledgerline.plans.conform import conform_order_lines
from ledgerline.plans.extract import (
    ITEM_ATTRIBUTES_SQL,
    ORDER_ATTRIBUTES_SQL,
    PRODUCT_CATEGORIES_SQL,
    extract_order_lines,
    extracted_lines_sql,
    item_attributes,
    order_attributes,
    ordered_product_ids,
    product_categories,
    tables_of_orders,
)
from ledgerline.schema import EXTRACT_COLUMNS, LOAD_SCHEMA
from ledgerline.sources import read_shop_tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_pivot_matches_sql(spark, folder):
    tables = read_shop_tables(spark, data_dir(folder))
    assert_same_rows(order_attributes(tables), ORDER_ATTRIBUTES_SQL, data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_pivot_matches_sql(spark, folder):
    tables = read_shop_tables(spark, data_dir(folder))
    assert_same_rows(item_attributes(tables), ITEM_ATTRIBUTES_SQL, data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_categories_match_sql(spark, folder):
    tables = read_shop_tables(spark, data_dir(folder))
    assert_same_rows(product_categories(tables), PRODUCT_CATEGORIES_SQL, data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_matches_sql(spark, folder):
    tables = read_shop_tables(spark, data_dir(folder))
    df = extract_order_lines(tables, "2018-01-01", "2021-12-01")
    assert tuple(df.columns) == EXTRACT_COLUMNS
    assert_same_rows(df, extracted_lines_sql("2018-01-01", "2021-12-01"), data_dir(folder))


def test_conform_schema_and_stamp(spark):
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    extract = extract_order_lines(tables, "2018-01-01", "2021-12-01")
    lines = conform_order_lines(extract, "EN", dt.datetime(2022, 1, 1))
    assert [(f.name, f.dataType) for f in lines.schema.fields] == [(f.name, f.dataType) for f in LOAD_SCHEMA.fields]
    assert lines.count() == extract.count()
    stamps = lines.select("_env", "_batched_at").distinct().collect()
    assert [tuple(r) for r in stamps] == [("EN", dt.datetime(2022, 1, 1))]


def test_date_filter_reaches_posts_scan(spark):
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        extract_order_lines(tables, "2018-01-01", "2021-12-01").explain()
    plan = buffer.getvalue()
    assert "GreaterThanOrEqual(post_date,2018-01-01T00:00)" in plan
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("start", ["2018-01-01", "2021-11-15", "2021-11-30"])
def test_lines_of_long_and_short_windows(spark, start):
    tables = read_shop_tables(spark, data_dir("odd"))
    df = extract_order_lines(tables, start, "2021-12-01")
    assert_same_rows(df, extracted_lines_sql(start, "2021-12-01"), data_dir("odd"))


def _joins(spark, df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line.split("Join", 1)[1].split(",")[0] for line in plan.splitlines() if "Join " in line]


def test_one_day_and_all_history_have_one_plan(spark):
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    day, everything = (extract_order_lines(tables, start, "2021-12-01") for start in ("2021-11-30", "2018-01-01"))
    assert _joins(spark, day) == _joins(spark, everything)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_columns_can_be_filtered(spark, folder):
    lines = conform_order_lines(extract_order_lines(read_shop_tables(spark, data_dir(folder)), "2018-01-01", "2021-12-01"),
                                "EN", dt.datetime(2022, 1, 1))
    rows = lines.collect()
    for column, bound in [("order_total", 100), ("order_tax", 1), ("order_shipping", 1), ("_line_total", 10), ("_qty", 1),
                          ("_product_id", 105), ("_variation_id", 0), ("paid_date", dt.datetime(2020, 1, 1))]:
        expected = sum(row[column] is not None and row[column] > bound for row in rows)
        assert lines.where(F.col(column) > F.lit(bound)).count() == expected, column


def test_a_window_broadcasts_no_list_of_its_orders_or_items(spark):
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    window = tables.posts.where("post_date >= '2018-01-01'")
    for df in (order_attributes(tables, "2018-01-01", "2021-12-01"), item_attributes(tables, window), ordered_product_ids(tables)):
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
        sent = [below for line, below in zip(plan, plan[1:]) if "BroadcastExchange" in line]
        assert all("HashAggregate(keys=[id_class" in line for line in sent), sent


def test_picking_orders_broadcasts_no_list_of_them(spark):
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    part = tables_of_orders(tables, tables.posts.select(F.col("ID").alias("order_id")))
    for df in (part.posts, part.postmeta, part.order_items, part.order_itemmeta):
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
        sent = [below for line, below in zip(plan, plan[1:]) if "BroadcastExchange" in line]
        assert all("HashAggregate(keys=[id_class" in line for line in sent), sent
