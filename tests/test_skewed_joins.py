"""Joins whose rows mostly belong to one post or one store: no task or broadcast may hold them all."""

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from ledgerline.jobs.operators import posts_with_attributes
from ledgerline.plans.quality import extract_dropouts
from ledgerline.plans.widen import widened
from ledgerline.sources import read_shop_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_posts_are_looked_up_without_sorting_their_attributes(spark):
    plan = _plan(posts_with_attributes(spark, data_dir("sf0.01")))
    assert "ShuffledHashJoin" in plan and "BuildLeft" in plan and "Sort " not in plan


def test_dropouts_join_each_attribute_owner_once(spark):
    plan = _plan(extract_dropouts(read_shop_tables(spark, data_dir("sf0.01"))))
    assert "BroadcastExchange" not in plan
    assert "keys=[post_id" in plan and "keys=[order_item_id" in plan


@pytest.fixture
def plain_shuffles(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_of_other_stores_are_spread_when_widening(spark, plain_shuffles):
    lines = spark.range(1000).select(F.col("id").alias("order_id"), F.when(F.col("id") < 10, "EN").otherwise("DE").alias("_env"))
    meta = spark.range(1000).select(F.col("id").alias("post_id"), F.lit("_customer_user").alias("meta_key"), F.lit("7").alias("meta_value"))
    rows = widened(lines, meta, "EN").withColumn("task", F.spark_partition_id()).collect()
    assert {row.order_id for row in rows if row.customer_user == 7} == set(range(10)) and len(rows) == 1000
    tasks = [row.task for row in rows]
    assert max(map(tasks.count, set(tasks))) < 500
