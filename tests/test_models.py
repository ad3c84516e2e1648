"""The predictive jobs on held-out data: propensity ranks, forecasts beat a zero forecast."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from table_checks import data_dir
from ledgerline.plans import models
from ledgerline.sources import read_shop_tables


def test_propensity_ranks_held_out_repeat_buyers(spark):
    tables = read_shop_tables(spark, data_dir("sf0.01"))
    cutoff = dt.datetime(2021, 7, 1)
    scored = models.repeat_purchase_propensity(tables, cutoff)
    truth = models.ordered_again(models.purchases(tables), cutoff).withColumn("label", F.lit(1.0))
    evaluated = scored.join(truth, "email", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(evaluated)
    assert auc > 0.65
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).isEmpty()


def test_forecast_beats_zero_on_held_out_weeks(spark):
    weekly = models.weekly_quantities(read_shop_tables(spark, data_dir("sf0.01")))
    last = weekly.agg(F.max("week")).first()[0]
    cut = last - dt.timedelta(weeks=8)
    forecast = models.weekly_demand_forecast(weekly.where(F.col("week") <= F.lit(cut)), 8)
    actual = weekly.where(F.col("week") > F.lit(cut)).withColumnRenamed("week", "week_start")
    joined = forecast.join(actual, ["product_id", "week_start"])
    errors = joined.agg(F.avg(F.abs(F.col("forecast_qty") - F.col("qty"))).alias("model"),
                        F.avg(F.abs("qty")).alias("zero"), F.count(F.lit(1)).alias("n")).first()
    assert errors.n == forecast.count()
    assert errors.model < errors.zero
    assert forecast.select("horizon").distinct().count() == 8


def test_weekly_grid_has_no_gaps(spark):
    weekly = models.weekly_quantities(read_shop_tables(spark, data_dir("odd")))
    spans = weekly.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("week").alias("lo"), F.max("week").alias("hi"))
    bad = spans.where(F.col("n") != F.datediff("hi", "lo") / 7 + 1)
    assert bad.isEmpty()
    assert weekly.where(F.dayofweek("week") != 2).isEmpty()
