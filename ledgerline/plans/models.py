"""Predictive jobs: repeat-purchase propensity and weekly product demand.

Propensity: per customer (normalized billing email), recency / frequency /
monetary features computed as of a cut-off date from the orders before it; a
logistic regression (Spark ML, trained where the data lives) learns from the
previous 90-day period whether a customer ordered again, then scores every
customer as of the cut-off.

Demand: per product, weekly ordered quantity of shop-order line items, with
the weeks without orders filled in as zero; a damped-trend exponential
smoothing model is fitted per product (one pandas group per product, bounded
by the number of weeks of history, never by the number of orders) and
forecasts the next weeks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalized_text, try_amount, try_integer
from ledgerline.plans.catalog import order_line_items
from ledgerline.plans.customers import shop_orders_with
from ledgerline.sources.tables import ShopTables

# Order statuses that count as a purchase.
PURCHASE_STATUSES = ("wc-completed", "wc-processing", "wc-delivered", "wc-on-hold", "wc-refunded")
FEATURES = ("recency_days", "tenure_days", "orders", "orders_90d", "value", "avg_value", "active_months")
HORIZON_DAYS = 90


def purchases(tables: ShopTables) -> DataFrame:
    """(email, post_date, value) of purchase orders with a customer email."""
    orders = shop_orders_with(tables, ["_billing_email", "_order_total"])
    status = tables.posts.select(F.col("ID").alias("sid"), "post_status")
    joined = orders.join(status, orders["ID"] == status["sid"]).where(F.col("post_status").isin(*PURCHASE_STATUSES))
    email = normalized_text("_billing_email")
    return (joined.where(email.isNotNull() & (email != F.lit("")))
            .select(email.alias("email"), "post_date", F.coalesce(try_amount("_order_total"), F.lit(0)).alias("value")))


def customer_features(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Features per customer from the orders strictly before ``as_of``."""
    cut = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    past = orders.where(F.col("post_date") < cut)
    recent = F.col("post_date") >= cut - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    return (past.groupBy("email").agg(
        F.datediff(cut, F.max("post_date")).cast("double").alias("recency_days"),
        F.datediff(cut, F.min("post_date")).cast("double").alias("tenure_days"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count(F.when(recent, 1)).cast("double").alias("orders_90d"),
        F.sum("value").cast("double").alias("value"),
        F.avg("value").cast("double").alias("avg_value"),
        F.countDistinct(F.date_format("post_date", "yyyy-MM")).cast("double").alias("active_months"),
        F.max("post_date").alias("last_order_at")))


def ordered_again(orders: DataFrame, start: dt.datetime) -> DataFrame:
    """Customers with an order in [start, start + 90 days)."""
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = lo + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    return orders.where((F.col("post_date") >= lo) & (F.col("post_date") < hi)).select("email").distinct()


def labelled(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Features as of ``as_of`` with ``label`` = 1 if the customer ordered within the next 90 days."""
    again = ordered_again(orders, as_of).withColumn("label", F.lit(1.0))
    return (customer_features(orders, as_of).join(again, "email", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def propensity_model():
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, LogisticRegression(featuresCol="features", labelCol="label",
                                                                  regParam=0.01, maxIter=50)])


def repeat_purchase_propensity(tables: ShopTables, cutoff: dt.datetime) -> DataFrame:
    """Per customer: features as of ``cutoff`` and the modelled chance of ordering within 90 days after it."""
    orders = purchases(tables).checkpoint()
    train = labelled(orders, cutoff - dt.timedelta(days=HORIZON_DAYS))
    model = propensity_model().fit(train)
    scored = customer_features(orders, cutoff)
    return scored.select("email", F.col("orders").cast("bigint").alias("orders"), "last_order_at",
                         "recency_days", "value", fitted_probability(model).alias("propensity"))


def fitted_probability(model) -> Column:
    """The fitted model's probability of a repeat order as a column expression of the features.

    Scoring with the learned coefficients keeps the work inside Spark's code
    generation and ships only a handful of numbers to the executors.
    """
    scaler, regression = model.stages[1], model.stages[2]
    margin = F.lit(float(regression.intercept))
    for name, mean, std, weight in zip(FEATURES, scaler.mean, scaler.std, regression.coefficients):
        scaled = (F.col(name) - F.lit(float(mean))) / F.lit(float(std) if std else 1.0)
        margin = margin + F.lit(float(weight)) * scaled
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def week_start(ts: Column | str) -> Column:
    """The Monday (a date) of the week holding a wall-clock timestamp."""
    return F.next_day(F.date_sub(F.to_date(ts), 7), "Mon")


def weekly_quantities(tables: ShopTables) -> DataFrame:
    """(product_id, week, qty): weekly ordered quantity per product, weeks without orders as 0."""
    lines = order_line_items(tables).select(
        try_integer("_product_id").alias("product_id"), week_start("post_date").alias("week"),
        F.coalesce(try_integer("_qty"), F.lit(0)).alias("qty"))
    weekly = lines.where(F.col("product_id").isNotNull()).groupBy("product_id", "week").agg(F.sum("qty").alias("qty"))
    last_week = weekly.agg(F.max("week").alias("last")).first()["last"]
    spans = weekly.groupBy("product_id").agg(F.min("week").alias("first"))
    grid = spans.select("product_id", F.explode(F.sequence("first", F.lit(last_week), F.expr("INTERVAL 7 DAYS")))
                        .alias("week"))
    return (grid.join(weekly, ["product_id", "week"], "left")
            .select("product_id", "week", F.coalesce("qty", F.lit(0)).cast("double").alias("qty")))


FORECAST_SCHEMA = "product_id bigint, week_start date, horizon int, forecast_qty double"


def damped_trend_forecast(values: np.ndarray, horizon: int, alpha: float, beta: float, phi: float) -> tuple:
    """Damped-trend exponential smoothing: (forecasts, one-step squared error).

    The level starts at the series mean, so a small ``alpha`` tends to the
    historical mean, which suits sparse (intermittent) product demand.
    """
    level, trend, sse = float(values.mean()), 0.0, 0.0
    for y in values:
        predicted = level + phi * trend
        sse += (y - predicted) ** 2
        new_level = alpha * y + (1 - alpha) * predicted
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        level = new_level
    damp = np.cumsum(phi ** np.arange(1, horizon + 1))
    return np.maximum(level + damp * trend, 0.0), sse


# Smoothing parameters tried per product; the one with the smallest one-step error is used.
PARAMETER_GRID = [(a, b, 0.9) for a in (0.02, 0.05, 0.1, 0.3, 0.5, 0.8) for b in (0.0, 0.05, 0.2)]


def _forecast_group(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        values = pdf["qty"].to_numpy(dtype=float)
        best = min((damped_trend_forecast(values, horizon, *p) for p in PARAMETER_GRID), key=lambda r: r[1])
        last = pd.Timestamp(pdf["week"].iloc[-1])
        weeks = [(last + pd.Timedelta(weeks=h)).date() for h in range(1, horizon + 1)]
        return pd.DataFrame({"product_id": pdf["product_id"].iloc[0], "week_start": weeks,
                             "horizon": np.arange(1, horizon + 1, dtype="int32"), "forecast_qty": best[0]})
    return fit


def weekly_demand_forecast(weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecast of each product's weekly quantity for the ``horizon`` weeks after its history."""
    return weekly.groupBy("product_id").applyInPandas(_forecast_group(horizon), FORECAST_SCHEMA)
