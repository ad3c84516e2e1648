"""Tables for people outside the warehouse: a star schema for reporting tools, and lines without personal data."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import normalized_text
from ledgerline.operators.versions import number_versions_spread
from ledgerline.schema import ADDRESS_KEYS, LOAD_COLUMNS

#: Key of the row that stands for a missing customer or product.
UNKNOWN_KEY = 0

#: Each dimension's key, and the fact tables that refer to it.
REFERENCES = {"dim_customer": ("customer_key", ("fact_orders", "fact_order_lines")),
              "dim_product": ("product_key", ("fact_order_lines",)),
              "dim_date": ("date_key", ("fact_orders", "fact_order_lines"))}

COUNTRIES = ("_billing_country", "_shipping_country")
SHARED_COLUMNS = ("customer_token", *(c for c in LOAD_COLUMNS if c not in ADDRESS_KEYS or c in COUNTRIES))


class BrokenReference(ValueError):
    """A dimension repeats a key, or a fact refers to a key that its dimension lacks."""


def _email(column: str = "_billing_email"):
    return F.nullif(normalized_text(column), F.lit(""))


def _date_key(column: str):
    return F.date_format(column, "yyyyMMdd").cast("int")


def _numbered(values: DataFrame, key: str) -> DataFrame:
    """Distinct ``values`` with keys from 1 on, numbered over many tasks."""
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = values.columns[0]
    return (number_versions_spread(values.distinct(), [], parts, version=first, first_tie=None, name=key)
            .withColumn(key, F.col(key).cast("long")))


def check_references(tables: dict[str, DataFrame]) -> None:
    """Fail if a dimension's keys repeat or are null, or a fact's key isn't in its dimension."""
    for dimension, (key, facts) in REFERENCES.items():
        keys = tables[dimension].select(key)
        if not keys.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).isEmpty():
            raise BrokenReference(f"{dimension} holds a {key} that is repeated or null")
        for fact in facts:
            if not tables[fact].select(key).distinct().join(keys, key, "left_anti").isEmpty():
                raise BrokenReference(f"{fact} holds a {key} that {dimension} lacks")


def build_star_schema(spark: SparkSession, lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write three dimensions and two fact tables of compacted order ``lines`` under ``folder``; the tables by name.

    Order amounts are stored once per order, from its newest line.  A missing email or product points to the row with
    key 0.  The facts are written only once the dimensions are, and the result is returned only if all references hold.
    """
    root = folder.rstrip("/")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    lines = lines.withColumns({"email": _email(), "date_key": _date_key("post_date")})
    unknown = spark.range(1)
    customers = _numbered(lines.select("email").where("email IS NOT NULL"), "customer_key").unionByName(
        unknown.select(F.lit(None).cast("string").alias("email"), F.lit(UNKNOWN_KEY).cast("long").alias("customer_key")))
    products = _numbered(lines.select("_env", "_product_id").where("_product_id IS NOT NULL"), "product_key").unionByName(
        unknown.select(F.lit(None).cast("string").alias("_env"), F.lit(None).cast("long").alias("_product_id"),
                       F.lit(UNKNOWN_KEY).cast("long").alias("product_key")))
    days = (lines.agg(F.min("post_date").cast("date").alias("low"), F.max("post_date").cast("date").alias("high"))
            .where("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("day")))
    tables = {
        "dim_customer": written("dim_customer", customers.select("customer_key", "email")),
        "dim_product": written("dim_product", products.select("product_key", "_env", "_product_id")),
        "dim_date": written("dim_date", days.select(
            _date_key("day").alias("date_key"), "day", F.year("day").alias("year"), F.month("day").alias("month"),
            F.weekofyear("day").alias("week"), F.weekday("day").alias("weekday")))}

    customer = F.coalesce("customer_key", F.lit(UNKNOWN_KEY).cast("long")).alias("customer_key")
    product = F.coalesce("product_key", F.lit(UNKNOWN_KEY).cast("long")).alias("product_key")
    amounts = ("order_total", "order_shipping", "order_tax")
    newest = F.struct("_batched_at", -F.col("order_item_id"))
    orders = (lines.groupBy("_env", "order_id")
              .agg(F.max_by(F.struct("email", "date_key", "order_currency", *amounts), newest).alias("line"))
              .select("_env", "order_id", "line.*").join(tables["dim_customer"], "email", "left"))
    tables["fact_orders"] = written("fact_orders", orders.select(
        "_env", "order_id", customer, "date_key", "order_currency", *amounts))
    facts = lines.join(tables["dim_customer"], "email", "left").join(tables["dim_product"], ["_env", "_product_id"], "left")
    tables["fact_order_lines"] = written("fact_order_lines", facts.select(
        "_env", "order_id", "order_item_id", customer, product, "date_key", "_qty", "_line_total"))
    check_references(tables)
    return tables


def pseudonymized(lines: DataFrame, secret: str) -> DataFrame:
    """``lines`` without names, addresses and emails, but with a token that links each customer's orders.

    The token is a keyed hash (HMAC-SHA-256) of the email, trimmed and lower-cased; no email has no token.  It is
    computed in Arrow batches: as a literal of a built-in expression, the key would show in plans and logs.
    """
    if not secret:
        raise ValueError("a secret is needed")
    key = secret.encode()

    @F.pandas_udf("string")
    def token(emails: pd.Series) -> pd.Series:
        return emails.map(lambda email: hmac.new(key, email.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return lines.withColumn("customer_token", token(_email())).select(*SHARED_COLUMNS)
