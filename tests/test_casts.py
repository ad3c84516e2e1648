"""Cast rules of the load: what becomes NULL, what is kept, what fails the job."""

import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions import casts
from ledgerline.functions import to_amount, to_integer, to_timestamp, truncate_to_second


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,integer,amount", [
    (None, None, None), ("", None, None), ("0", 0, Decimal("0")), ("-3", -3, Decimal("-3")),
    (" 12 ", 12, Decimal("12")),
])
def test_accepted_values(spark, text, integer, amount):
    assert _one(spark, to_integer, text) == integer
    assert _one(spark, to_amount, text) == amount


@pytest.mark.parametrize("text,amount", [("1.5", Decimal("1.5")), ("2.0", Decimal("2")), ("1e3", Decimal("1000")),
                                         ("16.806722689076", Decimal("16.806722689")), ("-.0000000015", Decimal("-0.000000002"))])
def test_amounts_that_are_not_integers(spark, text, amount):
    assert _one(spark, to_amount, text) == amount
    with pytest.raises(PySparkException):
        _one(spark, to_integer, text)


@pytest.mark.parametrize("text", ["12,50", "1_000", "nan", "abc", "2 pcs"])
def test_malformed_text_fails(spark, text):
    with pytest.raises(PySparkException):
        _one(spark, to_amount, text)
    with pytest.raises(PySparkException):
        _one(spark, to_integer, text)


def test_timestamps(spark):
    import datetime as dt
    assert _one(spark, to_timestamp, "2021-11-01 00:05:00") == dt.datetime(2021, 11, 1, 0, 5)
    assert _one(spark, to_timestamp, "") is None
    with pytest.raises(PySparkException):
        _one(spark, to_timestamp, "0000-00-00 00:00:00")
    df = spark.createDataFrame([(dt.datetime(2021, 3, 28, 2, 30, 15, 999999),)], "t timestamp_ntz")
    out = df.select(truncate_to_second("t").alias("v"))
    assert out.schema["v"].dataType.simpleString() == "timestamp_ntz"
    assert out.first()["v"] == dt.datetime(2021, 3, 28, 2, 30, 15)


def test_strict_casts_hold_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            _one(spark, to_amount, "12,50")
        with pytest.raises(PySparkException):
            _one(spark, to_integer, "1.5")
        assert _one(spark, to_amount, " 7.25 ") == Decimal("7.25")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_the_load_refuses_just_what_is_reported_as_unreadable(spark):
    rng = random.Random(2)
    # Made-up texts near the accepted forms.
    texts = ["".join(rng.choices("0123456789.-+e ,", k=rng.randrange(1, 14))) for _ in range(60)] + ["9" * 30, "1" * 19, "1e400"]
    forms = ((to_amount, casts.AMOUNT_TYPE, casts.AMOUNT_FORM), (to_integer, "bigint", casts.INTEGER_FORM))
    for read, kind, form in forms:
        rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", casts.is_readable("t", kind, form).alias("ok"))
        readable = [row["t"] for row in rows.collect() if row["ok"]]
        spark.createDataFrame([(text,) for text in readable], "t string").select(read("t")).collect()
        for text in [text for text in texts if text not in readable][:12]:
            with pytest.raises(PySparkException):
                _one(spark, read, text)
