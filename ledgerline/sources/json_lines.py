"""JSON-lines order-line records read under the declared load schema.

No schema inference: every file is parsed against ``LOAD_SCHEMA`` in
FAILFAST mode, so a line that is not JSON, or a value that does not fit its
column, fails the whole read.  Field order does not matter, unknown fields
are ignored, absent fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import LOAD_SCHEMA


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = LOAD_SCHEMA) -> DataFrame:
    """Records of the JSON-lines files under ``path``, typed by ``schema``.

    Each line is parsed as one value, so a query that needs only some columns, or just counts the rows, still
    fails on a bad value in any other column.  Blank lines are skipped.
    """
    options = {"mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    return (spark.read.text(path).select(F.from_json("value", schema, options).alias("line"))
            .where(F.col("line").isNotNull()).select("line.*"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines with 'yyyy-MM-ddTHH:mm:ss' timestamps (NULL fields omitted)."""
    (df.write.mode("errorifexists")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .json(path))
