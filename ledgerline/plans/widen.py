"""Further order attributes as columns of the loaded order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casts import AMOUNT_FORM, AMOUNT_TYPE, INTEGER_FORM
from ledgerline.plans.catalog import picked_attributes
from ledgerline.schema import LOAD_COLUMNS
from ledgerline.sinks.blocks import BLOCK, LOAD, kept_in_blocks, replace_blocks
from ledgerline.sinks.tables import replace_table

SECOND_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: New column: the attribute it comes from, its type, and the form of text that is read.
FURTHER_COLUMNS = {
    "completed_date": ("_completed_date", "timestamp_ntz", SECOND_FORM),
    "cart_discount": ("_cart_discount", AMOUNT_TYPE, AMOUNT_FORM),
    "customer_user": ("_customer_user", "bigint", INTEGER_FORM),
}


def _read(key: str, type_name: str, form: str) -> Column:
    text = F.trim(F.col(key))
    return F.when(text.rlike(form), text.try_cast(type_name))


def widened(lines: DataFrame, postmeta: DataFrame, env: str) -> DataFrame:
    """``lines`` with the further columns set to the present values of store ``env``'s orders.

    Missing and unreadable values are null, and so are those of other stores' lines.  Columns of these names that
    ``lines`` has already are computed anew.
    """
    values = picked_attributes(postmeta, "post_id", [key for key, _, _ in FURTHER_COLUMNS.values()]).select(
        F.col("post_id").alias("_order"), *(_read(*source).alias(name) for name, source in FURTHER_COLUMNS.items()))
    old = lines.drop(*FURTHER_COLUMNS)
    # The order id alone deals out the rows: a key that is null for other stores' lines would bring those to one task.
    return (old.join(values, (F.col("order_id") == F.col("_order")) & (F.col("_env") == env), "left")
            .select(*old.columns, *FURTHER_COLUMNS))


def widen_table(spark: SparkSession, name: str, postmeta: DataFrame, env: str, folder: str | None = None) -> None:
    """Add the further columns to table ``name``, if it lacks them, and fill them for all lines.

    The columns are added first, empty, and the filled lines then take the place of the old ones; if that fails, the old
    ones stay readable.  Later loads may leave the columns out: their lines have nulls there until this runs again.
    """
    missing = [f"{column} {type_name}" for column, (_, type_name, _) in FURTHER_COLUMNS.items()
               if column not in spark.table(name).columns]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(missing)})")
    table = spark.table(name)
    if kept_in_blocks(spark, name):
        blocks = [row[BLOCK] for row in table.select(BLOCK).distinct().collect()]
        replace_blocks(spark, name, widened(table.drop(BLOCK, LOAD), postmeta, env), blocks)
    else:
        replace_table(spark, name, widened(table, postmeta, env), folder)


# Reference SQL (DuckDB) of the widened lines of store EN.
WIDENED_LINES_SQL = f"""
WITH kept AS (SELECT post_id, meta_key, trim(max(meta_value), ' ') AS v FROM postmeta GROUP BY ALL),
attributes AS (SELECT post_id,
    max(CASE WHEN meta_key = '_completed_date' AND regexp_full_match(v, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
        THEN TRY_CAST(v AS TIMESTAMP) END) AS completed_date,
    max(CASE WHEN meta_key = '_cart_discount' THEN TRY_CAST(v AS DECIMAL(38,9)) END) AS cart_discount,
    max(CASE WHEN meta_key = '_customer_user' AND regexp_full_match(v, '[+-]?\\d+') THEN TRY_CAST(v AS BIGINT) END) AS customer_user
  FROM kept GROUP BY post_id)
SELECT {", ".join(f"l.{c}" for c in LOAD_COLUMNS)}, completed_date, cart_discount, customer_user
FROM loaded_lines l LEFT JOIN attributes a ON l._env = 'EN' AND l.order_id = a.post_id
"""
