"""Change feed of the loaded order lines, for systems that keep a copy of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lines import ntz_literal
from ledgerline.operators.versions import latest_per_key, latest_rows_sql
from ledgerline.schema import LOAD_COLUMNS, STORE_LINE_KEY, VERSION_COLUMN

COMPARED = tuple(c for c in LOAD_COLUMNS if c not in (*STORE_LINE_KEY, VERSION_COLUMN))


def line_changes(lines: DataFrame, start, end) -> DataFrame:
    """Lines that were added or changed by the loads after ``start`` up to ``end``, as they are at ``end``.

    ``change`` is 'insert' or 'update'.  Lines loaded again with the same content are left out.  Loads never delete
    lines, so putting these rows over a copy from ``start`` gives the lines at ``end``, but for the batch time of
    unchanged ones.
    """
    keys = list(STORE_LINE_KEY)

    # Only lines with a version loaded since can have changed.
    loaded_since = lines.where((F.col(VERSION_COLUMN) > ntz_literal(start)) & (F.col(VERSION_COLUMN) <= ntz_literal(end)))
    new = latest_per_key(loaded_since, keys).withColumn("content", F.struct(*COMPARED))
    before = latest_per_key(lines.where(F.col(VERSION_COLUMN) <= ntz_literal(start)), keys)
    old = before.select(*keys, F.struct(*COMPARED).alias("known"))
    return (new.join(old, keys, "left").where(F.col("known").isNull() | ~F.col("content").eqNullSafe(F.col("known")))
            .select(F.when(F.col("known").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"), *LOAD_COLUMNS))


def line_changes_sql(start: str, end: str) -> str:
    """Reference SQL (DuckDB) of the feed over loaded_lines."""
    def state(at: str) -> str:
        return latest_rows_sql(f"SELECT * FROM loaded_lines WHERE _batched_at <= TIMESTAMP '{at}'", LOAD_COLUMNS, STORE_LINE_KEY)
    same = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in COMPARED)
    return f"""
SELECT CASE WHEN o.order_id IS NULL THEN 'insert' ELSE 'update' END AS change, {", ".join(f"n.{c}" for c in LOAD_COLUMNS)}
FROM ({state(end)}) n LEFT JOIN ({state(start)}) o
  ON o._env = n._env AND o.order_id = n.order_id AND o.order_item_id = n.order_item_id
WHERE o.order_id IS NULL OR NOT ({same})
"""


LINE_CHANGES_SQL = line_changes_sql("2021-06-01", "2021-09-01")
