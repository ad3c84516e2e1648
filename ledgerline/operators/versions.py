"""Row versions of the order-line table.

Every load appends a batch stamped with ``_batched_at``; a line (its key) can
thus have many stored versions.  The newest one wins.  Ties on the batch time
(one item in two categories, or a batch appended twice) are broken by the
smallest ``product_categories`` and then by the remaining columns in schema
order, NULLs last, so the survivor never depends on row or append order.

``latest_per_key`` is a ``row_number() = 1`` filter: Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so at
most one row per key and map task is shuffled, whatever the number of versions
or exact copies of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schema import VERSION_COLUMN

ROW_NUMBER = "row_num"


def version_order(columns: Sequence[str], keys: Sequence[str], version: str = VERSION_COLUMN,
                  first_tie: str | None = "product_categories") -> list[Column]:
    """Sort order of the versions of one key: newest first, then a total tie-break."""
    order = [F.col(version).desc_nulls_last()]
    rest = [c for c in columns if c not in keys and c != version]
    if first_tie is not None and first_tie in rest:
        order.append(F.col(first_tie).asc_nulls_last())
        rest.remove(first_tie)
    order.extend(F.col(c).asc_nulls_last() for c in rest)
    return order


def number_versions(df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN,
                    first_tie: str | None = "product_categories", name: str = ROW_NUMBER) -> DataFrame:
    """Every row, plus ``row_num`` = 1, 2, ... within its key, newest version first."""
    window = Window.partitionBy(*keys).orderBy(*version_order(df.columns, keys, version, first_tie))
    return df.withColumn(name, F.row_number().over(window))


def number_versions_spread(df: DataFrame, keys: Sequence[str], partitions: int, version: str = VERSION_COLUMN,
                           first_tie: str | None = "product_categories", name: str = ROW_NUMBER) -> DataFrame:
    """``number_versions`` for tables where one key may hold a large share of all rows.

    Rows are range-partitioned by (key, version order), so a hot key spans
    several partitions; that assignment is checkpointed (it must not change if
    tasks are rerun).  Each (partition, key) chunk is numbered locally, and the
    chunk's offset is the number of rows of the same key in earlier
    partitions, from a small per-chunk count table.
    """
    order = version_order(df.columns, keys, version, first_tie)
    chunk = "_chunk"
    tagged = (df.repartitionByRange(partitions, *(F.col(k) for k in keys), *order)
              .withColumn(chunk, F.spark_partition_id()).checkpoint())
    local = tagged.withColumn(name, F.row_number().over(Window.partitionBy(chunk, *keys).orderBy(*order)))
    counts = tagged.groupBy(chunk, *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(chunk, *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [chunk, *keys], "left")
    return joined.select(*df.columns, (F.col(name) + F.col("_offset")).cast("int").alias(name))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN,
                   first_tie: str | None = "product_categories") -> DataFrame:
    """Exactly one row per key: the newest version, ties broken deterministically."""
    numbered = number_versions(df, keys, version, first_tie, name=ROW_NUMBER)
    return numbered.where(F.col(ROW_NUMBER) == 1).drop(ROW_NUMBER)


def compact_versions(df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN,
                     first_tie: str | None = "product_categories") -> DataFrame:
    """Same rows as ``latest_per_key``, touching only keys that have more than one row.

    A compacted table plus one appended batch has few duplicated keys.  An
    aggregate over the key columns alone finds them, and only their rows are
    ranked; the planner chooses how to join them by their size.
    """
    keys = list(keys)
    duplicated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
                  .where(F.col("_copies") > 1).select(*(F.col(k).alias(f"_dup_{k}") for k in keys)))
    dup = duplicated
    same_key = None
    for k in keys:
        cond = df[k].eqNullSafe(dup[f"_dup_{k}"])
        same_key = cond if same_key is None else same_key & cond
    single = df.join(dup, same_key, "left_anti")
    several = df.join(dup, same_key, "left_semi")
    return single.unionByName(latest_per_key(several, keys, version, first_tie))


def version_order_sql(columns: Sequence[str], keys: Sequence[str], version: str = VERSION_COLUMN,
                      first_tie: str = "product_categories") -> str:
    """The same version order as an SQL ORDER BY list (for reference SQL)."""
    rest = [c for c in columns if c not in keys and c not in (version, first_tie)]
    return ", ".join([f"{version} DESC NULLS LAST", f"{first_tie} ASC NULLS LAST",
                      *(f"{c} ASC NULLS LAST" for c in rest)])


def latest_rows_sql(source_sql: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """Reference SQL keeping the newest row per key of ``source_sql``."""
    return f"""
SELECT {", ".join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {version_order_sql(columns, keys)}) AS rn
  FROM ({source_sql}) src) ranked
WHERE rn = 1
"""
