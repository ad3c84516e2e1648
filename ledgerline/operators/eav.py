"""Key/value (entity-attribute-value) pivots.

The shop stores attributes as ``(entity id, meta_key, meta_value)`` rows.  A
pivot turns them into one wide row per entity, one column per listed key,
keeping the greatest value by binary code-point order when a key repeats.

Plan shape: one aggregate grouped by the entity id, with one conditional
``max`` per listed key.  Spark runs it as a partial (map-side) aggregate, a
shuffle on the entity id and a final aggregate, so an entity holding millions
of rows (a retry loop writing the same keys over and over) is collapsed to one
row per map task before anything crosses the network.  The entity set is every
id with at least one row of *any* key: rows of unlisted keys keep an entity in
the result with NULL attributes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attribute_max(key_col: Column, value_col: Column, key: str) -> Column:
    """Greatest non-null value among rows whose key equals ``key`` exactly."""
    return F.max(F.when(key_col == F.lit(key), value_col))


def pivot_attributes(meta: DataFrame, entity: str, mapping: Iterable[tuple[str, str]],
                     key: str = "meta_key", value: str = "meta_value") -> DataFrame:
    """One row per entity id found in ``meta``, with one column per ``(meta_key, column)`` pair.

    NULL keys and values never supply a value; an entity with only unlisted
    keys still gets a row, with NULLs.
    """
    key_col, value_col = F.col(key), F.col(value)
    aggs = [attribute_max(key_col, value_col, k).alias(c) for k, c in mapping]
    return meta.groupBy(entity).agg(*aggs)
