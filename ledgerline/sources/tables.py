"""Reading the shop's source tables and the warehouse order-line table.

Sources are addressed by logical name (``posts``, ``postmeta``, ...).  A
``ShopTables`` bundle holds one lazy DataFrame per table, so every job is
written once against DataFrames and runs unchanged over Parquet folders, a
JDBC database or catalog tables.  Nothing is read until an action runs, and
Catalyst prunes each scan to the columns and rows the job needs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schema import LOAD_SCHEMA, SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class ShopTables:
    """The seven source tables of one shop, as lazy DataFrames."""

    posts: DataFrame
    postmeta: DataFrame
    order_items: DataFrame
    order_itemmeta: DataFrame
    terms: DataFrame
    term_taxonomy: DataFrame
    term_relationships: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Fail unless every declared column exists with its declared type; keep declared columns only."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, source_dir: str, name: str,
                       declared: T.StructType | None = None) -> DataFrame:
    """One ``<name>.parquet`` under ``source_dir``, checked against its declared schema."""
    df = spark.read.parquet(table_path(source_dir, name))
    if declared is None:
        declared = SOURCE_SCHEMAS.get(name) or (LOAD_SCHEMA if name == "loaded_lines" else None)
    return check_schema(df, declared, name) if declared is not None else df


def read_shop_tables(spark: SparkSession, source_dir: str,
                     names: Mapping[str, str] | None = None) -> ShopTables:
    """The seven source tables stored as Parquet under ``source_dir``.

    ``names`` maps a logical table name to its stored name, for shops whose
    tables carry a prefix or another name.
    """
    names = dict(names or {})
    return ShopTables(**{
        t: read_parquet_table(spark, source_dir, names.get(t, t), SOURCE_SCHEMAS[t]) for t in SOURCE_TABLES
    })


def shop_tables_from(frames: Mapping[str, DataFrame], validate: bool = True) -> ShopTables:
    """A bundle from already-loaded DataFrames (catalog tables, JDBC reads, tests)."""
    return ShopTables(**{
        t: check_schema(frames[t], SOURCE_SCHEMAS[t], t) if validate else frames[t] for t in SOURCE_TABLES
    })


def read_loaded_lines(spark: SparkSession, source_dir: str, name: str = "loaded_lines") -> DataFrame:
    """The warehouse order-line table stored as ``<name>.parquet``, under the load schema."""
    return read_parquet_table(spark, source_dir, name, LOAD_SCHEMA)
