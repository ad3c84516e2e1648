"""Warehouse tables: append, replace without overwriting, and per-store routing.

Tables are external Parquet tables of the session catalog.  Each table lives
in its own folder and every rewrite writes a fresh version folder beside the
current one, then repoints the table with ``ALTER TABLE ... SET LOCATION``.
Files that a running query reads are therefore never overwritten, and a
rewrite that fails part-way leaves the table on its previous, complete folder.
Superseded folders are left for the caller to retire (``replace_table``
returns the old location).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import LOAD_COLUMNS

IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")


def validate_identifier(value, what: str = "store") -> str:
    """``value`` if it is made only of ASCII letters, digits and underscores, else ValueError."""
    if not isinstance(value, str) or not IDENTIFIER.fullmatch(value):
        raise ValueError(f"invalid {what} identifier: {value!r}")
    return value


def store_table(base: str, env: str) -> str:
    """The table name of one store: ``<base>_<env>``."""
    return f"{base}_{validate_identifier(env)}"


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def refuse_other_store(spark: SparkSession, name: str, env: str) -> None:
    """Fail if table ``name`` holds lines of a store other than ``env``.

    Table names ignore case, so stores named EN and en would otherwise share a table and replace each other's lines.
    """
    if table_exists(spark, name) and not spark.table(name).where(F.col("_env") != F.lit(env)).isEmpty():
        raise ValueError(f"table {name} belongs to another store than {env!r}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def new_version_path(root: str) -> str:
    """A fresh, never-used folder under ``root``."""
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    validate_identifier(database, "database")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Register existing Parquet data at ``location`` as an external table (nothing is copied)."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def create_table(spark: SparkSession, name: str, df: DataFrame, folder: str) -> int:
    """Create an external Parquet table at a fresh version folder under ``folder``; rows written."""
    observed = Observation()
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.format("parquet").option("path", new_version_path(folder)).saveAsTable(name.replace("`", ""))
    return int(observed.get["rows"])


def with_columns_of(target: DataFrame, df: DataFrame, leave_out: Collection[str] = ()) -> DataFrame:
    """``df`` in the columns of ``target``; columns that ``df`` lacks and a table was given later are null."""
    fields = [f for f in target.schema.fields if f.name not in leave_out]
    absent = [f.name for f in fields if f.name not in df.columns and f.name in LOAD_COLUMNS]
    if absent:
        raise ValueError(f"rows lack the columns {absent}")
    return df.select(*(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def append_rows(spark: SparkSession, name: str, df: DataFrame, folder: str | None = None) -> int:
    """Append ``df`` to table ``name``, creating it under ``folder`` if missing; rows appended."""
    if not table_exists(spark, name):
        if folder is None:
            raise ValueError(f"table {name} does not exist and no folder was given to create it")
        return create_table(spark, name, df, folder)
    target = spark.table(name)
    observed = Observation()
    counted = with_columns_of(target, df).observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.format("parquet").mode("append").saveAsTable(name.replace("`", ""))
    spark.catalog.refreshTable(name.replace("`", ""))
    return int(observed.get["rows"])


def replace_table(spark: SparkSession, name: str, df: DataFrame, folder: str | None = None) -> str:
    """Replace the content of ``name`` with ``df`` (which may read ``name`` itself).

    ``df`` is written to a new version folder under ``folder`` (by default
    beside the current one); only after the write succeeded is the table
    repointed.  Returns the superseded location.
    """
    old = table_location(spark, name)
    fresh = new_version_path(folder or old.rstrip("/").rsplit("/", 1)[0])
    df.write.format("parquet").save(fresh)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{fresh}'")
    spark.catalog.refreshTable(name.replace("`", ""))
    return old
