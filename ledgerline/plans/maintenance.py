"""Warehouse maintenance: routing, partitioned export, erasure and source snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import format_month, normalized_text
from ledgerline.schema import ADDRESS_KEYS, LOAD_COLUMNS, LOAD_SCHEMA, SOURCE_SCHEMAS
from ledgerline.sinks.blocks import BLOCK, LOAD, append_by_store, create_store_table, kept_in_blocks, replace_blocks
from ledgerline.sinks.tables import (
    new_version_path,
    qualified,
    refuse_other_store,
    replace_table,
    store_table,
    table_exists,
    validate_identifier,
)
from ledgerline.sources.tables import ShopTables, check_schema


def route_by_store(spark: SparkSession, lines: DataFrame, base: str, folder: str,
                   database: str | None = None) -> DataFrame:
    """Append each store's rows to its own table ``<base>_<env>``, kept in blocks of orders; one report row per store.

    Every env is validated before anything is written.  One write serves all stores, and its folders become
    partitions of their tables.  The list of stores (one row each) is the only data brought to the Spark driver.
    """
    envs = sorted(row["_env"] for row in lines.select("_env").distinct().collect() if validate_identifier(row["_env"]))
    if len({env.lower() for env in envs}) < len(envs):
        raise ValueError(f"store names that differ only in case would share a table: {envs}")
    tables = {env: qualified(database, store_table(base, env)) for env in envs}
    for env, name in tables.items():
        refuse_other_store(spark, name, env)
        if table_exists(spark, name) and not kept_in_blocks(spark, name):
            raise ValueError(f"table {name} isn't kept in blocks of orders")
    root = folder.rstrip("/")
    for env, name in tables.items():
        if not table_exists(spark, name):
            create_store_table(spark, name, new_version_path(f"{root}/{store_table(base, env)}"))
    rows = append_by_store(spark, lines, tables, new_version_path(f"{root}/routed")) if envs else {}
    return spark.createDataFrame([(env, store_table(base, env), rows[env]) for env in envs],
                                 "_env string, table_name string, rows_written bigint")


# Folder of a snapshot's row counts, beside its tables.
MANIFEST = "manifest"
MANIFEST_COLUMNS = "table_name string, row_count bigint"

EXPORT_SCHEMA = T.StructType([*LOAD_SCHEMA.fields, T.StructField("month", T.StringType(), True)])


def export_by_month(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write ``lines`` to ``path`` as Parquet partitioned by store and order month, replacing it.

    Rows are rebalanced on (store, month) before the write: adaptive execution
    packs small months into shared tasks and splits a month larger than the
    advisory partition size over several, so each folder gets a few large
    files rather than one per input task, and no month lands in one task.
    Returns rows written per (_env, month), read back from the folder.
    """
    (lines.withColumn("month", format_month("post_date"))
     .hint("rebalance", "_env", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("_env", "month").parquet(path))
    written = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    return written.groupBy("_env", "month").agg(F.count(F.lit(1)).alias("rows"))


def _belongs_to(email: str) -> Column:
    return normalized_text("_billing_email") == F.lit(email.strip().lower())


def erased(lines: DataFrame, email: str) -> DataFrame:
    """``lines`` with the 17 billing and shipping columns nulled on rows of the given customer."""
    match = _belongs_to(email)
    cols = [F.when(match, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in ADDRESS_KEYS
            else F.col(c) for c in lines.columns]
    return lines.select(*cols)


def erase_customer(spark: SparkSession, table: str, email: str, folder: str | None = None) -> list[str]:
    """Erase one customer's personal data from ``table``; returns the folders that the table no longer reads.

    A table in blocks is rewritten only where it holds the customer's orders, any other as a whole.  No file of the
    table holds the data afterwards.  The returned folders still do; they are left for queries that are reading them,
    and the caller must delete them once those have ended.
    """
    if not kept_in_blocks(spark, table):
        return [replace_table(spark, table, erased(spark.table(table), email), folder)]
    held = spark.table(table).where(_belongs_to(email)).select(BLOCK).distinct()
    blocks = [row[BLOCK] for row in held.collect()]
    old = spark.table(table).where(F.col(BLOCK).isin(blocks))
    folders = sorted({file.rsplit("/", 1)[0] for file in old.inputFiles()}) if blocks else []
    replace_blocks(spark, table, erased(old.drop(BLOCK, LOAD), email), blocks)
    return folders


def snapshot_tables(spark: SparkSession, tables: ShopTables, path: str) -> DataFrame:
    """Validate and copy the seven source tables under ``path/<table>``; row counts per table.

    Every table is checked against its declared schema before the first write.  The counts are written last, as
    the snapshot's manifest: a folder without one is a snapshot that was never finished (see ``read_snapshot``).
    """
    checked = {name: check_schema(df, SOURCE_SCHEMAS[name], name) for name, df in tables.as_dict().items()}
    counts = []
    for name, df in checked.items():
        observed = Observation()
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            f"{path.rstrip('/')}/{name}")
        counts.append((name, int(observed.get["rows"])))
    manifest = f"{path.rstrip('/')}/{MANIFEST}"
    spark.createDataFrame(counts, MANIFEST_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(manifest)
    return spark.read.schema(MANIFEST_COLUMNS).parquet(manifest)


def read_snapshot(spark: SparkSession, path: str) -> ShopTables:
    """The tables of a complete snapshot; an error if the snapshot was never finished or has lost rows."""
    root = path.rstrip("/")
    try:
        counts = {row["table_name"]: row["row_count"] for row in spark.read.parquet(f"{root}/{MANIFEST}").collect()}
    except AnalysisException as error:
        raise ValueError(f"{path} holds no complete snapshot") from error
    frames = {name: check_schema(spark.read.parquet(f"{root}/{name}"), SOURCE_SCHEMAS[name], name) for name in counts}
    short = [name for name, df in frames.items() if df.count() != counts[name]]
    if short:
        raise ValueError(f"tables of the snapshot {path} don't have the rows its manifest states: {short}")
    return ShopTables(**frames)


# Reference SQL (DuckDB) of what the maintenance jobs write, over tables registered under their names.
ROUTED_ROWS_SQL = """
SELECT _env, 'order_lines_' || _env AS table_name, count(*) AS rows_written FROM loaded_lines GROUP BY _env
"""


def exported_rows_sql(compacted_sql: str) -> str:
    return f"SELECT _env, strftime(post_date, '%Y-%m') AS month, count(*) AS rows FROM ({compacted_sql}) c GROUP BY ALL"


def erased_rows_sql(email: str) -> str:
    cols = ", ".join(
        f"CASE WHEN lower(trim(_billing_email, ' ')) = '{email.strip().lower()}' THEN NULL ELSE {c} END AS {c}"
        if c in ADDRESS_KEYS else c for c in LOAD_COLUMNS)
    return f"SELECT {cols} FROM loaded_lines"


SNAPSHOT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_SCHEMAS)
