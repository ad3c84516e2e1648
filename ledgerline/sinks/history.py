"""Versions of a store table in blocks: recording them, going back to one, and clearing the others away.

A version is the list of the table's partitions at a moment.  As no load changes the files of an earlier one, going back
only points the table to the partitions that it had, without reading the shop or writing a row.  Records are kept in the
folder ``versions`` beside the table's loads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sinks.blocks import BLOCK, LOAD, add_partitions, drop_partitions, loads_of_this_run, partitions_of
from ledgerline.sinks.tables import table_location

RECORDS = f"version string, recorded_at timestamp_ntz, removed boolean, {BLOCK} bigint, {LOAD} string, location string"


def _records_folder(spark: SparkSession, name: str) -> str:
    return f"{table_location(spark, name).rstrip('/')}/versions"


def record_version(spark: SparkSession, name: str, at: dt.datetime | None = None) -> str:
    """Note the table's present state under a new version name, which is returned."""
    version = uuid.uuid4().hex
    parts = (spark.table(name).select(BLOCK, LOAD, F.regexp_replace("_metadata.file_path", "/[^/]+$", "").alias("location"))
             .distinct())
    # An empty table has a version too, so each one starts with a row that names no partition.
    head = spark.createDataFrame([(None, None, None)], f"{BLOCK} bigint, {LOAD} string, location string")
    now = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (head.unionByName(parts).select(F.lit(version).alias("version"), F.lit(now).cast("timestamp_ntz").alias("recorded_at"),
                                    F.lit(False).alias("removed"), BLOCK, LOAD, "location")
     .coalesce(1).write.mode("append").parquet(_records_folder(spark, name)))
    return version


def table_versions(spark: SparkSession, name: str) -> DataFrame:
    """(version, recorded_at) of all versions that the table can go back to."""
    return (spark.read.schema(RECORDS).parquet(_records_folder(spark, name)).groupBy("version")
            .agg(F.min("recorded_at").alias("recorded_at"), F.max("removed").alias("removed")).where("NOT removed").drop("removed"))


def restore_version(spark: SparkSession, name: str, version: str) -> None:
    """Put the table back as it stood when ``version`` was recorded.

    The version's partitions are added before any other is dropped, so the table stays readable if this fails, and it can
    simply be run again.  Until then the table may hold rows of both states.
    """
    if table_versions(spark, name).where(F.col("version") == version).isEmpty():
        raise ValueError(f"table {name} has no version {version}")
    rows = (spark.read.schema(RECORDS).parquet(_records_folder(spark, name))
            .where((F.col("version") == version) & F.col(LOAD).isNotNull()).collect())
    wanted = {(row[BLOCK], row[LOAD]): row["location"] for row in rows}
    present = partitions_of(spark, name)
    add_partitions(spark, name, {part: where for part, where in wanted.items() if part not in present})
    drop_partitions(spark, name, [part for part in present if part not in wanted])


def remove_other_versions(spark: SparkSession, name: str, version: str) -> list[str]:
    """Remove all versions but ``version``, which the table must be in; folders that are left for the caller.

    Files that this run wrote and the table no longer reads are deleted.  Those of earlier runs aren't this run's to
    delete: their folders are returned.  Queries that still read a removed version fail.
    """
    folder = _records_folder(spark, name)
    records = spark.read.schema(RECORDS).parquet(folder)
    present = partitions_of(spark, name)
    kept = records.where((F.col("version") == version) & F.col(LOAD).isNotNull()).select(BLOCK, LOAD).collect()
    if {tuple(row) for row in kept} != present:
        raise ValueError(f"table {name} isn't in version {version}")
    others = table_versions(spark, name).where(F.col("version") != version)
    (others.select("version", "recorded_at", F.lit(True).alias("removed"), F.lit(None).cast("bigint").alias(BLOCK),
                   F.lit(None).cast("string").alias(LOAD), F.lit(None).cast("string").alias("location"))
     .coalesce(1).write.mode("append").parquet(folder))
    mine = loads_of_this_run(table_location(spark, name))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for load_id, (load_folder, blocks) in mine.items():
        for block in [block for block in blocks if (block, load_id) not in present]:
            path = hadoop.Path(f"{load_folder}/{BLOCK}={block}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            blocks.remove(block)
    left = records.where(F.col(LOAD).isNotNull()).select(BLOCK, LOAD, "location").distinct().collect()
    return sorted(row["location"] for row in left if row[LOAD] not in mine and (row[BLOCK], row[LOAD]) not in present)
