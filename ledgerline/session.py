"""Session-level settings the jobs rely on.

Jobs that write intermediate tables or streaming state put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
session; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if the cluster names none."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder for their tables and state")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one run's tables or state."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def fresh_database_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared folder and read back: its lineage ends there."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
