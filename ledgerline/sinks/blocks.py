"""Store tables in blocks of orders, so that a load rewrites only the blocks it touches.

A store's order-line table is partitioned by ``order_block`` (the first order id of a range of ids) and ``load_id``.
All versions of a line share its order id, so they lie in one block.

* An append writes its rows to a folder of its own and adds one partition for each block in it.
* A rewrite of some blocks writes their new content to a folder of its own, adds its partitions and drops the
  blocks' earlier ones.  Other blocks keep their files.

No file is ever changed or written over, so running readers aren't disturbed.  A rewrite that fails before its
partitions are added leaves the table as it was.  One that stops between adding and dropping leaves rows twice, as an
append does, and the next compaction removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.versions import compact_versions
from ledgerline.schema import LOAD_SCHEMA
from ledgerline.sinks.tables import table_exists, table_location, with_columns_of

BLOCK, LOAD = "order_block", "load_id"
STORE = "_store"
SIZE_PROPERTY = "orders_per_block"

#: A block of this many order ids holds some 100 MB of lines.
ORDERS_PER_BLOCK = 250_000
#: Partitions added or dropped in one statement.
STATEMENT_PARTITIONS = 500

# Loads that this process wrote: {load id: (table folder, load folder, blocks)}.
_loads: dict[str, tuple[str, str, set[int]]] = {}

WRITTEN = re.compile(rf"^(.*?/(?:{STORE}=([^/]*)/)?{BLOCK}=(-?[0-9]+))/[^/]+$")


def orders_per_block(spark: SparkSession, name: str) -> int | None:
    """The block size of table ``name``; None if it isn't kept in blocks."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == SIZE_PROPERTY).collect()
    return int(rows[0]["value"]) if rows else None


def create_store_table(spark: SparkSession, name: str, folder: str, block_size: int = ORDERS_PER_BLOCK) -> None:
    """An empty order-line table in blocks, whose loads are written under ``folder``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LOAD_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}, {BLOCK} BIGINT, {LOAD} STRING) USING parquet "
              f"PARTITIONED BY ({BLOCK}, {LOAD}) LOCATION '{folder.rstrip('/')}' TBLPROPERTIES ('{SIZE_PROPERTY}' = '{block_size}')")


def store_lines(spark: SparkSession, name: str) -> DataFrame:
    """The order lines of table ``name``, without the columns that only arrange it."""
    return spark.table(name).drop(BLOCK, LOAD)


def block_of(size: int | Column) -> Column:
    """The block of a row's order; lines without an order id share block 0."""
    return F.coalesce(F.col("order_id") - F.pmod("order_id", F.lit(size) if isinstance(size, int) else size), F.lit(0))


def _written(spark: SparkSession, lines: DataFrame, folder: str, by: Sequence[str],
             counts: Mapping[str, Column]) -> tuple[dict[tuple[str | None, int], str], dict[str, int]]:
    """Write ``lines`` to the new ``folder``: ({(store or None, block): location}, rows that meet each of ``counts``)."""
    observed = Observation()
    counted = lines.observe(observed, *(F.count(F.when(met, 1)).alias(name) for name, met in counts.items()))
    counted.hint("rebalance", *by).write.partitionBy(*by).parquet(folder)
    found = {}
    for file in spark.read.schema(lines.drop(*by).schema).parquet(folder).inputFiles():
        if match := WRITTEN.match(file):
            found[match[2], int(match[3])] = match[1]
    return found, observed.get


def _alter(spark: SparkSession, name: str, action: str, partitions: Sequence[str]) -> None:
    for at in range(0, len(partitions), STATEMENT_PARTITIONS):
        separator = " " if action.startswith("ADD") else ", "
        spark.sql(f"ALTER TABLE {name} {action} {separator.join(partitions[at:at + STATEMENT_PARTITIONS])}")


def partitions_of(spark: SparkSession, name: str) -> set[tuple[int, str]]:
    """(block, load id) of all partitions of a table in blocks."""
    found = (re.split("[=/]", row["partition"]) for row in spark.sql(f"SHOW PARTITIONS {name}").collect())
    return {(int(block), load) for _, block, _, load in found}


def add_partitions(spark: SparkSession, name: str, locations: Mapping[tuple[int, str], str]) -> None:
    _alter(spark, name, "ADD", [f"PARTITION ({BLOCK}={block}, {LOAD}='{load}') LOCATION '{location}'"
                                for (block, load), location in sorted(locations.items())])
    spark.catalog.refreshTable(name.replace("`", ""))


def drop_partitions(spark: SparkSession, name: str, partitions: Collection[tuple[int, str]]) -> None:
    """Take partitions out of the table; their files stay."""
    _alter(spark, name, "DROP IF EXISTS", [f"PARTITION ({BLOCK}={block}, {LOAD}='{load}')" for block, load in sorted(partitions)])
    spark.catalog.refreshTable(name.replace("`", ""))


def loads_of_this_run(table_folder: str) -> dict[str, tuple[str, set[int]]]:
    """{load id: (folder, blocks)} of the loads that this process appended to the table in ``table_folder``."""
    return {load: (folder, blocks) for load, (table, folder, blocks) in _loads.items() if table == table_folder}


def append_lines(spark: SparkSession, name: str, lines: DataFrame) -> int:
    """Append ``lines`` to a table in blocks; rows appended."""
    load_id, table_folder = uuid.uuid4().hex, table_location(spark, name)
    folder = f"{table_folder}/load-{load_id}"
    dealt = with_columns_of(spark.table(name), lines, (BLOCK, LOAD)).withColumn(BLOCK, block_of(orders_per_block(spark, name)))
    found, rows = _written(spark, dealt, folder, [BLOCK], {"rows": F.lit(True)})
    _loads[load_id] = table_folder, folder, {block for _, block in found}
    add_partitions(spark, name, {(block, load_id): location for (_, block), location in found.items()})
    return rows["rows"]


def append_by_store(spark: SparkSession, lines: DataFrame, tables: Mapping[str, str], folder: str) -> dict[str, int]:
    """Append the lines of every store to its own table in blocks (``tables``: store to table name); rows by store.

    All stores are written at once, so the lines are read once however many stores there are.

    ``folder`` must be new: the rows stay there, and the tables' new partitions point to them.
    """
    load_id = uuid.uuid4().hex
    sizes = F.create_map(*(F.lit(x) for env, name in tables.items() for x in (env, orders_per_block(spark, name))))
    dealt = (lines.select(*LOAD_SCHEMA.fieldNames()).withColumn(STORE, F.col("_env"))
             .withColumn(BLOCK, block_of(sizes[F.col("_env")])))
    found, rows = _written(spark, dealt, folder, [STORE, BLOCK], {env: F.col(STORE) == env for env in tables})
    for env, name in tables.items():
        add_partitions(spark, name, {(block, load_id): location for (store, block), location in found.items() if store == env})
    return rows


def replace_blocks(spark: SparkSession, name: str, lines: DataFrame, blocks: Collection[int]) -> int:
    """Replace all rows of ``blocks`` by ``lines``, which may read the table itself; rows written.

    ``lines`` must belong to these blocks.  A block without rows in it becomes empty.
    """
    if not blocks:
        return 0
    old = partitions_of(spark, name)
    rows = append_lines(spark, name, lines)
    drop_partitions(spark, name, [(block, load) for block, load in old if block in set(blocks)])
    return rows


def duplicated_blocks(lines: DataFrame, keys: Sequence[str]) -> list[int]:
    """Blocks in which a key has several rows; only the key columns are read."""
    found = (lines.groupBy(BLOCK, *keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
             .select(BLOCK).distinct().collect())
    return sorted(row[BLOCK] for row in found)


def compact_blocks(spark: SparkSession, name: str, keys: Sequence[str]) -> list[int]:
    """Keep the newest version of each line, rewriting only the blocks that hold several; those blocks."""
    table = spark.table(name)
    blocks = duplicated_blocks(table, keys)
    if blocks:
        lines = table.where(F.col(BLOCK).isin(blocks)).drop(BLOCK, LOAD)
        replace_blocks(spark, name, compact_versions(lines, list(keys)), blocks)
    return blocks


def upsert_lines(spark: SparkSession, name: str, updates: DataFrame, keys: Sequence[str]) -> None:
    """Rows of ``updates`` replace the table's rows with the same keys; ``updates`` is read twice."""
    blocks = [row[0] for row in updates.select(block_of(orders_per_block(spark, name))).distinct().collect()]
    current = spark.table(name).where(F.col(BLOCK).isin(blocks)).drop(BLOCK, LOAD)
    kept = current.join(updates.select(*keys), list(keys), "left_anti").select(*current.columns)
    replace_blocks(spark, name, kept.unionByName(updates, allowMissingColumns=True), blocks)


def kept_in_blocks(spark: SparkSession, name: str) -> bool:
    return table_exists(spark, name) and orders_per_block(spark, name) is not None
