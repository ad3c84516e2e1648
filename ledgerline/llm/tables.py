"""Reading the text and vector tables, and Arrow helpers the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def by_batch(function: Callable[[pa.RecordBatch], dict[str, object]], names: list[str],
             types: list[pa.DataType]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that turns each batch into columns, given by name, of the stated types."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t)
                     for c, t in zip((columns[n] for n in names), types)], names=names)
    return run


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The batch's texts, with null read as empty."""
    return [text or "" for text in batch.column(batch.schema.get_field_index(name)).to_pylist()]
