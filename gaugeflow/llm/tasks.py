"""Helpers for applying a Python generator to each partition, using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Each batch of texts is held in several copies, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_MAX_BATCH_BYTES))


def map_partitions(
    df: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming its rows as tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for rows in bounded_batches(func(iter_rows(batches)), arrow_schema):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_batches(df, process_batches, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming its rows as Arrow batches."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def bounded_batches(
    rows: Rows,
    schema: pa.Schema,
    max_rows: int = _MAX_BATCH_ROWS,
    max_size: int = _MAX_BATCH_BYTES,
) -> Iterator[list[tuple]]:
    """Group rows into batches, flushing each when it reaches ``max_rows`` or ``max_size``.

    Size is the total bytes, characters and elements in variable-length fields. Without this limit,
    consecutive very long texts would be buffered together and overflow an Arrow array.
    """
    var_length_indices = [
        i for i, field in enumerate(schema) if not pa.types.is_primitive(field.type)
    ]
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        batch_size += sum(len(row[i]) for i in var_length_indices if row[i] is not None)
        if len(batch) == max_rows or batch_size >= max_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Batches) -> Rows:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            columns = batch.slice(start, _MAX_BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))
