"""Apply Python functions to Arrow batches, materializing only a few megabytes of rows as Python objects at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024

Item = TypeVar("Item")


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of a batch, each at most `SLICE_BYTES` unless it is a single row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from iter_slices(batch.slice(0, len(batch) // 2))
        yield from iter_slices(batch.slice(len(batch) // 2))
    else:
        yield batch


def decode_utf8(raw: bytes | None) -> str:
    """Decode UTF-8 bytes. `None` becomes an empty string, and invalid bytes become replacement characters."""
    return raw.decode("utf-8", "replace") if raw else ""


def map_texts(
    text_col: Column,
    mapper_factory: Callable[[], Callable[[list[str]], Iterable]],
    return_type: str,
) -> Column:
    """Apply a Python function to a text column with an Arrow UDF, treating nulls as empty strings.

    `mapper_factory` is called once per task and returns a function that maps a list of texts to one value each.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            text_chunks = (
                [decode_utf8(raw) for raw in batch_slice.to_pylist()]
                for batch_slice in iter_slices(batch)
            )
            yield pa.concat_arrays(
                [pa.array(list(mapper(texts)), arrow_type) for texts in text_chunks]
            )

    return map_texts_udf(text_col.cast("binary"))


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into chunks, yielding each once its total size reaches `target_size`. The last may be smaller."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _estimate_row_bytes(row: tuple) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row if isinstance(value, (bytes, str, list))
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for batch_slice in iter_slices(batch):
            yield from zip(
                *(column.to_pylist() for column in batch_slice.columns), strict=True
            )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition's rows, in order and as tuples, through a function that yields any number of tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(
            transform(iter_rows(batches)), _estimate_row_bytes, SLICE_BYTES
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], arrow_schema
            )

    return df.mapInArrow(map_partition, output_schema)
