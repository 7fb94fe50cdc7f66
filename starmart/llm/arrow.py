"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.session import ship_package

SLICE_BYTES = 8 << 20


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that ``column`` holds about ``max_bytes`` at most, or one row where that is longer."""
    for batch in batches:
        pieces = -(-batch.column(column).nbytes // max_bytes) or 1
        rows = max(1, batch.num_rows // pieces)
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.num_rows > 1 and part.column(column).nbytes > 4 * max_bytes:
                yield from (part.slice(i, 1) for i in range(part.num_rows))
            else:
                yield part


def map_batches(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], dict[str, object]], schema: str
) -> DataFrame:
    """Apply ``function`` to small Arrow batches of ``df``; it returns the output columns by name."""
    kinds = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [_as_array(columns[field.name], field.type) for field in kinds], schema=kinds
            )

    return map_arrow(df, run, schema)


def map_arrow(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` for functions of this package, which workers get sent."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[list[dict]]], schema: str
) -> DataFrame:
    """``map_arrow`` for functions that give their rows as lists of dictionaries."""
    kinds = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in function(batches):
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return map_arrow(df, run, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _as_array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)
