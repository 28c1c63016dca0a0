"""Run vectorised text operations on Arrow batches of roughly equal byte size.

Spark passes thousands of rows to a task at once, regardless of their length. Re-batching by byte
size keeps each operator's intermediate arrays small and uniformly sized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.workers import ship_library

BATCH_BYTES = 2 << 20
# Fixed overhead added to each row's size, which caps the row count when rows are very small.
_ROW_OVERHEAD_BYTES = 1 << 10
_PYTHON_BATCH_ROWS = 128
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the zero-based offsets of its strings."""
    _, offsets, data = (binary_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the zero-based offsets of its lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def strings_from_offsets(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow ``string`` or ``binary`` array. Inverse of :func:`byte_view`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lists_from_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Inverse of :func:`list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each row, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def slice_by_bytes(values: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_bytes``. An oversized row gets its own slice."""
    offsets = (
        4 * list_view(values)[1]
        if pa.types.is_nested(values.type)
        else byte_view(values)[1]
    )
    cumulative_bytes = offsets + _ROW_OVERHEAD_BYTES * np.arange(len(offsets))
    start = 0
    while start < len(values):
        end = (
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + batch_bytes, "right"
                )
            )
            - 1
        )
        yield slice(start, start := max(end, start + 1))


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless it is already set.

    Each task holds several off-heap copies of a batch, and batches can reach 64 MB by default.
    """
    ship_library(spark.sparkContext)
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, 4 * BATCH_BYTES)


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, input_col: Column
) -> Column:
    """Apply a vectorised function to a column in size-limited Arrow batches."""
    _configure_session(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in slice_by_bytes(batch)]
        )

    return F.arrow_udf(apply, return_type)(input_col)


def apply_row_udf(func: Callable, return_type: str, *input_cols: Column) -> Column:
    """Apply a row-wise function, converting only a small chunk to Python objects at a time."""
    _configure_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*batch: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(batch[0]), _PYTHON_BATCH_ROWS):
            values = [
                column[start : start + _PYTHON_BATCH_ROWS].to_pylist()
                for column in batch
            ]
            results.append(pa.array(map(func, *values), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(*input_cols)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields sequences of columns in ``schema`` order."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` is called once per key with both sides' rows."""
    _configure_session(left_df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(left_group, right_group)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left_df.groupBy(*key_cols)
        .cogroup(right_df.groupBy(*key_cols))
        .applyInArrow(apply, schema)
    )


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    """Split record batches by the byte size of ``text`` and yield the columns of each slice."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], batch_bytes):
            yield batch[row_slice].columns


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call ``func`` with the columns of each size-limited batch. It may return any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (func(*columns) for columns in iter_text_batches(batches, batch_bytes))

    return map_partitions(df, apply, schema)
