"""Conversions between Arrow batches and NumPy arrays, for use inside tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

ArrowColumn = pa.Array | pa.ChunkedArray


def build_output_schema(
    df: DataFrame, kept: Sequence[str], added: Mapping[str, DataType]
) -> StructType:
    """The schema of a task's output: the columns ``kept``, followed by new ones."""
    types = {name: df.schema[name].dataType for name in kept} | dict(added)
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def release_memory() -> None:
    """Hand freed memory back to the system. Allocators keep it, and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(column: ArrowColumn) -> np.ndarray:
    """A column of scalars as a one-dimensional array."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_tensor(column: ArrowColumn, *shape: int) -> np.ndarray:
    """A column of equally long lists as an array with one entry of ``shape`` per row."""
    return to_vector(to_contiguous_array(column).flatten()).reshape(len(column), *shape)


def to_lists(tensor: np.ndarray) -> pa.ListArray:
    """One flat list per entry of an array's first axis."""
    return to_ragged(tensor.ravel(), np.full(len(tensor), math.prod(tensor.shape[1:])))


def to_ragged(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values cut into lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def to_structs(fields: Mapping[str, np.ndarray], valid: np.ndarray) -> pa.StructArray:
    """Named arrays as a column of structs of numbers and flat lists, null where not ``valid``."""
    columns = [pa.array(v) if v.ndim == 1 else to_lists(v) for v in fields.values()]
    return pa.StructArray.from_arrays(
        columns, names=list(fields), mask=pa.array(~valid)
    )


def key_tuples(table: pa.Table, keys: Sequence[str]) -> list[tuple]:
    """The values of the columns ``keys`` as one tuple per row."""
    if not keys:
        return [()] * table.num_rows
    return list(zip(*(table[key].to_pylist() for key in keys)))


def group_indices_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each key of a batch with the positions of its rows."""
    positions = np.arange(batch.num_rows)
    if not keys:
        yield (), positions
        return
    table = pa.table({key: batch[key] for key in keys} | {"_position": positions})
    groups = table.group_by(keys, use_threads=False).aggregate([("_position", "list")])
    members = to_contiguous_array(groups["_position_list"])
    pieces = np.split(to_vector(members.flatten()), to_vector(members.offsets)[1:-1])
    yield from zip(key_tuples(groups, keys), pieces)
