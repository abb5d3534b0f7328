"""Serialize index cells as compressed pages small enough for any row format."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, LongType, StructType

from separatrix.functions.arrow import (
    build_output_schema,
    release_memory,
    to_tensor,
    to_vector,
)
from separatrix.functions.sql import quote_all
from separatrix.operators.neighbours.trees import Tree
from separatrix.session import shuffle_partitions

PAGE_BYTES = 1 << 20

# Compute a cell's radius in chunks of this many elements.
_SLICE_ELEMENTS = 1 << 18

_VECTOR_TYPE = pa.list_(pa.float64())
_EXTENT_TYPE = pa.struct(
    {"n_rows": pa.int64(), "centre": _VECTOR_TYPE, "radius": pa.float64()}
    | {"low": _VECTOR_TYPE, "high": _VECTOR_TYPE}
)


def build_pages(rows: DataFrame, keys: Sequence[str], width: int, k: int) -> DataFrame:
    """Build each cell's k-d tree and serialize the cell. ``_page`` 0 also holds its ``_extent``."""

    def build_cell(cell: pa.Table) -> pa.Table:
        pages = to_pages(cell)
        release_memory()
        return pages

    def to_pages(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("row_id")
        points = to_tensor(cell["features"], width)
        with np.errstate(over="ignore", invalid="ignore"):
            tree = Tree.grow(points, k)
            centre = points.mean(axis=0)
            chunks = np.array_split(
                points, min(points.size // _SLICE_ELEMENTS + 1, len(points))
            )
            radius = np.max(
                [np.linalg.norm(chunk - centre, axis=1).max() for chunk in chunks]
            )
        extent = len(points), centre, radius, points.min(axis=0), points.max(axis=0)
        body = _serialize_cell(cell.drop_columns(keys), tree)
        pages = [
            body[start : start + PAGE_BYTES]
            for start in range(0, len(body), PAGE_BYTES)
        ]
        return pa.table(
            {key: pa.repeat(cell[key][0], len(pages)) for key in keys}
            | {"_page": np.arange(len(pages)), "_body": pa.array(pages, pa.binary())}
            | {"_extent": pa.array([extent, *[None] * (len(pages) - 1)], _EXTENT_TYPE)}
        )

    added_columns = {
        "_page": LongType(),
        "_body": BinaryType(),
        "_extent": from_arrow_type(_EXTENT_TYPE),
    }
    cells = rows.repartition(shuffle_partitions(rows.sparkSession), *quote_all(keys))
    return cells.groupBy(*quote_all(keys)).applyInArrow(
        build_cell, build_output_schema(rows, keys, added_columns)
    )


def read_page_rows(
    pages: DataFrame, keys: Sequence[str], columns: StructType
) -> DataFrame:
    """Deserialize the pages of complete cells into rows of keys, ``features`` and ``columns``."""
    added_columns = {"features": from_arrow_type(_VECTOR_TYPE)} | {
        f.name: f.dataType for f in columns
    }

    def read_cell(cell: pa.Table) -> pa.Table:
        rows, _ = deserialize_cell(cell)
        key_columns = {key: pa.repeat(cell[key][0], len(rows)) for key in keys}
        return pa.table(key_columns | {name: rows[name] for name in added_columns})

    return pages.groupBy(*quote_all(keys)).applyInArrow(
        read_cell, build_output_schema(pages, keys, added_columns)
    )


def deserialize_cell(pages: pa.Table) -> tuple[pa.Table, Tree]:
    """Return one cell's rows, sorted by id, and its k-d tree."""
    body = b"".join(pages.sort_by("_page")["_body"].to_pylist())
    rows = pa.ipc.open_stream(
        body, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    nodes = pa.ipc.read_tensor(pa.BufferReader(rows.schema.metadata[b"nodes"]))
    return rows, Tree(to_vector(rows["_order"]), nodes.to_numpy())


def _serialize_cell(rows: pa.Table, tree: Tree) -> bytes:
    nodes = pa.BufferOutputStream()
    body = pa.BufferOutputStream()
    pa.ipc.write_tensor(pa.Tensor.from_numpy(tree.nodes), nodes)
    rows = rows.append_column("_order", pa.array(tree.order))
    rows = rows.replace_schema_metadata({"nodes": nodes.getvalue().to_pybytes()})
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(body, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return body.getvalue().to_pybytes()
