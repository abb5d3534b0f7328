"""Class moments for wide vectors whose p-by-p matrix is too large for a single row or task.

The upper triangle is split into square tiles. Each task computes cross-products over bounded chunks
of rows, one tile at a time. Each partial tile stores its own count and means, so tiles can be merged
independently (Chan, Golub and LeVeque, 1979) and only one pass over the data is needed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from separatrix.functions.arrow import build_output_schema, to_lists, to_tensor
from separatrix.functions.sql import array, project, quote_all, struct
from separatrix.operators.blocks import map_by_key
from separatrix.operators.examples import Examples
from separatrix.operators.merging import merge_in_tree
from separatrix.operators.sampling import require_positive

# Larger chunks mean fewer partial tiles to shuffle. This many rows per feature keeps the tiles
# small relative to the input, but the chunk byte limits take precedence.
_ROWS_PER_FEATURE = 16
_MIN_CHUNK_BYTES = 4 << 20
_MAX_CHUNK_BYTES = 128 << 20

_TILE_KEYS = ("first_i", "first_j")

# Tile state: row count, class count, means of the two feature ranges, and centred cross-products.
_Tile = tuple[int, int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TiledMoments:
    """Alternative to ``Moments`` for covariances, with one row per group, ``label`` and tile."""

    frame: DataFrame
    width: int
    classes: tuple[int, ...] | None
    by: tuple[str, ...] = ()

    def pooled(self) -> TiledMoments:
        """Sum tiles across classes, which shuffles far less data than summing individual entries."""

        def sum_states(states: Iterator[bytes]) -> bytes:
            tiles = map(pickle.loads, states)
            return pickle.dumps(reduce(lambda a, b: tuple(map(np.add, a, b)), tiles))

        return replace(
            self, frame=merge_in_tree(self.frame, [*self.by, *_TILE_KEYS], sum_states)
        )

    def cells(self) -> DataFrame:
        """Return the centred cross-product ``m2`` of features ``i`` and ``j``, with ``n_rows``.

        ``n_classes`` is the number of classes contributing to each entry.
        """
        keys = [name for name in self.frame.columns if name != "state"]

        def deserialize_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[n : n + 1] for batch in batches for n in range(len(batch))
            ):
                n_rows, n_classes, _, _, m2 = pickle.loads(row["state"][0].as_py())
                sizes = {
                    "n_rows": [n_rows],
                    "n_classes": [n_classes],
                    "_side": [m2.shape[1]],
                }
                key_values = {key: row[key] for key in keys}
                yield pa.record_batch(key_values | sizes | {"m2": to_lists(m2[None])})

        extra_fields = dict.fromkeys(["n_rows", "n_classes", "_side"], LongType())
        schema = build_output_schema(
            self.frame, keys, extra_fields | {"m2": ArrayType(DoubleType())}
        )
        i = "int(first_i + _cell DIV _side)"
        j = "int(first_j + _cell % _side)"
        mirrored = array([struct(i=i, j=j), struct(i=j, j=i)])
        coordinates = f"slice({mirrored}, 1, 1 + int(first_i < first_j))"
        return (
            self.frame.mapInArrow(deserialize_tiles, schema)
            .selectExpr("* EXCEPT (m2)", "posexplode(m2) AS (_cell, m2)")
            .selectExpr(
                "* EXCEPT (first_i, first_j, _side, _cell)", f"inline({coordinates})"
            )
        )

    def diagonal(self) -> DataFrame:
        """Return the ``cells`` where ``i`` = ``j``, deserializing only the diagonal tiles."""
        return (
            replace(self, frame=self.frame.where("first_i = first_j"))
            .cells()
            .where("i = j")
        )


def tiled_moments(examples: Examples, tile_width: int = 256) -> TiledMoments:
    """Compute ``class_moments`` in tiles, with at most ``tile_width`` squared entries per row."""
    require_positive(tile_width=tile_width)
    keys = [*examples.by, "label"]
    width = examples.width

    def compute_tiles(chunk: pa.Table) -> Iterator[pa.Table]:
        vectors = to_tensor(chunk["features"], width)
        # Subtracting the first row keeps the variance of a constant feature at exactly zero.
        centred = vectors - vectors[0]
        shift = centred.mean(axis=0)
        centred -= shift
        mean = vectors[0] + shift
        key_values = {key: chunk[key].take([0]) for key in keys}
        for offsets in combinations_with_replacement(range(0, width, tile_width), 2):
            i, j = (slice(start, start + tile_width) for start in offsets)
            tile = len(chunk), 1, mean[i], mean[j], centred[:, i].T @ centred[:, j]
            tile_key = {name: [start] for name, start in zip(_TILE_KEYS, offsets)}
            yield pa.table(key_values | tile_key | {"state": [pickle.dumps(tile)]})

    def merge_states(states: Iterator[bytes]) -> bytes:
        return pickle.dumps(reduce(_merge_tiles, map(pickle.loads, states)))

    df = project(examples.labelled().frame, *keys, "features").sortWithinPartitions(
        *quote_all(keys)
    )
    extra_fields = dict.fromkeys(_TILE_KEYS, LongType()) | {"state": BinaryType()}
    chunk_bytes = min(
        max(8 * _ROWS_PER_FEATURE * width**2, _MIN_CHUNK_BYTES), _MAX_CHUNK_BYTES
    )
    tiles_df = map_by_key(
        df,
        keys,
        compute_tiles,
        build_output_schema(df, keys, extra_fields),
        chunk_bytes,
    )
    merged_df = merge_in_tree(tiles_df, [*keys, *_TILE_KEYS], merge_states)
    return TiledMoments(merged_df, width, examples.classes, examples.by)


def _merge_tiles(first: _Tile, second: _Tile) -> _Tile:
    (n, _, mean_i, mean_j, m2), (other_n, _, other_i, other_j, other_m2) = first, second
    delta_i = other_i - mean_i
    delta_j = other_j - mean_j
    weight = other_n / (n + other_n)
    correction = np.outer(delta_i, delta_j) * (n * weight)
    return (
        n + other_n,
        1,
        mean_i + delta_i * weight,
        mean_j + delta_j * weight,
        m2 + other_m2 + correction,
    )
