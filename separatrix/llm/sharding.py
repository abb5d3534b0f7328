"""Hilbert curve sharding using only DataFrame operations.

Each metadata dimension is quantised by rank, and the resulting cells are sorted by Hilbert index
and split into contiguous ranges. Each range is compact in every dimension, so a filter on any
dimension can skip most shards using their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from separatrix.functions.sql import aggregate, total, with_columns
from separatrix.functions.vectors import count_below
from separatrix.llm.rows import column, pack, unpack
from separatrix.operators.lookup import Lookup
from separatrix.operators.ordered import with_running_totals
from separatrix.session import materialize, run_concurrently
from separatrix.sources.store import TableStore, get_settings, with_settings

SHARDS, MANIFEST = "shards", "shard_manifest"
_MAX_BITS = 12


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    n_shards: int,
    id_col: str = "doc_id",
    size: str | Column | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add each row's Hilbert index ``curve``, its ``shard``, and its 0-based ``slot`` in the shard.

    Shard row counts differ by at most one. With ``size``, total sizes are balanced instead, to
    within the largest row; a size that is null or below 1 counts as 1. Each dimension, of any
    orderable type, is split into ``2**bits`` equal-frequency buckets, with nulls in the first.
    Rows in a cell are ordered by id, so a skewed cell spans several shards and tasks. Duplicate
    rows each get their own slot. The three columns replace any existing ones of the same name.
    """
    if n_shards < 1 or not 0 < bits <= _MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"need a shard, 1 to {_MAX_BITS} bits a dimension and 1 to 63 in all"
        )
    axes = {f"axis{i}": column(dimension) for i, dimension in enumerate(dimensions)}
    weight = F.lit(1) if size is None else F.greatest(column(size), F.lit(1))
    df = pack(docs, id=column(id_col), weight=weight.cast("long"), **axes)
    histogram = materialize(
        aggregate(df, list(axes), "count(*) AS n", "sum(weight) AS weight")
    )
    n_rows, total_weight = histogram.selectExpr(
        "ifnull(sum(n), 1)", "ifnull(sum(weight), 1)"
    ).first()

    quantize_jobs = (
        partial(_quantize_axis, histogram, axis, n_rows, bits) for axis in axes
    )
    for axis, bucket_cols in zip(
        axes, run_concurrently(docs.sparkSession, *quantize_jobs)
    ):
        bucket_expr = (
            f"IF({axis} IS NULL, 0, get(cells, {count_below('tops', axis, 2**bits)}))"
        )
        df = with_columns(df.withColumns(bucket_cols), {axis: bucket_expr}).drop(
            *bucket_cols
        )
    df = with_hilbert_index(df, list(axes), bits)

    df = with_running_totals(
        df, [], ["curve", "id"], {"place": "1L", "filled": "weight"}
    )
    shard_expr = (
        f"int(CAST(filled - weight AS decimal(20)) * {n_shards} DIV {total_weight})"
    )
    df = with_columns(df, {"shard": shard_expr})
    shard_offsets = Lookup(
        aggregate(df, ["shard"], "min(place) AS first_place"), ["shard"]
    )
    df = with_columns(shard_offsets.attach(df), {"slot": "place - first_place"})
    return unpack(df, "curve", "shard", "slot")


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the cell coordinate columns ``axes`` with their Hilbert index, ``curve``.

    Uses Skilling's method (2004): undo each level's reflections and swaps, interleave the bits, and
    decode the result as a Gray code.
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        mask = (1 << level) - 1
        for axis in axes:
            is_set = f"bit_get({axis}, {level}) = 1"
            swap = f"(({first_axis} ^ {axis}) & {mask})"
            updates = {axis: f"{axis} ^ IF({is_set}, 0, {swap})"}
            df = with_columns(
                df,
                updates | {first_axis: f"{first_axis} ^ IF({is_set}, {mask}, {swap})"},
            )
    bit_order = [(axis, level) for level in range(bits) for axis in reversed(axes)]
    gray_code = total(
        f"shiftleft(bigint(bit_get({axis}, {level})), {position})"
        for position, (axis, level) in enumerate(bit_order)
    )
    df = with_columns(df, {"curve": gray_code}).drop(*axes)
    for power in range((len(bit_order) - 1).bit_length()):
        df = with_columns(df, {"curve": f"curve ^ shiftright(curve, {1 << power})"})
    return df


def _quantize_axis(
    census: DataFrame, axis: str, n_rows: int, bits: int
) -> dict[str, Column]:
    """Return an axis's non-empty bucket ids as ``cells`` and their maximum values as ``tops``."""
    counts = with_running_totals(
        aggregate(census, [axis], "sum(n) AS n"), [], [axis], {"upto": "n"}
    )
    counts = with_columns(
        counts, {"cell": f"int((upto - n / 2) * {2**bits} / {n_rows})"}
    )
    buckets = sorted(aggregate(counts, ["cell"], f"max({axis}) AS top").collect())
    buckets = [bucket for bucket in buckets if bucket.top is not None]
    data_type = census.schema[axis].dataType.simpleString()
    return {
        "cells": F.lit([bucket.cell for bucket in buckets]).cast("array<int>"),
        "tops": F.lit([bucket.top for bucket in buckets]).cast(f"array<{data_type}>"),
    }


def write_shards(
    store: TableStore,
    sharded: DataFrame,
    dimensions: Sequence[str],
    run_rows: int = 100_000,
) -> DataFrame:
    """Write one partition directory per shard, then write and return the manifest.

    A shard of up to ``run_rows`` rows is one file. A larger one may be written by several tasks,
    in which case file name order matches slot order. The manifest holds each shard's ``n_rows``
    and a ``bounds`` struct with the ``min`` and ``max`` of every dimension, nested to avoid name
    collisions. Empty input produces an empty manifest.
    """
    partitioned = sharded.repartitionByRange("shard", F.expr(f"slot DIV {run_rows}"))
    ordered = partitioned.sortWithinPartitions("shard", "slot")
    written = store.write(SHARDS, ordered, partition_by=["shard"])
    bounds = (
        F.struct(
            F.min(column(name)).alias("min"), F.max(column(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    agg_exprs = F.struct(*bounds).alias("bounds"), F.count("*").alias("n_rows")
    manifest = written.groupBy("shard").agg(*agg_exprs)
    return store.write(MANIFEST, with_settings(manifest, sharded.schema.jsonValue()))


def read_shards(
    store: TableStore, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Read rows within the inclusive per-dimension ``ranges``, pruning shards by the manifest.

    Nulls never match a range. An empty table yields an empty DataFrame with its schema preserved.
    """
    manifest = store.read(MANIFEST)
    df = store.read_all([SHARDS], StructType.fromJson(get_settings(manifest)))
    for name, (low, high) in ranges.items():
        bounds = F.col("bounds")[name]
        manifest = manifest.where((bounds["max"] >= low) & (bounds["min"] <= high))
        df = df.where(column(name).between(low, high))
    shard_ids = [row.shard for row in manifest.select("shard").collect()]
    return df.where(F.col("shard").isin(shard_ids))
