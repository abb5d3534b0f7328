"""Tests for Hilbert curve indexing, shard balancing and manifest-based pruning."""

import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from separatrix import TableStore
from separatrix.llm import hilbert_shards, jobs, read_shards, write_shards
from separatrix.llm.sharding import with_hilbert_index
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import column, frame


def assert_shards_contiguous_on_curve(shards):
    shards = shards.sort_values(["shard", "slot"])
    assert shards.curve.is_monotonic_increasing
    assert list(shards.slot) == list(shards.groupby("shard").cumcount())


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 1)])
def test_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = list("abcd"[:n_axes])
    cells = [(*cell, cell) for cell in product(range(2**bits), repeat=n_axes)]
    grid = frame(
        spark, "".join(f"{axis} int, " for axis in axes) + "cell array<int>", cells
    )
    indexed = with_hilbert_index(grid, axes, bits)
    assert column(indexed, "curve", "curve") == list(range(len(cells)))
    assert (
        np.abs(np.diff(column(indexed, "cell", "curve"), axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.usefixtures("many_partitions")
def test_balances_by_rows_or_size_with_skew_nulls_and_duplicates(spark):
    rows = [(n, "hot", 0.5, 1 + n % 50) for n in range(600)] + [
        (None, None, None, None)
    ] * 3
    rows += [(n, f"s{n % 9}", n / 7, n % 30) for n in range(600, 1000)] + [
        (0, "", np.nan, -4)
    ] * 2
    docs = frame(spark, "doc_id long, shard string, `a.b` double, weight long", rows)
    by_rows = to_pandas(hilbert_shards(docs, ["shard", "a.b"], 7))
    assert_shards_contiguous_on_curve(by_rows)
    assert len(by_rows) == len(rows) and set(by_rows.shard.value_counts()) == {143, 144}

    by_size = to_pandas(hilbert_shards(docs, ["shard", "a.b"], 7, size="weight"))
    assert_shards_contiguous_on_curve(by_size)
    sizes = by_size.weight.fillna(1).clip(lower=1).groupby(by_size.shard).sum()
    assert len(sizes) == 7 and (sizes - sizes.mean()).abs().max() < 50


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_fewer_rows_than_shards(spark, rows):
    shards = to_pandas(
        hilbert_shards(frame(spark, "doc_id long, lang string", rows), ["lang"], 16)
    )
    assert shards.shard.nunique() == len(rows) and (shards.slot == 0).all()


def test_filter_on_either_dimension_prunes_most_partitions(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id DIV 64) AS y"
    )
    store = TableStore(spark, str(tmp_path))
    manifest = write_shards(store, hilbert_shards(docs, ["x", "y"], 16), ["x", "y"])
    assert column(manifest, "n_rows", "shard") == [256] * 16
    for dimension in ("x", "y"):
        result = read_shards(store, {dimension: (2, 9)})
        assert_rows_equal(
            result.select(*docs.columns), docs.where(f"{dimension} BETWEEN 2 AND 9")
        )
        scan = result._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert scan.selectedPartitions().partitionCount() == 4


def test_job_assigns_each_document_to_exactly_one_shard(spark, small_tables):
    shards = to_pandas(jobs.document_shards(spark, small_tables.dir))
    assert_shards_contiguous_on_curve(shards)
    docs = small_tables.pandas("documents").merge(shards, "outer", validate="1:1")
    assert list(docs["size"]) == [len(text.encode()) + 1 for text in docs.text]
    assert list(docs.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    assert set(docs.shard) == set(range(16)) and np.ptp(docs.shard.value_counts()) <= 1


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, tmp_path, many_partitions
):
    sharded = spark.range(400).selectExpr(
        "int(id % 2) AS shard", "199 - id DIV 2 AS slot", "id"
    )
    write_shards(TableStore(spark, str(tmp_path)), sharded, ["id"], run_rows=25)
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/*/shard={shard}/part-*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(200))


def compute_hilbert_index(x, y, side):
    """Return the 2D Hilbert index of (x, y) using the standard quadrant rotation algorithm."""
    index = 0
    while side := side // 2:
        rx, ry = x // side, y // side
        index = index + side * side * (3 * rx ^ ry)
        x = x % side
        y = y % side
        if not ry:
            x, y = (side - 1 - y, side - 1 - x) if rx else (y, x)
    return index


def test_hilbert_indexes_shards_and_slots_match_reference_sort(spark, many_partitions):
    rng = np.random.default_rng(0)
    values = np.column_stack([rng.geometric(0.1, 500), rng.integers(0, 1000, 500)])
    n_below = (values[:, None] > values).sum(axis=1)
    n_equal = (values[:, None] == values).sum(axis=1)
    midrank = n_below + n_equal / 2
    hilbert_indexes = [
        compute_hilbert_index(x, y, 8)
        for x, y in (midrank * 8 // 500).astype(int).tolist()
    ]
    order = sorted(range(500), key=hilbert_indexes.__getitem__)
    shards = [n * 7 // 500 for n in range(500)]
    expected = [
        {
            "doc_id": doc_id,
            "curve": hilbert_indexes[doc_id],
            "shard": shard,
            "slot": position - shards.index(shard),
        }
        for position, (doc_id, shard) in enumerate(zip(order, shards))
    ]
    docs = frame(
        spark,
        "doc_id long, x long, y long",
        [(n, *v) for n, v in enumerate(values.tolist())],
    )
    assert_rows_equal(
        hilbert_shards(docs, ["x", "y"], 7, bits=3).drop("x", "y"), expected
    )


@pytest.mark.parametrize("n_docs", [0, 40])
def test_store_handles_empty_input_and_conflicting_dimension_names(
    spark, tmp_path, n_docs
):
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", "id AS n_rows", "id % 3 AS bounds"
    )
    store = TableStore(spark, str(tmp_path))
    dimensions = ["n_rows", "bounds"]
    write_shards(store, hilbert_shards(docs, dimensions, 4), dimensions)
    result = read_shards(store, {"n_rows": (5, 20), "bounds": (1, 1)})
    assert_rows_equal(
        result.select(*docs.columns),
        docs.where("n_rows BETWEEN 5 AND 20 AND bounds = 1"),
    )
