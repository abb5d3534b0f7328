"""Tests for temperature sampling weights and per-source quotas in source mixing."""

import numpy as np
import pytest

from separatrix.functions.draws import draw
from separatrix.llm import Temperature, jobs, mix_sources
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import frame, get_physical_plan

SOURCE_SIZES = np.array([900_000, 80_000, 15_000, 5_000])


def compute_source_weights(spark, temperature):
    sources = frame(
        spark, "source long, size long", list(enumerate(SOURCE_SIZES.tolist()))
    )
    return to_pandas(temperature.weigh(sources)).sort_values("source")


def entropy(weights):
    return -(weights * np.log2(weights)).sum()


def test_exponent_meets_target_entropy(spark):
    result = compute_source_weights(spark, Temperature(entropy=1.5, max_epochs=100))
    raw_weights = SOURCE_SIZES ** result.exponent.iloc[0]
    assert list(result.weight) == pytest.approx(raw_weights / raw_weights.sum())
    assert entropy(result.weight) == pytest.approx(1.5, abs=1e-5)
    assert result.quota.sum() == pytest.approx(SOURCE_SIZES.sum(), abs=2)


def test_max_epochs_overrides_target_entropy(spark):
    result = compute_source_weights(spark, Temperature(flatten=1, max_epochs=3))
    assert (result.quota / SOURCE_SIZES).max() == pytest.approx(3, abs=1e-3)
    assert (result.quota <= 3 * SOURCE_SIZES).all() and entropy(result.weight) < 1


def test_budget_is_capped_by_max_epochs(spark):
    assert list(
        compute_source_weights(spark, Temperature(budget=10**12, max_epochs=2)).quota
    ) == list(2 * SOURCE_SIZES)
    with pytest.raises(ValueError):
        Temperature(max_epochs=0)


@pytest.mark.usefixtures("many_partitions")
def test_mix_reads_permuted_blocks_up_to_each_quota(spark):
    sources = ["small", None, None, *["big"] * 7]
    rows = [(n, sources[n % 10], 1 + n % 19) for n in range(3000)]
    rows += [(5000, "big", None), (5001, "void", 0), (None, "big", 7), (None, "big", 7)]
    docs = frame(spark, "doc_id long, source string, size long", rows)
    docs = docs.selectExpr("*", "'mine' AS draw", "'old' AS epoch")
    mixed = to_pandas(mix_sources(docs, "size", block_tokens=100))
    assert (mixed.draw == "mine").all() and (mixed.n_tokens > 0).all()

    for _, sampled in mixed.groupby("source", dropna=False):
        assert 0 <= sampled.quota.iloc[0] - sampled.n_tokens.sum() < 19
        assert sampled.progress.between(0, 1).all()
        assert sampled.progress.mean() == pytest.approx(0.5, abs=0.1)
        assert 5 < len(sampled) / sampled.progress.nunique() < 20
    small_source = mixed[mixed.source == "small"].sort_values(["progress", "doc_id"])
    first_epoch, second_epoch = (
        list(small_source.doc_id[small_source.epoch == epoch]) for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(0, 3000, 10))
    assert_rows_equal(mix_sources(docs.repartition(5), "size", block_tokens=100), mixed)


def test_single_source_is_sampled_for_one_epoch(spark):
    docs = frame(
        spark,
        "doc_id long, source string, size long",
        [(1, "a", 5), (2, "a", 10**9)] * 2,
    )
    assert_rows_equal(mix_sources(docs, "size").select(*docs.columns), docs)


def test_job_fills_budget_without_python_udfs_or_text_shuffle(spark, small_tables):
    mixed = jobs.source_mix(spark, small_tables.dir)
    assert not any(
        marker in get_physical_plan(mixed)
        for marker in ("Python", "Arrow", "partitioning(")
    )
    word_counts = (
        small_tables.pandas("documents").set_index("doc_id").text.str.split().map(len)
    )
    mixed = to_pandas(mixed)
    assert list(mixed.n_tokens) == list(word_counts[mixed.doc_id])
    sources = mixed.groupby("source").agg(
        {"n_tokens": "sum", "quota": "first", "weight": "first"}
    )
    assert (sources.quota - sources.n_tokens).between(0, word_counts.max()).all()
    assert sources.quota.sum() == pytest.approx(word_counts.sum(), abs=len(sources))


def test_rows_and_epochs_match_sequential_block_reader(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "IF(id % 9 = 0, 'a', 'b') AS source", "1 + id % 7 AS size"
    )
    mixed = to_pandas(mix_sources(docs, "size", block_tokens=40))
    rows = to_pandas(docs.selectExpr("*", f"{draw(0, 'mix', ['doc_id'])} AS draw"))
    blocks = spark.range(500).selectExpr(
        "explode(array('a', 'b')) AS source", "int(id % 5) AS lap", "id DIV 5 AS block"
    )
    keyed_blocks = blocks.selectExpr("*", draw(0, "block order", blocks.columns))
    block_sort_keys = {row[:3]: row[3] for row in keyed_blocks.collect()}
    for source, source_rows in rows.groupby("source"):
        sampled, n_blocks = mixed[mixed.source == source], -(
            -source_rows["size"].sum() // 40
        )
        read_order = sorted(
            (
                epoch,
                block_sort_keys[source, epoch, row.draw % n_blocks],
                row.draw,
                row.doc_id,
                row.size,
            )
            for epoch in range(5)
            for row in source_rows.itertuples()
        )
        within_quota = (
            np.cumsum([entry[-1] for entry in read_order]) <= sampled.quota.iloc[0]
        )
        actual = sampled.merge(source_rows).sort_values(["progress", "draw"])
        assert list(zip(actual.epoch, actual.doc_id)) == [
            (entry[0], entry[3]) for entry in read_order[: within_quota.sum()]
        ]
