"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from separatrix import TableStore
from separatrix.llm import jobs, vocabulary_path
from tests.compare import to_pandas
from tests.frames import frame
from tests.llm.texts import DOCUMENTS_SCHEMA, make_text

# Column names that the operators also use for their output and intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "fingerprint",
    "epoch",
    "weight",
    "row",
    "key",
    "words",
    "a.b",
]
CONFLICTING_COLUMNS += ["n_tokens", "token_ids", "progress", "stays", "check"]


def run_pipeline(spark, tmp_path, rows):
    docs = frame(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *(f"7 AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    store = TableStore(spark, f"{tmp_path}/out")
    stages = [store.read(name) for name, _ in corpus_pipeline.STAGES]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    return [stage.collect() for stage in stages]


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    languages = ["en", "fr"] * 30
    clean = [
        (n, make_text(n, 600, lang), lang if n > 1 else None, "big" if n % 6 else None)
        for n, lang in enumerate(languages)
    ]
    undetermined_lang = [
        (100, None, "en", "big"),
        (101, "", None, None),
        (102, "1 2 3 " * 90, "en", "big"),
    ]
    low_quality = [
        (103, make_text(103, 20), "en", "big"),
        (104, f"{make_text(104, 30)} " * 9, "en", "big"),
    ]
    duplicates = [
        clean[2],
        (105, clean[2][1], "en", "big"),
        (None, clean[4][1] + "\n", "en", "big"),
    ]
    lang_filtered, quality_filtered, deduped, mixed, encoded = run_pipeline(
        spark, tmp_path, clean + undetermined_lang + low_quality + duplicates
    )

    assert Counter(row[:4] for row in lang_filtered) == Counter(
        clean + low_quality + duplicates
    )
    assert Counter(row[:4] for row in quality_filtered) == Counter(clean + duplicates)
    assert Counter(row[:4] for row in deduped) == Counter(clean)
    assert (
        set(mixed) < set(deduped)
        and 20 <= sum(row.source is None for row in mixed) <= 21
    )
    assert {row[4:] for row in mixed} == {(7,) * len(CONFLICTING_COLUMNS)}
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.ENCODING_VOCABULARY))
    expected = sorted((row.doc_id, tokenizer.encode(row.text).ids) for row in mixed)
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
    assert {(row.n_tokens_, row.token_ids_) for row in encoded} == {(7, 7)}
    stream = corpus_pipeline.training_stream(spark, f"{tmp_path}/out").collect()
    assert sorted((row.doc_id, row.token_ids) for row in stream) == expected
    assert [row.progress for row in stream] == sorted(row.progress for row in stream)

    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*/v000002"))


@pytest.mark.parametrize(
    "rows", [[], [(None, make_text(0, 40_000), None, None)]], ids=["none", "one"]
)
def test_empty_and_single_row_tables_pass_through(spark, tmp_path, rows):
    assert [len(stage) for stage in run_pipeline(spark, tmp_path, rows)] == [
        len(rows)
    ] * 5


def test_each_decile_of_reading_order_matches_mix_weights(spark):
    source_expr = "CASE WHEN id % 10 = 0 THEN 'small' WHEN id % 10 < 4 THEN 'middle' ELSE 'big' END"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "repeat('a ', 9000) AS text"
    )
    order = to_pandas(corpus_pipeline.reading_order(docs)).sort_values("progress")
    mixed = to_pandas(corpus_pipeline.mix_to_weights(spark, docs, "").drop("text"))
    assert sorted(order.doc_id) == sorted(mixed.doc_id)
    weights = mixed.source.value_counts(normalize=True)
    assert weights["small"] > 0.2
    for _, decile in order.groupby(np.arange(len(order)) * 10 // len(order)):
        assert (decile.source.value_counts(normalize=True) - weights).abs().max() < 0.05
