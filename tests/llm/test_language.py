"""Tests for language identification, covering held-out accuracy and edge cases."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from separatrix.llm import LanguageModel, jobs, language
from separatrix.llm.language import fit_svm, ngram_features
from separatrix.llm.samples import sample_texts
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import column, frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    make_text,
)
from tests.tables import Tables


def labelled(spark, seeds, n_words=60):
    rows = [
        (seed, make_text(seed, n_words, lang), lang, None)
        for seed in seeds
        for lang in SYLLABLES
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        labelled(spark, range(30)), families={"mainland": ["de", "es", "fr"]}
    )


def test_predicts_family_then_language_by_pairwise_vote(spark, model):
    assert model.families == {"mainland": ["de", "es", "fr"], "en": ["en"]}
    assert len(model.weights) == 2 + 3
    held_out = to_pandas(model.predict(labelled(spark, range(100, 140), n_words=15)))
    assert (held_out.lang_pred == held_out.lang).all()
    assert ((held_out.family == "en") == (held_out.lang == "en")).all()


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3",
        make_text(0, 5000) + make_text(1, 50_000, "fr"),
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"score": F.lit("old"), "verdict": F.lit(7)}
    )
    result = to_pandas(model.predict(docs)).sort_values("doc_id")
    has_letters = [any(map(str.isalpha, text or "")) for text in texts]
    assert list(result.lang_pred != "und") == list(result.score > 0) == has_letters
    assert result.lang_pred.iloc[-1] == "fr" and (result.verdict == 7).all()
    high_confidence = result[result.score >= 0.55]
    assert column(model.filter(docs), "doc_id", "doc_id") == list(
        high_confidence.doc_id
    )


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_fit_with_zero_or_one_language(spark, lang, expected):
    docs = make_documents_df(spark, ["some words", "some words", None], lang)
    model = LanguageModel.fit(docs)
    assert column(model.predict(docs), "lang_pred", "doc_id") == [
        expected,
        expected,
        "und",
    ]
    assert model.filter(docs).count() == 2


def test_fit_with_single_family(spark):
    docs = labelled(spark, range(5)).where("lang IN ('de', 'en')")
    assert LanguageModel.fit(docs).predict(docs).where("lang_pred != lang").isEmpty()


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = pa.array(["Ab, c", "", "é", "x" * 50])
    unbatched = np.vstack(
        [ngram_features(texts[n : n + 1], 64) for n in range(len(texts))]
    )
    assert np.array_equal(ngram_features(texts, 64), unbatched)


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 10))
    y = np.sign(x[:, 0] + rng.normal(scale=0.3, size=200))
    w = fit_svm(x, y, cost=2.0)
    assert np.allclose(w, 2 * 2.0 * (np.maximum(1 - y * (x @ w), 0) * y) @ x)


def test_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    rows = [("many", str(n)) for n in range(3000)] + [("few", "same")] * 500
    rows = frame(spark, "lang string, text string", rows)
    sample = to_pandas(sample_texts(rows, 40, seed=0, by=["lang"]))
    assert sample.lang.value_counts().to_dict() == {"many": 40, "few": 1}
    assert_rows_equal(
        sample_texts(rows.union(rows).repartition(5), 40, seed=0, by=["lang"]), sample
    )


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    tables = Tables(data_root / "sf0.01")
    result = to_pandas(jobs.document_languages(spark, tables.dir)).merge(
        tables.pandas("documents")
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.97
    assert result.score.between(0, 1).all()


def compute_reference_features(text, n_features):
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    counts = np.zeros(n_features)
    for start in range(len(data)):
        ngram_hash = 0
        for byte in data[start : start + 4]:
            ngram_hash = (ngram_hash + byte) * 0x9E3779B1 % 2**32
            counts[(ngram_hash >> 16) * (n_features - 1) >> 16] += 1
    return np.append(np.sqrt(counts / counts.sum())[:-1], 1)


def test_chunked_predictions_match_reference_vote(model, monkeypatch):
    monkeypatch.setattr(language, "_PIECE_BYTES", 13)
    monkeypatch.setattr(language, "_BLOCK_MACHINES", 2)
    texts = [
        make_text(seed, 1 + seed % 9, lang)
        for seed in range(200, 212)
        for lang in SYLLABLES
    ]
    for text, prediction in zip(texts, model._classify(pa.array(texts)).to_pylist()):
        mainland, english, de_es, de_fr, es_fr = (
            model.weights @ compute_reference_features(text, 8192)
        )
        pair_margins = {
            "de": [de_es, de_fr],
            "es": [-de_es, es_fr],
            "fr": [-de_fr, -es_fr],
        }
        winner = max(
            pair_margins,
            key=lambda lang: (
                sum(m > 0 for m in pair_margins[lang]),
                min(pair_margins[lang]),
            ),
        )
        winner, margins = (
            (winner, pair_margins[winner]) if mainland >= english else ("en", [])
        )
        score = 1 / (1 + math.exp(-3 * min([abs(mainland - english) / 2, *margins])))
        assert (prediction["lang_pred"], prediction["score"]) == (
            winner,
            pytest.approx(score, abs=1e-6),
        )


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = LanguageModel(model.families, np.zeros_like(model.weights))
    assert zero_weight_model.predict(make_documents_df(spark, ["any"])).first()[
        -3:
    ] == ("de", "mainland", 0.5)


def test_one_vs_rest_sampling_keeps_every_language(spark):
    rows = [
        (n, f"{letter * 5} shared words", letter, None)
        for n, letter in enumerate("bcfgjk")
    ]
    docs = frame(spark, DOCUMENTS_SCHEMA, rows)
    model = LanguageModel.fit(docs, sample_size=2)
    margins = ngram_features(pa.array([row[1] for row in rows]), 8192) @ model.weights.T
    assert (
        np.array_equal(margins > 0, np.eye(6, dtype=bool))
        and np.abs(margins).min() > 0.5
    )
