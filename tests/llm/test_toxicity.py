"""Tests for the toxicity model, using synthetic texts and insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex

from separatrix import TableStore
from separatrix.llm import ToxicityModel, Training
from separatrix.llm.jobs import document_toxicity, read_corpus_table
from separatrix.llm.toxicity import terms
from separatrix.llm.toxicity.machine import (
    FactorizationMachine,
    SparseFeatures,
    loss_gradient,
)
from tests.frames import column, frame, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_text

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
FAST_TRAINING = Training(steps=300)


def make_insult_rows(first_id, count):
    """Yield labelled rows in which every fourth text has two inflections of a synthetic insult."""
    rng = random.Random(first_id)
    for doc_id in range(first_id, first_id + count):
        insults = [
            f"Gribbl{make_text(rng.random(), 1)}" for _ in range(2 * (doc_id % 4 == 0))
        ]
        yield doc_id, " ".join([make_text(doc_id, 40), *insults]), int(bool(insults))


def make_interaction_rows(first_id, count):
    """Yield rows pairing an insult with one of two groups. Each insult is toxic for only one group."""
    for doc_id in range(first_id, first_id + count):
        insult, group = doc_id % 2, doc_id // 2 % 2
        words = (
            ["snarf", "blick"][insult],
            make_text(doc_id, 12),
            ["zorgs", "quams"][group],
        )
        yield doc_id, " ".join(words), int(insult == group)


def accuracy(model, docs):
    return model.score(docs).selectExpr("avg(int(predicted = toxic))").first()[0]


@pytest.fixture(scope="module")
def model(spark):
    docs = frame(spark, LABELLED_SCHEMA, list(make_insult_rows(0, 400)))
    return ToxicityModel.fit(docs, docs, training=FAST_TRAINING)


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_hash_counts_match_word_and_stem_counts(monkeypatch, piece):
    monkeypatch.setattr(terms, "_PIECE_CHARACTERS", piece)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_text(1, 500, "de"),
        "Stop, STOP stopping!",
    ]
    doc_indices, hashes = map(
        np.concatenate, zip(*terms.TermHasher().terms(pa.array(texts)))
    )
    cjk_char = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    word_char = r"[\p{L}\p{M}\p{N}]"
    for doc_index, text in enumerate(texts):
        tokens = regex.findall(
            f"(?={cjk_char}){word_char}|(?:(?!{cjk_char}){word_char})+", text
        )
        words = ["".join(c.lower()[0] for c in word) for word in tokens]
        stems = [
            word[:n] + "-" for word in words for n in range(3, 9) if len(word) >= n
        ]
        counts = Counter(hashes[doc_indices == doc_index].tolist())
        assert sorted(counts.values()) == sorted(Counter(words + stems).values())


def test_scores_and_gradients_match_pairwise_reference():
    rng = np.random.default_rng(0)
    params = rng.normal(size=(7, 4)) / 2
    labels = rng.integers(0, 2, 9)
    x = rng.random((9, 6)) * (rng.random((9, 6)) < 0.6)

    def predict_pairwise(p):
        interactions = sum(
            p[i, 1:] @ p[j, 1:] * x[:, i] * x[:, j]
            for i, j in combinations(range(6), 2)
        )
        return 1 / (1 + np.exp(-p[-1, 0] - x @ p[:-1, 0] - interactions))

    def log_loss(p):
        return -np.log(
            np.where(labels, predict_pairwise(p), 1 - predict_pairwise(p))
        ).mean()

    fm = FactorizationMachine(params[-1, 0], params[:-1, 0], params[:-1, 1:])
    sparse = SparseFeatures(x.nonzero()[1], x[x > 0], (x > 0).sum(axis=1))
    assert fm.probabilities(sparse) == pytest.approx(predict_pairwise(params))
    deltas = np.eye(params.size).reshape(-1, *params.shape) * 1e-6
    numerical_grad = [
        (log_loss(params + delta) - log_loss(params - delta)) / 2e-6 for delta in deltas
    ]
    assert loss_gradient(params, x, labels).ravel() == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_learns_interactions_that_a_linear_model_misses(spark):
    train, test = (
        frame(spark, LABELLED_SCHEMA, list(make_interaction_rows(first_id, 800)))
        for first_id in (0, 1000)
    )
    assert accuracy(ToxicityModel.fit(train, train), test) > 0.97
    assert (
        accuracy(ToxicityModel.fit(train, train, training=Training(n_factors=0)), test)
        < 0.6
    )


def test_detects_unseen_inflections_and_scores_match_after_reload(
    spark, model, tmp_path
):
    test = frame(spark, LABELLED_SCHEMA, list(make_insult_rows(1000, 200)))
    store = TableStore(spark, str(tmp_path))
    assert accuracy(model, test) == 1 and model.filter(test).count() == 150
    model.save(store, "model")
    scores = [
        column(m.score(test), "score", "doc_id")
        for m in (model, model.load(store, "model"))
    ]
    assert scores[0] == scores[1]


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = list(make_insult_rows(0, 400))
    bad_rows = [
        (900, "gribbl", None),
        (901, "gribbl", 7),
        (None, "gribbl", 0),
        (902, *rows[0][1:]),
    ]
    docs = frame(spark, LABELLED_SCHEMA, bad_rows + rows[::-1] + rows[:50]).repartition(
        5
    )
    refitted = ToxicityModel.fit(docs, docs, training=FAST_TRAINING)
    assert np.array_equal(refitted.machine.weights, model.machine.weights)


def test_bias_corrects_for_class_downsampling(spark):
    docs = spark.range(1100).selectExpr(
        "id AS doc_id", "repeat('-', id) AS text", "int(id < 100) AS toxic"
    )
    fitted = ToxicityModel.fit(docs, docs, max_class_rows=100, training=FAST_TRAINING)
    assert fitted.score(docs).first().score == pytest.approx(1 / 11, abs=0.005)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    clean_text = (make_text(5, 3000) + " ") * 70
    texts = [*EDGE_CASE_TEXTS, clean_text, clean_text + "gribbles " * 9000]
    scores = column(model.score(make_documents_df(spark, texts)), "score", "doc_id")
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores[:-1])
    assert scores[-1] > 0.5


def test_handles_column_name_collisions_and_empty_input(spark, model):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "'hi' AS text", "1 AS row", "'x' AS SCORE", "0 toxic"
    )
    assert model.score(docs).columns == [
        "doc_id",
        "text",
        "row",
        "toxic",
        "score",
        "predicted",
    ]
    assert model.filter(docs).collect() == docs.collect()
    assert "Exchange" not in get_physical_plan(model.score(docs))
    untrained = ToxicityModel.fit(docs.limit(0), docs.limit(0))
    assert (
        untrained.score(docs).first().predicted == 0
        and untrained.score(docs.limit(0)).isEmpty()
    )


def test_predictions_match_labels_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = document_toxicity(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_explain_identifies_toxic_term_pair(spark):
    train, test = (
        frame(spark, LABELLED_SCHEMA, list(make_interaction_rows(*args)))
        for args in [(0, 800), (1000, 40)]
    )
    toxic_rows = (
        ToxicityModel.fit(train, train)
        .explain(test.where("toxic = 1"), n_reasons=1)
        .collect()
    )
    assert len(toxic_rows) == 20
    for row in toxic_rows:
        insult, *_, group = row.text.split()
        assert row.pair_log_odds > 0
        assert {term[:3] for term in row.reasons[0].terms} == {insult[:3], group[:3]}


def test_explanations_reproduce_score_and_use_terms_from_text(spark, monkeypatch):
    monkeypatch.setattr(terms, "_PIECE_CHARACTERS", 5000)
    vocab_text = "Gribble ZORGS 猫 été"
    rng = np.random.default_rng(1)
    hashes = np.unique(
        np.concatenate([h for _, h in terms.TermHasher().terms(pa.array([vocab_text]))])
    )
    fm = FactorizationMachine(
        -1.0, np.ones(len(hashes)), rng.normal(size=(len(hashes), 2))
    )
    model = ToxicityModel(hashes, fm)
    docs = make_documents_df(
        spark,
        [
            vocab_text,
            vocab_text,
            f"{make_text(1, 50_000)} {vocab_text}",
            None,
            *EDGE_CASE_TEXTS,
        ],
    )
    colliding_df = docs.selectExpr("*", "1 AS found", "2 AS row", "3 AS Reasons")
    rows = (
        model.explain(model.score(colliding_df), n_reasons=1000)
        .orderBy("doc_id")
        .collect()
    )
    for row in rows:
        log_odds = fm.bias + row.term_log_odds + row.pair_log_odds
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(row.score)
        contributions = [reason.log_odds for reason in row.reasons]
        assert (
            contributions == sorted(contributions, reverse=True)
            and min(contributions, default=1) > 0
        )
    stems = {
        f"{word[:n]}-" for word in ("gribble", "zorgs", "été") for n in range(3, 8)
    }
    for row in rows[:3]:
        single_terms = {
            reason.terms[0] for reason in row.reasons if len(reason.terms) == 1
        }
        assert single_terms == {"gribble", "zorgs", "猫", "été", *stems}
    assert rows[0].reasons == rows[1].reasons and (rows[0].found, rows[0].row) == (1, 2)
    assert (rows[3].term_log_odds, rows[3].pair_log_odds, rows[3].reasons) == (0, 0, [])
    assert model.explain(docs.limit(0)).count() == 0
