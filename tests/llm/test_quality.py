"""Tests for quality metrics against a Python reference, and filtering of clean and corrupt texts."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from separatrix.llm import assess_quality, filter_quality, jobs, vocabulary_path
from separatrix.llm.quality import BANDS
from separatrix.llm.text_measures import Vocabulary
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import column, frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_text,
)
from tests.tables import Tables


@pytest.fixture(scope="module")
def files():
    return [vocabulary_path(name) for name in jobs.FERTILITY_VOCABULARIES]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_measures(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark, files):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y\n \nx y\n \nx y\r\n",
        *[make_text(1)] * 2,
    ]
    texts += [make_text(2, 40) + "\n" + make_text(2, 40), make_text(3, 100_000)]
    expected = [base_measures(*row) for row in enumerate(texts)]
    docs = make_documents_df(spark, texts).withColumns(
        {"kept": F.lit("old"), "measures": F.lit(1)}
    )
    result = assess_quality(docs, files)
    assert_rows_equal(result.select(*expected[0]), expected)
    assert result.where("(base_failed AND kept) OR measures != 1").isEmpty()
    assert result.where("(n_words = 0) != (token_entropy IS NULL)").isEmpty()


def test_fertility_metrics_match_reference_tokenizer(spark, files):
    text = make_text(0) + " ᚠᚢᚦ 🧿"
    model = sentencepiece.SentencePieceProcessor(model_file=files[0])
    ids = model.encode(" ".join(split_words(text)))
    collisions = [True, *(a == b for a, b in permutations(ids, 2))]
    row = assess_quality(make_documents_df(spark, [text]), files[:1], lang=None).first()
    assert row.chars_per_token == pytest.approx(row.word_chars / len(ids))
    assert row.fallback_share == pytest.approx(sum(map(model.is_byte, ids)) / len(ids))
    assert row.token_entropy == pytest.approx(
        -math.log2(sum(collisions) / len(collisions))
    )
    assert row.fallback_share > 0 and row.script == "Latin" and row.kept


def test_thresholds_reject_corrupt_texts_and_adapt_to_language_and_script(spark, files):
    # Synthetic texts, deliberately corrupted for this test.
    rng = random.Random(0)
    words = make_text(500, 300).split()
    corrupt_texts = {
        "chars_per_token": " ".join(f"{word}{rng.randrange(10**6)}" for word in words),
        "token_entropy": " the the ".join(
            a + b for a, b in zip(words[:80], words[80:])
        ),
    }
    to_ethiopic = str.maketrans(
        {c: 0x1200 + 2 * n for n, c in enumerate("abdeghilnorstuwy")}
    )
    rows = [(n, make_text(n, 80 + 20 * n), "en", None) for n in range(30)]
    rows += [
        (30 + n, make_text(n, 200).translate(to_ethiopic), None, None)
        for n in range(10)
    ]
    rows += [
        (40 + n, text, "en", reason)
        for n, (reason, text) in enumerate(corrupt_texts.items())
    ] * 40
    docs = frame(spark, DOCUMENTS_SCHEMA, rows)
    result = assess_quality(docs, files)
    assert column(result, "reason", "doc_id") == column(result, "source", "doc_id")
    assert result.where("script = 'Ethiopic' AND fallback_share > 0.5").count() == 10
    assert_rows_equal(filter_quality(docs, files), docs.where("doc_id < 40"))


def test_job_agrees_with_manual_labels(spark, data_root):
    tables = Tables(data_root / "sf0.01")
    docs = tables.pandas("documents")
    result = jobs.document_quality(spark, tables.dir)
    expected = list(map(base_measures, docs.doc_id, docs.text))
    assert_rows_equal(result.select(*expected[0]), expected)
    labelled = to_pandas(result.where("NOT base_failed")).merge(tables.pandas("labels"))
    pass_rate = labelled.groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.2


def test_very_long_words_match_reference_tokens_for_each_vocabulary(spark, files):
    concatenated = "".join(split_words(make_text(9, 6000, "de")))
    words = [
        concatenated[:22_000],
        re.sub(r"\W", "", concatenated)[:22_000],
        "a" * 4103,
        "=" * 5000 + "日本" * 2500,
    ]
    spm_vocab, tiktoken_vocab = (Vocabulary.load(spark, file) for file in files)
    assert spm_vocab.tokenize(
        pa.array(words)
    ).to_pylist() == spm_vocab.engine.value.encode(words)
    expected = [
        tiktoken_vocab.engine.value.encode_ordinary(" " + word) for word in words
    ]
    assert tiktoken_vocab.tokenize(pa.array(words)).to_pylist() == expected
    row = assess_quality(make_documents_df(spark, [words[0]]), files[1:]).first()
    assert row.chars_per_token == pytest.approx(22_000 / len(expected[0]))


def test_corrupt_texts_do_not_set_their_own_thresholds(spark, files):
    # Synthetic texts, deliberately corrupted for this test.
    rng = random.Random(1)

    def make_noise(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(200))

    ethiopic, gothic = (
        [chr(start + n) for n in range(17)] for start in (0x1200, 0x10330)
    )
    to_cyrillic = str.maketrans("abdeghilnorstuwy", "абдегхилнорстувы")
    rows = [(make_text(n, 200), "en") for n in range(240)] + [
        (make_text(n, 200), "rare") for n in range(2)
    ]
    rows += [(make_text(n, 200).translate(to_cyrillic), "en") for n in range(20)]
    corrupt_rows = [
        (make_noise("0123456789#*$%&|<>"), "en"),
        (make_noise(gothic), "xx"),
        (make_noise(gothic), None),
    ]
    corrupt_rows += [(make_noise(ethiopic), "en") for _ in range(11)]
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, *row, None) for n, row in enumerate(rows + corrupt_rows)],
    )
    result = to_pandas(assess_quality(docs, files)).sort_values("doc_id")
    assert list(result.kept) == [True] * len(rows) + [False] * len(corrupt_rows)
    assert list(result.script[len(rows) :][:4]) == [
        "None",
        "Other",
        "Other",
        "Ethiopic",
    ]

    with_script = result[result.script != "None"]
    for row in with_script.itertuples():
        same_lang = with_script.lang == row.lang
        same_script = with_script.script == row.script
        masks = [same_lang & same_script] * bool(
            (same_lang & same_script).sum() >= 0.05 * same_lang.sum()
        ) + [same_lang, same_script]
        reference_group = next(
            (with_script[mask] for mask in masks if mask.sum() >= 10), with_script
        )
        within_bounds = []
        for name, band in BANDS.items():
            q1, q3 = np.quantile(
                reference_group[name].round(3), [0.25, 0.75], method="inverted_cdf"
            )
            lower_bound = min(q1 - 3 * (q3 - q1), q1 * band.floor)
            upper_bound = max(q3 + 3 * (q3 - q1), q3 * band.ceiling + band.slack)
            within_bounds.append(lower_bound <= getattr(row, name) <= upper_bound)
        assert row.kept == all(within_bounds)
