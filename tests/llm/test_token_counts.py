"""Tests that token counts match the tokenizers library."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from separatrix.llm import count_tokens, jobs, vocabulary_path
from separatrix.llm.token_counts import TokenCounter
from tests.compare import assert_rows_equal
from tests.frames import column, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_text

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "aa", "a", "the", "'s", "É", "́", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=30).map("".join)


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_VOCABULARY, jobs.ENCODING_VOCABULARY]
)
def file(request):
    return vocabulary_path(request.param)


def count_tokens_with_library(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def test_counts_match_library_for_arbitrary_batches(file):
    counter = TokenCounter.load(file)
    tokenizer = Tokenizer.from_file(file)

    @settings(max_examples=200, deadline=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts)).to_pylist() == count_tokens_with_library(
            tokenizer, texts
        )

    assert_counts_match()


def test_counts_edge_case_and_long_texts_without_truncation(spark, file):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_text(1, 60_000)]
    counts_df = count_tokens(
        make_documents_df(spark, texts).withColumn("n_tokens", F.lit("old")), file
    )
    assert column(counts_df, "n_tokens", "doc_id") == count_tokens_with_library(
        Tokenizer.from_file(file), texts
    )
    assert count_tokens(make_documents_df(spark, []), file).collect() == []


def test_unset_tokenizer_dir_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path(jobs.COUNTING_VOCABULARY)


def test_job_counts_tokens_per_document_without_shuffle(spark, small_tables):
    docs = small_tables.pandas("documents")
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.COUNTING_VOCABULARY))
    expected = docs[["doc_id"]].assign(
        n_bytes=docs.text.str.encode("utf-8").map(len),
        n_tokens=count_tokens_with_library(tokenizer, docs.text),
        over_limit=lambda pdf: pdf.n_tokens > 2048,
    )
    counts_df = jobs.document_token_counts(spark, small_tables.dir)
    assert_rows_equal(counts_df, expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_count_matches_library_for_long_random_word(file):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=300_000))
    counts = TokenCounter.load(file).count(pa.array([word])).to_pylist()
    assert counts == count_tokens_with_library(Tokenizer.from_file(file), [word])
