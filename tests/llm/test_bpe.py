"""BPE encoding with chunk reuse matches whole-text encoding, and decoding restores the text."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from separatrix.llm import bpe_decode, bpe_encode, jobs, vocabulary_path
from separatrix.llm.chunks import Chunks
from separatrix.llm.codec import ByteCodec
from tests.compare import assert_rows_equal
from tests.frames import column, frame
from tests.llm.test_token_counts import TEXTS
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_text


@pytest.fixture(scope="module")
def file():
    return vocabulary_path(jobs.ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_joined_chunks_match_whole_text_encoding_for_any_chunk_size(
    spark, file, library
):
    codec = ByteCodec.load(spark, file)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 9))
    def assert_matches_reference(texts, size):
        chunked_texts = [
            [text[start : start + size] for start in range(0, len(text), size)]
            for text in texts
        ]
        chunks = pa.array(chunked_texts, pa.list_(pa.string()))
        joined = codec.join(
            codec.encode_each(chunks.flatten()), chunks.value_lengths().to_numpy()
        )
        assert joined.to_pylist() == encode_with_library(library, texts)

    assert_matches_reference()


def test_chunk_boundaries_are_content_defined():
    passage = make_text(0, 3000, "fr")
    standalone_chunks, embedded_chunks = (
        Chunks.of(pa.array(texts), 256).strings.to_pylist()
        for texts in (
            [passage],
            ["", make_text(1), make_text(2) + passage + make_text(3)],
        )
    )
    assert "".join(standalone_chunks) == passage and len(standalone_chunks) > 30
    assert set(standalone_chunks[2:-1]) <= set(embedded_chunks)


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_round_trips_overlapping_edge_case_and_long_texts(
    spark, file, library, filter_bytes
):
    passage = make_text(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(99, 50_000),
        passage * 3,
        *[make_text(50)] * 5,
    ]
    texts += [
        make_text(n) + passage + make_text(-n - 100, lang="de") for n in range(1, 20)
    ]
    conflicting_cols = {name: F.lit(name) for name in ("row", "chunks", "token_ids")}
    docs = make_documents_df(spark, texts).withColumns(conflicting_cols)
    encoded = bpe_encode(docs, file, chunk_bytes=64, filter_bytes=filter_bytes)
    decoded = bpe_decode(encoded, file).toArrow().sort_by("doc_id")
    assert decoded["token_ids"].to_pylist() == encode_with_library(library, texts)
    assert decoded["text"].to_pylist() == [text or "" for text in texts]
    assert set(decoded["chunks"].to_pylist()) == {"chunks"}


def test_duplicate_texts_are_encoded_once(spark, file, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingCodec(ByteCodec):
        def encode_each(self, strings):
            encoded_bytes.add(sum(map(len, strings.to_pylist())))
            return super().encode_each(strings)

    monkeypatch.setattr("separatrix.llm.bpe.ByteCodec", CountingCodec)
    text = make_text(0, 5000)
    duplicates_df = frame(spark, "text string", [(text,)] * 50).repartition(4)
    assert len(bpe_encode(duplicates_df, file).collect()) == 50
    assert len(text) <= encoded_bytes.value < 2 * len(text)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, file, library):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(256), 50_256, 60_000], k=12) for _ in range(200)]
    edge_cases = [None, [], [None, -1, 64]]
    df = frame(
        spark, "n long, token_ids array<int>", list(enumerate(id_lists + edge_cases))
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
        "a",
    ]
    assert column(bpe_decode(df, file), "text", "n") == expected


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="lossless"):
        bpe_encode(
            make_documents_df(spark, []), vocabulary_path(jobs.COUNTING_VOCABULARY)
        )


def test_encoding_digests_match_reference(spark, small_tables, library):
    docs = small_tables.pandas("documents")
    token_ids = encode_with_library(library, docs.text)
    expected = docs[["doc_id"]].assign(
        n_tokens=list(map(len, token_ids)),
        ids_sha256=[
            sha256(",".join(map(str, row)).encode()).hexdigest() for row in token_ids
        ],
        decoded_sha256=[sha256(text.encode()).hexdigest() for text in docs.text],
    )
    assert_rows_equal(jobs.encoding_digests(spark, small_tables.dir), expected)
