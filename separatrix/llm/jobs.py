"""Predefined jobs over a directory of Parquet tables, such as ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from separatrix.functions.sql import aggregate
from separatrix.functions.vectors import collect_in_order
from separatrix.llm.bpe import bpe_decode, bpe_encode
from separatrix.llm.chat import ChatTemplate, content_part
from separatrix.llm.extraction import BlockLabeller
from separatrix.llm.language import LanguageModel
from separatrix.llm.mixing import mix_sources, word_count
from separatrix.llm.periodic import periodic_runs, strongest_run
from separatrix.llm.quality import assess_quality
from separatrix.llm.search import quantize, top_k_search
from separatrix.llm.sharding import hilbert_shards
from separatrix.llm.simhash import SimHash
from separatrix.llm.token_counts import count_tokens
from separatrix.llm.toxicity import ToxicityModel
from separatrix.llm.vocabulary import vocabulary_path
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize

ENCODING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix with the same word count as the corpus, downweighting large sources."""
    mixed_df = mix_sources(read_corpus_table(spark, data_dir), word_count("text"))
    schedule_cols = "epoch", "n_tokens", "progress", "exponent", "weight", "quota"
    return mixed_df.select("doc_id", "source", *schedule_cols)


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact top ``k`` matches, as ground truth for approximate indexes.

    The queries are the embeddings whose ``vec_id`` is a multiple of ``query_every``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return top_k_search(queries, vectors, k, vector=quantize("embedding"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` of training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out()
    model = LanguageModel.fit(docs.where(~held_out))
    predictions = model.predict(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with boilerplate removed, and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = BlockLabeller.fit(pages).extract(pages)
    return texts.select("page_id", "url", "text", _length("text").alias("n_chars"))


def chat_digests(turns: DataFrame, segment_bytes: int = 4 << 20) -> DataFrame:
    """Format plain ``text`` turns, parse each conversation back, and hash the result.

    The digests match those of the input if and only if the template is lossless and the loss mask
    covers exactly the assistant's text. ``turns_sha256`` hashes each role and text, both terminated
    by a newline; ``loss_sha256`` hashes the text in the loss spans, joined without a separator.

    Conversations larger than ``segment_bytes`` are formatted and parsed across multiple tasks. Only
    the two strings to be hashed are then reassembled, since Spark cannot hash incrementally.
    """
    template = ChatTemplate()
    formatted = F.col("formatted")
    parts = F.array(content_part("text", text=F.col("text")))

    def parse_chats(chats: DataFrame) -> DataFrame:
        loss_text = F.array_join(
            template.loss_texts(formatted, F.col("loss_spans")), ""
        )
        chats = chats.withColumns(
            {"turns": template.parse(formatted), "loss": loss_text}
        )
        return chats.selectExpr(
            "*",
            "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '') AS lines",
            "bigint(size(turns)) AS n_turns",
            "bigint(length(formatted)) AS formatted_chars",
        )

    def hash_chats(chats: DataFrame) -> DataFrame:
        return chats.selectExpr(
            *("conv_id", "n_turns", "sha2(lines, 256) AS turns_sha256"),
            *("bigint(length(loss)) AS loss_chars", "sha2(loss, 256) AS loss_sha256"),
            "formatted_chars",
        )

    sizes = aggregate(
        turns, ["conv_id"], "sum(64L + nvl(octet_length(text), 0)) AS n_bytes"
    )
    oversized = Lookup(sizes.where(f"n_bytes > {segment_bytes}"), ["conv_id"])
    if oversized.is_empty:
        return hash_chats(parse_chats(template.format(turns, parts)))
    turns = oversized.attach(turns.select("conv_id", "turn", "role", "text"), "left")
    small_chats = parse_chats(template.format(turns.where("n_bytes IS NULL"), parts))
    segments = parse_chats(
        template.format_segments(turns.where("n_bytes > 0"), segment_bytes, parts)
    )
    texts = (
        f"array_join({collect_in_order(n, 'segment')}, '') AS {n}"
        for n in ("lines", "loss")
    )
    counts = (f"sum({name}) AS {name}" for name in ("n_turns", "formatted_chars"))
    return hash_chats(small_chats).union(
        hash_chats(aggregate(segments, ["conv_id"], *texts, *counts))
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by source, language and size.

    ``size`` is the text length in bytes plus one for a separator. ``law`` is always ``rows``.
    Adding a shard would move rows between all shards, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus_table(spark, data_dir).select(
        *("doc_id", "source", "lang"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards(
        materialize(docs), ["source", "lang", "size"], n_shards
    ).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard", "curve"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word and repetition counts, tokeniser fertility and quality result."""
    vocab_paths = [
        vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    return assess_quality(
        read_corpus_table(spark, data_dir), vocab_paths, keep=["doc_id"]
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    vocab_path = vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return bpe_decode(bpe_encode(docs, vocab_path), vocab_path).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than ``limit`` tokens."""
    vocab_path = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, data_dir), vocab_path).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its connected component."""
    groups = SimHash().groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with 20% of labels ``held_out`` of training."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs, labels.where(~_is_held_out()))
    scored_df = model.score(docs, keep=["doc_id"])
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, strongest run, and digests of the full result.

    ``runs_sha256`` hashes one ``start,length,period`` line per run, and ``collapsed_sha256`` hashes
    the text with repetitions collapsed. ``exponent_milli`` is the strongest run's repetition count
    in thousandths.
    """
    lines = "transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n')"
    return (
        periodic_runs(docs, keep=["doc_id"])
        .withColumn("top", strongest_run())
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "top.*",
            "1000 * top.length DIV top.period AS exponent_milli",
            f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _length(col_name: str) -> Column:
    return F.length(col_name).cast("long")
