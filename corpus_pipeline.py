"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input data directory, and
its output is persisted. All stages but the last preserve the input columns, regardless of their
names. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from separatrix import llm
from separatrix.functions.sql import disambiguate_names
from separatrix.llm.batches import limit_arrow_batch_size
from separatrix.llm.jobs import (
    ENCODING_VOCABULARY,
    FERTILITY_VOCABULARIES,
    read_corpus_table,
)
from separatrix.llm.rows import pack, unpack
from separatrix.operators.lookup import join_on
from separatrix.sources.store import TableStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or have no identifiable language.

    The language model is trained on rows with a ``lang`` label, then classifies every row by its
    text. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return llm.LanguageModel.fit(docs).filter(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short or repetitive texts, and per-language tokenizer fertility outliers.

    Duplicate rows are either all kept or all dropped, and count once in per-language statistics.
    """
    limit_arrow_batch_size(spark)
    return llm.filter_quality(
        docs, [llm.vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID in each cluster."""
    limit_arrow_batch_size(spark)
    return llm.SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A null source is treated as a separate source, and texts with no words are dropped.
    Duplicate rows are read together. See ``reading_order`` for the training order.
    """
    return unpack(_mix_sources(docs))


def reading_order(docs: DataFrame) -> DataFrame:
    """Return the mix's schedule: ``epoch`` and ``progress`` by ``doc_id`` and ``source``."""
    mixed_df = _mix_sources(docs.select("doc_id", "source", "text"))
    return mixed_df.select("doc_id", "source", "epoch", "progress").distinct()


def _mix_sources(docs: DataFrame) -> DataFrame:
    packed_df = pack(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        words=llm.word_count("text"),
    )
    return llm.mix_sources(packed_df, "words")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text, replacing it with ``token_ids`` and ``n_tokens``.

    Null texts have no tokens, and duplicate rows are preserved. An input column that collides
    with either output name gets a trailing underscore.
    """
    limit_arrow_batch_size(spark)
    docs = docs.toDF(
        *disambiguate_names(docs.columns, beside=["token_ids", "n_tokens"])
    )
    encoded_df = llm.bpe_encode(docs, llm.vocabulary_path(ENCODING_VOCABULARY))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage to Parquet.

    Output is written to ``output_dir``, where a rerun resumes after the last completed stage. It
    defaults to a new subdirectory of the session's shared directory. Parquet does not preserve
    row order, so the mix's ``reading_order`` is saved as well; see ``training_stream``.
    """
    store = TableStore.open(spark, output_dir, "corpus_pipeline", resume=True)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if stage is mix_to_weights:
            store.stage("reading_order", partial(reading_order, docs))
        docs = store.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def training_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ``token_ids`` of a completed ``run``, ordered to preserve the source weights."""
    store = TableStore(spark, output_dir)
    join_keys = ["doc_id", "source"]
    encoded_df = store.read(STAGES[-1][0]).select(*join_keys, "token_ids").distinct()
    return join_on(store.read("reading_order"), encoded_df, join_keys).orderBy(
        "progress", *join_keys
    )
