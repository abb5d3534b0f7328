"""A toxicity classifier that models individual terms and their pairwise interactions.

An insult and the name of a group may each be harmless alone but abusive together. A linear model
cannot capture this for many different pairs, but the dot products of a factorization machine can.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from separatrix.functions.arrow import (
    to_contiguous_array,
    to_lists,
    to_ragged,
    to_tensor,
    to_vector,
)
from separatrix.functions.sql import aggregate
from separatrix.llm.batches import (
    lengths_to_offsets,
    split_by_size,
    map_slices,
    to_bytes,
)
from separatrix.llm.rows import column, pack, unpack, sanitize_text
from separatrix.llm.toxicity.machine import (
    FactorizationMachine,
    SparseFeatures,
    Training,
)
from separatrix.llm.toxicity.terms import TermHasher, TermTable
from separatrix.operators.sampling import repeated_training_sample, require_positive
from separatrix.session import materialize, materialize_with_metrics
from separatrix.sources.store import TableStore, get_settings, with_settings

_CLASS_SIZES = ("count_if(label = 0) AS clean", "count_if(label = 1) AS toxic")
_SLICE_BYTES = 1 << 19

_REASON_TYPE = pa.struct({"terms": pa.list_(pa.string()), "log_odds": pa.float64()})
_EVIDENCE_TYPE = pa.struct(
    {
        "term_log_odds": pa.float64(),
        "pair_log_odds": pa.float64(),
        "reasons": pa.list_(_REASON_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over sorted term ``hashes``. Its size is independent of the corpus."""

    hashes: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text: str | Column = "text",
        label: str | Column = "toxic",
        max_class_rows: int = 10_000,
        n_telling: int = 2048,
        n_common: int = 1024,
        training: Training = Training(),
    ) -> ToxicityModel:
        """Fit on ``docs`` with ``labels`` of 1 (toxic) or 0. Both may be the same DataFrame.

        At most ``max_class_rows`` IDs are sampled per class, and the bias is corrected for the two
        sampling rates. Terms are counted in Spark over the full sampled texts. The features are
        the ``n_telling`` terms with the highest mutual information with the label, plus the
        ``n_common`` words with the highest document frequency as context. Only the sample's values
        for these features are collected to the driver.

        Null IDs and other labels, including null, are ignored. Rows and texts are deduplicated per
        label; if several texts share an ID, the lexicographically smallest is used. With no
        labelled texts, every score is just under 0.5.
        """
        require_positive(max_class_rows=max_class_rows, n_telling=n_telling)
        join_key = column(id_col).alias("id")
        id_labels = labels.select(join_key, column(label).cast("int").alias("label"))
        id_labels = id_labels.where("id IS NOT NULL AND label IN (0, 1)").distinct()
        id_labels, class_counts = materialize_with_metrics(id_labels, _CLASS_SIZES)
        size_expr = str(max_class_rows)
        splits = repeated_training_sample(
            id_labels, "id", size_expr, 1, training.seed, ["label"]
        )
        train_labels = F.broadcast(
            splits.where("NOT held_out[0]").select("id", "label")
        )
        texts = docs.select(join_key, sanitize_text(text).alias("text")).join(
            train_labels, "id"
        )
        texts = aggregate(texts, ["id", "label"], "min(text) AS text").drop("id")
        n_partitions = docs.sparkSession.sparkContext.defaultParallelism
        texts = texts.repartition(n_partitions, "text").distinct()
        sample, sample_counts = materialize_with_metrics(texts, _CLASS_SIZES)
        hashes = _select_terms(sample, *sample_counts, n_telling, n_common)
        machine = _fit_machine(sample, hashes, training)
        class_weights = [max(n / max_class_rows, 1) for n in class_counts]
        return cls(
            hashes,
            replace(
                machine,
                bias=machine.bias + math.log(class_weights[1] / class_weights[0]),
            ),
        )

    def score(
        self,
        docs: DataFrame,
        text: str | Column = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= 0.5``).

        No shuffle is needed, and a score depends only on the full text, regardless of length. Null
        and empty texts are scored from the bias alone. Empty input gives empty output. The ``keep``
        columns (all by default) are passed through unless they share a name with an output column.
        """
        scored = pack(docs, keep, score=self._score(text))
        return unpack(
            scored.selectExpr("*", "int(score >= 0.5) AS predicted"),
            "score",
            "predicted",
        )

    def filter(
        self, docs: DataFrame, text: str | Column = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return unpack(
            pack(docs, score=self._score(text)).where(F.col("score") < threshold)
        )

    def explain(
        self,
        docs: DataFrame,
        text: str | Column = "text",
        n_reasons: int = 5,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add each score's feature contributions, for manual review of what would be removed.

        ``term_log_odds``, ``pair_log_odds`` and the bias sum to the score's log-odds. ``reasons``
        lists the ``n_reasons`` single or paired ``terms`` with the largest positive contributions,
        ordered by descending ``log_odds`` with ties broken by hash. Stems end in a hyphen. The
        model stores no words, so terms are recovered from the input text. Null and empty texts get
        zero contributions and no reasons. Long texts, duplicate rows, empty input and ``keep`` are
        handled as in ``score``.
        """
        require_positive(n_reasons=n_reasons)
        term_table = TermTable(self.hashes)
        machine = self.machine

        def explain_row(doc_text: str, slots: np.ndarray, values: np.ndarray) -> tuple:
            pairs, log_odds = machine.contributions(slots, values)
            top_idx = np.lexsort([pairs[:, 1], pairs[:, 0], -log_odds])[:n_reasons]
            top_idx, is_linear = (
                top_idx[log_odds[top_idx] > 0],
                pairs[:, 0] == pairs[:, 1],
            )
            terms = term_table.spellings(doc_text, pairs[top_idx].ravel())
            reasons = [
                (sorted({terms[slot] for slot in pairs[i]}), log_odds[i])
                for i in top_idx
            ]
            return log_odds[is_linear].sum(), log_odds[~is_linear].sum(), reasons

        def explain_slice(texts: pa.Array) -> pa.Array:
            slots, values, counts = term_table.features(texts)
            rows = zip(texts.to_pylist(), pairwise(lengths_to_offsets(counts)))
            return pa.array(
                [explain_row(t, slots[a:b], values[a:b]) for t, (a, b) in rows],
                _EVIDENCE_TYPE,
            )

        result_type = from_arrow_type(_EVIDENCE_TYPE).simpleString()
        evidence = map_slices(
            explain_slice, sanitize_text(text), result_type, _SLICE_BYTES
        )
        return unpack(
            pack(docs, keep, found=evidence).select("row", "found.*"),
            *_EVIDENCE_TYPE.names,
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the model as a table with one row per term."""
        machine = self.machine
        terms = dict(
            term=self.hashes, factors=to_lists(machine.factors), weight=machine.weights
        )
        settings = {"bias": machine.bias, "n_factors": machine.factors.shape[1]}
        store.write(
            name, with_settings(store.spark.createDataFrame(pa.table(terms)), settings)
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        model_df = store.read(name)
        settings = get_settings(model_df)
        terms = model_df.toArrow().sort_by("term")
        factors = to_tensor(terms["factors"], settings["n_factors"])
        machine = FactorizationMachine(
            settings["bias"], to_vector(terms["weight"]), factors
        )
        return cls(to_vector(terms["term"]), machine)

    def _score(self, text: str | Column) -> Column:
        term_table = TermTable(self.hashes)
        machine = self.machine

        def score_slice(texts: pa.Array) -> pa.Array:
            return pa.array(machine.probabilities(term_table.features(texts)))

        return map_slices(score_slice, sanitize_text(text), "double", _SLICE_BYTES)


def _select_terms(
    sample: DataFrame, n_clean: int, n_toxic: int, n_informative: int, n_common: int
) -> np.ndarray:
    """Select the top terms by mutual information and the top words by document frequency."""
    partial_counts = sample.mapInArrow(
        _count_terms, "term long, clean long, toxic long"
    )
    counts = aggregate(
        partial_counts, ["term"], "sum(clean) AS clean", "sum(toxic) AS toxic"
    )
    counts = materialize(counts.where("clean + toxic > 1"))

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        return sum(
            n * F.zeroifnull(F.ln(F.try_divide(n, clean + toxic)))
            for n in (clean, toxic)
        )

    clean, toxic = F.col("clean"), F.col("toxic")
    info_score = log_likelihood(clean, toxic) + log_likelihood(
        n_clean - clean, n_toxic - toxic
    )
    informative = counts.orderBy(info_score.desc(), "term").limit(n_informative)
    common = (
        counts.where("term & 1 = 1")
        .orderBy((clean + toxic).desc(), "term")
        .limit(n_common)
    )
    return np.unique(to_vector(informative.union(common).toArrow()["term"]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in the clean and toxic texts of each batch."""
    hasher = TermHasher()

    def count_chunk(rows: pa.RecordBatch) -> pa.Table:
        tables = [
            pa.table(cols, ["row", "term"])
            for cols in map(list, hasher.terms(rows["text"]))
        ]
        pairs = (
            pa.concat_tables(tables)
            .group_by(["row", "term"], use_threads=False)
            .aggregate([])
        )
        toxic = to_vector(rows["label"].take(pairs["row"])).astype(np.int64)
        return _sum_by_term(
            pa.table({"term": pairs["term"], "clean": 1 - toxic, "toxic": toxic})
        )

    for batch in batches:
        chunks = split_by_size(np.diff(to_bytes(batch["text"])[1]) + 1, _SLICE_BYTES)
        yield from _sum_by_term(
            pa.concat_tables(count_chunk(batch[chunk]) for chunk in chunks)
        ).to_batches()


def _sum_by_term(counts: pa.Table) -> pa.Table:
    by_term = counts.group_by("term", use_threads=False)
    sums = by_term.aggregate([("clean", "sum"), ("toxic", "sum")])
    return sums.rename_columns(["term", "clean", "toxic"])


def _fit_machine(
    sample: DataFrame, hashes: np.ndarray, training: Training
) -> FactorizationMachine:
    term_table = TermTable(hashes)

    def extract_features(texts: pa.Array) -> pa.Array:
        slots, values, counts = term_table.features(texts)
        arrays = to_ragged(slots.astype(np.int32), counts), to_ragged(
            np.float32(values), counts
        )
        return pa.StructArray.from_arrays(arrays, ["slots", "values"])

    result_type = "slots array<int>, values array<float>"
    features_col = map_slices(
        extract_features, F.col("text"), result_type, _SLICE_BYTES
    )
    rows = sample.select(
        "label", F.xxhash64("text").alias("order"), features_col.alias("found")
    )
    rows = rows.select("label", "order", "found.*").toArrow()
    if not len(rows):
        return FactorizationMachine(
            -1e-9, np.zeros(0), np.zeros((0, training.n_factors))
        )
    rows = rows.sort_by([("order", "ascending"), ("label", "ascending")])
    slots = to_contiguous_array(rows["slots"])
    values = to_contiguous_array(rows["values"])
    features = SparseFeatures(
        *map(to_vector, (slots.flatten(), values.flatten(), slots.value_lengths()))
    )
    return FactorizationMachine.fit(
        features, to_vector(rows["label"]), len(hashes), training
    )
