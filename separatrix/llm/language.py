"""Language identification using a two-level hierarchy of linear support vector machines (SVMs).

One-vs-rest SVMs select the language family. One-vs-one SVMs then vote within that family, so
closely related languages are separated by the features that distinguish each pair. Each text is
represented by the hashed byte n-grams of all its words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_lists, to_tensor, to_vector
from separatrix.llm.batches import map_slices, to_bytes
from separatrix.llm.rows import column, pack, unpack, sanitize_text
from separatrix.llm.samples import sample_texts
from separatrix.operators.lookup import Lookup

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# Number of SVMs and number of text bytes to process at a time.
_BLOCK_MACHINES = 256
_PIECE_BYTES = 2 << 20
_LONGEST_NGRAM = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sigmoid scale at which a text on an SVM's margin boundary scores 0.95.
_SHARPNESS = 3.0
_NEWTON_STEPS = 50
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u1"
)

BinaryTask = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier holding each family's languages and one row of ``weights`` per binary SVM."""

    families: dict[str, list[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        families: Mapping[str, Sequence[str]] = FAMILIES,
        sample_size: int = 600,
        n_features: int = 8192,
        cost: float = 10.0,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on labelled rows whose text contains a letter, fitting each SVM in its own task.

        Each SVM uses at most ``sample_size`` distinct, untruncated texts per class. This quota is
        split evenly among the languages in the class, with at least one text per language.
        """
        train_df = docs.select(sanitize_text(text), column(lang).cast("string")).toDF(
            "text", "lang"
        )
        train_df = train_df.where(
            F.col("lang").isNotNull() & _has_letter(F.col("text"))
        )
        sample_df = sample_texts(train_df, sample_size, seed, ["lang"])
        languages = sorted(
            row.lang for row in sample_df.where("place = 1").select("lang").collect()
        )
        family_by_lang = {
            code: family for family, codes in families.items() for code in codes
        }
        langs_by_family = {}
        for language in languages:
            langs_by_family.setdefault(
                family_by_lang.get(language, language), []
            ).append(language)

        binary_tasks = _build_binary_tasks(langs_by_family)
        width = max(2, n_features)
        if len(languages) < 2:
            return cls(
                langs_by_family, np.zeros((len(binary_tasks), width), np.float32)
            )
        return cls(
            langs_by_family, _train(sample_df, binary_tasks, sample_size, width, cost)
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, using only the text.

        The score increases with the smallest margin along the decision path. A score of 0.5 is a
        tie, which is broken alphabetically. Null texts, texts without letters, and all texts scored
        by a model with no training data get ``und``, a null family and a score of 0. Rows are not
        shuffled or merged, so empty input gives empty output. Existing columns with these three
        names are replaced.
        """
        clean_text = sanitize_text(text)
        input_text = F.when(_has_letter(clean_text), clean_text).otherwise("")
        schema = "lang_pred string, family string, score double"
        prediction = map_slices(
            self._classify, input_text, schema, 1 << 20, self.weights.shape[1]
        )
        packed_df = pack(docs, verdict=prediction).select("row", "verdict.*")
        return unpack(packed_df, "lang_pred", "family", "score")

    def filter(
        self, docs: DataFrame, text: str = "text", min_score: float = 0.55
    ) -> DataFrame:
        """Return the rows whose language score is at least ``min_score``, unchanged.

        Null texts and texts without letters are always dropped. A model with no training data
        cannot score texts, so it keeps all other rows.
        """
        if not self.families:
            return docs.where(_has_letter(sanitize_text(text)))
        scored_df = self.predict(pack(docs, text=column(text)))
        return unpack(
            scored_df.where(F.col("family").isNotNull() & (F.col("score") >= min_score))
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        language = np.full(len(texts), UNDETERMINED, object)
        family = np.full(len(texts), None)
        score = np.zeros(len(texts))
        has_text = to_vector(pc.binary_length(texts)) > 0
        features = ngram_features(texts, self.weights.shape[1])
        blocks = np.split(
            self.weights, range(_BLOCK_MACHINES, len(self.weights), _BLOCK_MACHINES)
        )
        decision_scores = np.hstack(
            [features @ block.T.astype(float) for block in blocks]
        )
        ovr_scores, ovo_scores = np.split(decision_scores, [len(self.families)], axis=1)
        for family_idx, (name, members) in enumerate(self.families.items()):
            rows = np.flatnonzero(has_text & (ovr_scores.argmax(axis=1) == family_idx))
            runner_up = np.delete(ovr_scores[rows], family_idx, axis=1).max(
                axis=1, initial=-np.inf
            )
            pair_scores, ovo_scores = np.split(
                ovo_scores, [len(members) * (len(members) - 1) // 2], axis=1
            )
            best_idx, margin = _pairwise_vote(pair_scores[rows], len(members))
            margin = np.minimum(margin, (ovr_scores[rows, family_idx] - runner_up) / 2)
            language[rows], family[rows] = np.array(members, object)[best_idx], name
            score[rows] = np.round(1 / (1 + np.exp(-_SHARPNESS * margin)), 6)
        fields = [pa.array(language, pa.string()), pa.array(family, pa.string()), score]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "family", "score"])


def ngram_features(texts: pa.Array, width: int) -> np.ndarray:
    """Return square roots of hashed byte n-gram relative frequencies, then a bias feature of 1."""
    data, offsets = to_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = _LETTERS_ONLY[data]
    is_repeated_space = (data == _SPACE) & (np.roll(data, 1) == _SPACE)
    is_repeated_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    data = data[~is_repeated_space]

    n_bins = len(texts) * width
    counts = np.zeros(n_bins + 1, np.int64)
    for start in range(0, len(data), _PIECE_BYTES):
        chunk = data[start : start + _PIECE_BYTES + _LONGEST_NGRAM - 1]
        lengths = np.diff((offsets - start).clip(0, len(chunk)))
        row_start = np.repeat(np.arange(len(texts)) * width, lengths)
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for shift in range(min(_LONGEST_NGRAM, len(chunk))):
            hashes = (hashes[:-1] + chunk[shift:]) * _HASH_MULTIPLIER
            bins = row_start[: len(hashes)] + (
                (hashes >> 16) * np.int64(width - 1) >> 16
            )
            # N-grams that cross a text boundary go into an extra bin, which is discarded.
            cross_boundary = (
                offsets[1:, None] - start - np.arange(1, shift + 1)
            ).ravel()
            bins[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(bins))]
            ] = n_bins
            counts += np.bincount(bins[:_PIECE_BYTES], minlength=n_bins + 1)
    counts = counts[:n_bins].reshape(len(texts), width)
    features = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    features[:, -1] = 1
    return features


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights w minimising ``|w|^2 / 2 + cost * sum(max(0, 1 - label * dot(w, x))^2)``.

    Uses Newton's method (Chapelle, 2007), iterating until the support vectors stop changing.
    """
    gram = (features @ features.T).astype(float)
    support = np.arange(len(labels))
    for _ in range(_NEWTON_STEPS):
        system = gram[np.ix_(support, support)] + np.eye(len(support)) / (2 * cost)
        coefficients = np.zeros(len(labels))
        coefficients[support] = np.linalg.solve(system, labels[support])
        support, prev_support = (
            np.flatnonzero(labels * (gram @ coefficients) < 1),
            support,
        )
        if np.array_equal(support, prev_support):
            break
    return coefficients.astype(features.dtype) @ features


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _build_binary_tasks(families: Mapping[str, Sequence[str]]) -> list[BinaryTask]:
    """Return a one-vs-rest task per family, followed by the one-vs-one tasks within each family."""
    groups = list(families.values())
    all_langs = [language for group in groups for language in group]
    ovr_tasks = [
        (group, [other for other in all_langs if other not in group])
        for group in groups
    ]
    return ovr_tasks + [
        ([a], [b]) for group in groups for a, b in combinations(group, 2)
    ]


def _train(
    sample_df: DataFrame,
    binary_tasks: Sequence[BinaryTask],
    size: int,
    width: int,
    cost: float,
) -> np.ndarray:
    quotas = [
        (svm_id, label, language, max(size // len(languages), 1))
        for svm_id, task in enumerate(binary_tasks)
        for label, languages in zip((1, -1), task)
        for language in languages
    ]
    schema = "machine int, side int, lang string, places int"
    quotas = Lookup(sample_df.sparkSession.createDataFrame(quotas, schema), ["lang"])
    train_df = quotas.attach(sample_df).where("place <= places")

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
        batches = examples.to_batches(max_chunksize=32)
        features = np.vstack(
            [ngram_features(b["text"], width).astype("f4") for b in batches]
        )
        weights = fit_svm(features, to_vector(examples["side"]), cost)
        return pa.table(
            {"machine": examples["machine"][:1], "weights": to_lists(weights[None])}
        )

    weights_df = train_df.groupBy("machine").applyInArrow(
        fit, "machine int, weights array<float>"
    )
    return to_tensor(weights_df.toArrow().sort_by("machine")["weights"], width)


def _pairwise_vote(
    pair_scores: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and minimum margin of the language with the most one-vs-one votes.

    Ties go to the language with the largest minimum margin.
    """
    first, second = np.triu_indices(n_languages, 1)
    margins = np.full((len(pair_scores), n_languages, n_languages), np.inf)
    margins[:, first, second], margins[:, second, first] = pair_scores, -pair_scores
    min_margins = margins.min(axis=2)
    best_idx = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 3).argmax(axis=1)
    return best_idx, min_margins[np.arange(len(pair_scores)), best_idx]
