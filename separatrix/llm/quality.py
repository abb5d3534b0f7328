"""Quality filtering based on tokeniser fertility.

Public vocabularies were trained on ordinary prose, so low-quality text tokenises abnormally: few
characters per token, frequent byte fallback, or low token entropy. Typical values vary by language
and script, so each common language/script pair gets its own bands, computed from all its documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.sql import aggregate, array, over, with_columns
from separatrix.llm.batches import map_slices
from separatrix.llm.rows import column, pack, unpack, sanitize_text
from separatrix.llm.text_measures import (
    COUNTS,
    FERTILITY,
    MEASURES_TYPE,
    NO_SCRIPT,
    TextProfiler,
)
from separatrix.operators.lookup import Lookup, join_on
from separatrix.session import materialize

# Larger slices have a higher share of duplicate words.
_SLICE_BYTES = 12 << 20


@dataclass(frozen=True)
class Band:
    """The accepted range of a metric, derived from its quartiles.

    The band extends ``spreads`` interquartile ranges beyond the quartiles Q1 and Q3, and always
    covers at least ``floor * Q1`` to ``ceiling * Q3 + slack``.
    """

    floor: float
    ceiling: float
    slack: float = 0.0
    spreads: float = 3.0

    def limits(self, metric: str) -> list[str]:
        """Return SQL aggregate expressions for the band's lower and upper bounds."""
        # An exact quantile stores only the distinct values, so rounding bounds its memory use.
        q1, q3 = (
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY round({metric}, 3))"
            for quantile in (0.25, 0.75)
        )
        margin = f"{self.spreads} * ({q3} - {q1})"
        return [
            f"least({q1} - {margin}, {q1} * {self.floor}) AS min_{metric}",
            f"greatest({q3} + {margin}, {q3} * {self.ceiling} + {self.slack}) AS max_{metric}",
        ]


BANDS = {
    "chars_per_token": Band(floor=0.75, ceiling=2.5),
    "fallback_share": Band(floor=0.0, ceiling=1.5, slack=0.1),
    "token_entropy": Band(floor=0.85, ceiling=2.0),
}


def assess_quality(
    docs: DataFrame,
    vocabulary_files: Sequence[str],
    text: str = "text",
    lang: str | None = "lang",
    keep: Sequence[str] | None = None,
    bands: Mapping[str, Band] = BANDS,
    min_words: int = 50,
    max_repeat_pct: int = 50,
    min_band_texts: int = 10,
    min_script_share: float = 0.05,
) -> DataFrame:
    """Return each row's ``keep`` columns (all by default), quality metrics and pass/fail result.

    Words are split on ASCII whitespace, and a null text has none.

    - ``n_words``; ``word_chars``, their code point count; ``n_symbols``, characters in
      ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
      ``n_repeat_words``, words in a trigram that occurs at least twice in the text.
    - ``script``; and ``chars_per_token``, ``fallback_share`` and ``token_entropy``, which are
      averaged over the vocabularies and are null for texts with no words.
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_pct`` percent repeated.
    - ``kept``, and for rejected rows the ``reason``: ``base``, ``no_letters``, or the first metric
      outside its band.

    Bands are computed from the deduplicated texts that have letters and pass the base rules. To
    stop low-quality text from defining its own band, a language/script pair gets one only if it has
    at least ``min_band_texts`` texts, making up at least ``min_script_share`` of the language.
    Otherwise it falls back to the language's band, then the script's, provided they have enough
    texts, and finally to the global band. Rows with a null language, or all rows if ``lang`` is
    None, start from the script's band.

    Texts and words of any length are measured in full. Duplicate rows are preserved, empty input
    produces empty output, and result columns overwrite any of the same name.
    """
    profiler = TextProfiler.load(docs.sparkSession, vocabulary_files)
    metrics = map_slices(
        profiler.measure, sanitize_text(text), MEASURES_TYPE, _SLICE_BYTES
    )
    rows = pack(docs, keep, lang=_language(lang), measures=metrics)
    rows = rows.select("row", "lang", "measures.*")
    base_failed = (
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_pct} * n_words"
    )
    rows = materialize(with_columns(rows, {"base_failed": base_failed}))

    baseline = rows.where(f"NOT base_failed AND script <> '{NO_SCRIPT}'")
    rows = _compute_band_limits(
        baseline, bands, min_band_texts, min_script_share
    ).attach(rows, "left")
    outlier_cases = " ".join(
        f"WHEN {name} NOT BETWEEN band.min_{name} AND band.max_{name} THEN '{name}'"
        for name in bands
    )
    reason = f"CASE WHEN base_failed THEN 'base' WHEN band IS NULL THEN 'no_letters' {outlier_cases} END"
    assessed = with_columns(rows, {"reason": reason, "kept": f"{reason} IS NULL"})
    return unpack(
        assessed, *COUNTS, "base_failed", "kept", "reason", "script", *FERTILITY
    )


def filter_quality(
    docs: DataFrame,
    vocabulary_files: Sequence[str],
    text: str = "text",
    lang: str | None = "lang",
    **rules: Any,
) -> DataFrame:
    """Return the rows that pass ``assess_quality`` under the same ``rules``, unchanged.

    Only the metrics are materialized. Rejected texts are identified by 96-bit hashes, which are
    broadcast if small enough and joined with a salted shuffle otherwise.
    """
    content = sanitize_text(text), _language(lang)
    hashes = {"key": F.xxhash64(*content), "check": F.hash(*content)}
    rows = pack(docs, text=content[0], lang=content[1], **hashes)
    assessed = assess_quality(rows, vocabulary_files, keep=["key", "check"], **rules)
    rejected = Lookup(
        assessed.where("NOT kept").select(*hashes, "kept").distinct(), list(hashes)
    )
    return unpack(
        rejected.attach(rows.drop("text", "lang"), "left").where("kept IS NULL")
    )


def _language(lang: str | None) -> Column:
    return (F.lit(None) if lang is None else column(lang)).cast("string")


def _compute_band_limits(
    baseline: DataFrame, bands: Mapping[str, Band], min_texts: int, min_share: float
) -> Lookup:
    """Compute each language/script pair's ``band`` from the finest grouping with enough texts."""
    keys = ["lang", "script"]
    grouping_sets = list(
        map(", ".join, product(["lang", "string(NULL)"], ["script", "string(NULL)"]))
    )
    explode_groups = f"posexplode({array(f'array({cols})' for cols in grouping_sets)}) AS (breadth, pool)"
    texts = materialize(baseline.select(*keys, *FERTILITY).distinct())
    limits = ", ".join(
        limit for metric, band in bands.items() for limit in band.limits(metric)
    )
    agg_exprs = "count(*) AS n_texts", f"struct({limits}) AS band"
    group_bands = aggregate(
        texts.selectExpr("*", explode_groups), ["breadth", "pool"], *agg_exprs
    )
    share = f"n / sum(n) {over(['lang'])} AS share"
    groups = aggregate(texts, keys, "count(*) AS n").selectExpr(*keys, share)
    groups = groups.selectExpr("*", explode_groups)
    is_eligible = (
        f"(breadth > 0 OR share >= {min_share}) AND (breadth > 1 OR lang IS NOT NULL)"
    )
    candidates = join_on(groups, group_bands, ["breadth", "pool"])
    candidates = candidates.where(
        f"breadth = {len(grouping_sets) - 1} OR (n_texts >= {min_texts} AND {is_eligible})"
    )
    return Lookup(aggregate(candidates, keys, "min_by(band, breadth) AS band"), keys)
