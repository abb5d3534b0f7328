"""Temperature-based source mixing, using only DataFrame operations.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mix and 0
weights all sources equally. The weights divide a token budget into quotas. Each source's document
blocks are read in a new random order every epoch until its quota is reached. The cutoff is stored
as one row per source, so texts are neither sorted nor shuffled by source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.draws import draw, to_unit_interval
from separatrix.functions.sql import (
    CUMULATIVE_FRAME,
    aggregate,
    literal,
    over,
    with_columns,
)
from separatrix.llm.rows import column, pack, unpack
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.ordered import with_running_totals
from separatrix.session import materialize

# One pass over the sources evaluates every midpoint that four bisection steps could reach.
_BISECTIONS_PER_PASS = 4
_PASSES = 5
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Temperature:
    """Constraints that determine the source weights and quotas.

    ``entropy`` is the target entropy of the weights, in bits. If unset, the target closes the
    fraction ``flatten`` of the gap between the natural mix and uniform weights. The exponent is the
    smallest value in [0, 1] that neither exceeds the target nor reads a source more than
    ``max_epochs`` times. ``budget`` is in tokens, defaults to the total token count, and is capped
    at what ``max_epochs`` allows.
    """

    budget: int | None = None
    entropy: float | None = None
    flatten: float = 0.8
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if (self.budget or 0) < 0 or self.max_epochs <= 0 or not 0 <= self.flatten <= 1:
            raise ValueError(
                "need a budget from 0, max_epochs above 0, and flatten from 0 to 1"
            )

    def weigh(self, sources: DataFrame) -> DataFrame:
        """Add ``exponent``, ``weight`` and ``quota``. Expects one row per source, ``size`` > 0."""
        sources = materialize(sources)
        n_sources, total_size, min_size = sources.selectExpr(
            "count(*)", "sum(size)", "min(size)"
        ).first()
        exponent, normalizer, budget = 1.0, 1.0, 0
        if n_sources:
            budget = min(
                total_size if self.budget is None else self.budget,
                self.max_epochs * total_size,
            )
            exponent, normalizer = self._bisect(sources, n_sources, min_size, budget)
        weight = f"pow(size, {literal(exponent)}) / {literal(normalizer)}"
        max_quota = f"size * {literal(float(self.max_epochs))}"
        quota = f"floor(least({weight} * {literal(float(budget))} + 0.5D, {max_quota}))"
        return with_columns(
            sources, dict(exponent=literal(exponent), weight=weight, quota=quota)
        )

    def _bisect(
        self, sources: DataFrame, n_sources: int, min_size: int, budget: float
    ) -> tuple[float, float]:
        """Find the exponent by bisection and return it with the weights' normalizing constant.

        Both the entropy and the smallest source's epoch count decrease as the exponent grows.
        """
        low, high, target_entropy = 0.0, 1.0, self.entropy
        for _ in range(_PASSES):
            steps = 2**_BISECTIONS_PER_PASS
            exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
            normalizers, entropies = _evaluate_exponents(sources, exponents)
            if target_entropy is None:
                target_entropy = entropies[-1] + self.flatten * (
                    math.log2(n_sources) - entropies[-1]
                )
            feasible = [
                entropy <= target_entropy + _ROUNDING_TOLERANCE
                and budget * min_size ** (exponent - 1) / normalizer
                <= self.max_epochs + _ROUNDING_TOLERANCE
                for exponent, normalizer, entropy in zip(
                    exponents, normalizers, entropies
                )
            ]
            best_idx = feasible.index(True) if any(feasible) else steps
            low, high = exponents[max(best_idx - 1, 0)], exponents[best_idx]
        return high, normalizers[best_idx]


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float]
) -> tuple[list[float], list[float]]:
    """Compute ``sum(size ** exponent)`` and the entropy of the weights for each exponent."""
    exploded = sources.select(
        "size", F.posexplode(F.lit(exponents)).alias("step", "exponent")
    )
    normalizer = "sum(pow(size, exponent))"
    entropy = f"log2({normalizer}) - sum(pow(size, exponent) * exponent * log2(size)) / {normalizer}"
    _, normalizers, entropies = zip(
        *sorted(aggregate(exploded, ["step"], normalizer, entropy).collect())
    )
    return list(normalizers), list(entropies)


def word_count(text: str | Column) -> Column:
    """Count words split on ASCII whitespace, as a token count proxy that needs no vocabulary."""
    return F.regexp_count(column(text), F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    tokens: str | Column,
    temperature: Temperature = Temperature(),
    source: str = "source",
    id_col: str = "doc_id",
    block_tokens: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per zero-based ``epoch`` in which it is sampled, if any.

    ``tokens`` gives a row's size, which is added as ``n_tokens``, along with the ``exponent`` and
    the source's ``weight`` and ``quota``. Sorting by ``progress``, from 0 to 1, gives the read
    order: blocks of about ``block_tokens``, with every source spread evenly over the run. A source
    never exceeds its quota, and falls short of it by less than one document.

    Rows with a zero or null token count are dropped. A null source is treated as its own source.
    Rows with the same source and id are sampled together. The added columns overwrite any of the
    same name. Empty input produces empty output.
    """
    n_tokens = F.greatest(column(tokens).cast("long"), F.lit(0))
    rows = pack(docs, source=column(source), id=column(id_col), n_tokens=n_tokens)
    rows = with_columns(rows, {"draw": draw(seed, "mix", ["id"])})
    doc_sizes = materialize(rows.select("source", "draw", "n_tokens")).where(
        "n_tokens > 0"
    )
    sources = temperature.weigh(
        aggregate(doc_sizes, ["source"], "sum(n_tokens) AS size")
    )
    schedule = {
        "n_blocks": f"ceil(size / {block_tokens})",
        "last_epoch": "quota DIV size",
    }
    sources = Lookup(with_columns(sources, schedule), ["source"])
    cutoffs = _find_epoch_cutoffs(sources.attach(doc_sizes), seed)
    plan = Lookup(join_on(sources.frame, cutoffs, ["source"]), ["source"])

    epochs = "explode(IF(n_tokens > 0, sequence(0, int(last_epoch)), NULL)) AS epoch"
    samples = _with_block_order(
        plan.attach(rows).selectExpr("*", epochs), "epoch", seed
    )
    before_cutoff = "turn < stop_turn OR (turn = stop_turn AND draw < stop_draw)"
    samples = samples.where(f"epoch < last_epoch OR {before_cutoff}")
    progress = f"(epoch + {to_unit_interval('turn')}) / (last_epoch + {to_unit_interval('stop_turn')})"
    samples = with_columns(samples, {"progress": progress})
    return unpack(
        samples, "epoch", "n_tokens", "progress", "exponent", "weight", "quota"
    )


def _with_block_order(rows: DataFrame, epoch: str, seed: int) -> DataFrame:
    """Add ``turn``, the random sort key for a source's blocks in the given epoch."""
    rows = with_columns(rows, {"block": "pmod(draw, n_blocks)", "lap": f"int({epoch})"})
    return with_columns(
        rows, {"turn": draw(seed, "block order", ["source", "lap", "block"])}
    )


def _find_epoch_cutoffs(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Find the block and document at which each source's final, partial epoch stops."""
    rows = _with_block_order(
        with_columns(doc_sizes, {"rest": "quota % size"}), "last_epoch", seed
    )
    blocks = aggregate(rows, ["source", "turn", "rest"], "sum(n_tokens) AS n_tokens")
    blocks = with_running_totals(blocks, ["source"], ["turn"], {"read": "n_tokens"})
    last_block = blocks.where("read - n_tokens <= rest AND rest < read")
    last_block = last_block.selectExpr(
        "source", "turn", "rest - (read - n_tokens) AS room"
    )

    block_docs = Lookup(last_block, ["source", "turn"]).attach(rows)
    block_docs = aggregate(
        block_docs, ["source", "turn", "room", "draw"], "sum(n_tokens) AS n_tokens"
    )
    running_total = f"sum(n_tokens) {over(['source'], 'draw', CUMULATIVE_FRAME)}"
    over_quota = with_columns(block_docs, {"read": running_total}).where("read > room")
    return aggregate(
        over_quota, ["source"], "min(turn) AS stop_turn", "min(draw) AS stop_draw"
    )
