"""Repair conversation turns. Spark detects faults and applies edits; no text is sent to Python.

The unit of work is a segment with a bounded number of turns. A typical conversation is one segment
and is shuffled once. A longer one is numbered using range partitioning and parsed across many
tasks: each segment is parsed from every state, and a small per-segment summary then determines the
optimal repair's state at each boundary. The edits do not depend on where the segments are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from separatrix.functions.sql import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    literal_array,
    over,
    struct,
)
from separatrix.llm.batches import map_slices
from separatrix.llm.digests import digest_pieces
from separatrix.llm.repair.grammar import ACCEPT, START, EditCosts, RoleGrammar
from separatrix.llm.repair.parser import RepairParser, Token, find_min_cost_path
from separatrix.llm.rows import sanitize_text
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.ordered import with_running_totals
from separatrix.operators.sampling import require_positive
from separatrix.session import materialize

FAULTS = ("blank", "duplicate", "truncated")

_TRIMMED_TEXT_SQL = r"rtrim(' \t\n\u000B\u000C\r', text)"
_FAULT_SQL = (
    f"CASE WHEN {_TRIMMED_TEXT_SQL} = '' THEN 'blank' WHEN seen THEN 'duplicate'"
    f" WHEN right({_TRIMMED_TEXT_SQL}, 1) NOT IN ('.', '!', '?') THEN 'truncated' END"
)
_COLLECT_TURNS_SQL = f"sort_array(collect_list(struct(turn, role, text, seen, {_FAULT_SQL} AS fault))) AS turns"

_STEP_TYPE = pa.struct(
    {"letter": pa.string(), "role": pa.string(), "place": pa.int32()}
)
_PLAN_TYPE = pa.struct({"cost": pa.int64(), "steps": pa.list_(_STEP_TYPE)})


def plan_repairs(
    turns: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    costs: EditCosts = EditCosts(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation conform to ``grammar``.

    Ties are broken by the smallest audit string.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored regardless
    of name. Turns are ordered by ``turn`` (nulls first), then role and text. A null role or text is
    treated as empty, and a null ``conv_id`` as its own conversation. A turn's fault is the first
    that applies: ``blank``; ``duplicate`` of an earlier role and text, which includes duplicate
    rows; or ``truncated``, not ending in one of ``.!?``. Blank and duplicate turns must be deleted.
    Texts of any length are compared in full, and empty input produces empty output.

    Returns one row per zero-based ``segment`` of up to ``segment_turns`` turns, with its ``cost``,
    its ``edits``, and ``is_whole``, true if it covers the entire conversation. Each edit has a
    ``letter`` (Delete, Insert, Keep, Rerole), the ``new_role``, and the original ``turn``,
    ``role``, ``text`` and ``fault``. See ``repaired_turns`` and ``repair_report``.
    """
    require_positive(segment_turns=segment_turns)
    parser = RepairParser(grammar, costs)
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), *text_cols)
    turn_counts = aggregate(rows, ["conv_id"], "count(*) AS n_turns")
    oversized = Lookup(turn_counts.where(f"n_turns > {segment_turns}"), ["conv_id"])
    if oversized.is_empty:
        return _with_edits(_as_single_segments(rows), grammar, parser)
    short_convs = oversized.attach(rows, "left").where("n_turns IS NULL")
    long_convs = _with_boundary_states(
        _split_into_segments(oversized.attach(rows), segment_turns), grammar, parser
    )
    short_repairs = _with_edits(_as_single_segments(short_convs), grammar, parser)
    return short_repairs.unionByName(_with_edits(long_convs, grammar, parser))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Apply the edits from ``plan_repairs`` and return one row per resulting turn.

    Each row has ``conv_id``, a zero-based ``turn``, ``role`` and ``text``. ``edit`` is the letter
    of the edit that produced the turn, and ``source_turn`` is its original turn number.
    """
    retained = repairs.selectExpr(
        "conv_id", "segment", "is_whole", f"{_edits_excluding('D')} AS kept"
    )
    offset = f"coalesce(sum(size(kept)) {over(['conv_id'], 'segment', PRECEDING_ROWS_FRAME)}, 0) AS before"
    segments = retained.where("NOT is_whole")
    segments = join_on(
        segments,
        segments.selectExpr("conv_id", "segment", offset),
        ["conv_id", "segment"],
    )
    return (
        segments.unionByName(retained.where("is_whole").selectExpr("*", "0L AS before"))
        .selectExpr("conv_id", "before", "posexplode(kept) AS (place, edit)")
        .selectExpr(
            "conv_id",
            "before + place AS turn",
            "edit.new_role AS role",
            "edit.text",
            "edit.letter AS edit",
            "edit.turn AS source_turn",
        )
    )


def repair_report(
    repairs: DataFrame, grammar: RoleGrammar = RoleGrammar()
) -> DataFrame:
    """Summarize the faults and edits from ``plan_repairs``, one row per conversation.

    ``gaps`` counts missing turn numbers, each ``FAULTS`` column counts the turns with that fault,
    and ``illegal`` counts adjacent role pairs that the grammar does not allow. ``audit``
    concatenates the edit letters. ``repaired_sha256`` hashes the ``role:text`` lines of the result.
    """
    legal_pairs = literal_array(
        (first[0] + second[0] for first, second in grammar.legal_pairs), "string"
    )

    def illegal_pair_sql(first: str, second: str) -> str:
        return (
            f"NOT array_contains({legal_pairs}, left({first}, 1) || left({second}, 1))"
        )

    lines = f"transform({_edits_excluding('D')}, e -> concat(e.new_role, ':', e.text))"
    is_illegal = illegal_pair_sql("get(found, i - 1).role", "e.role")
    segments = repairs.selectExpr("*", f"{_edits_excluding('I')} AS found").selectExpr(
        *("conv_id", "segment", "is_whole", "cost"),
        "array_min(found.turn) AS first_turn",
        "array_max(found.turn) AS last_turn",
        "bigint(size(array_distinct(array_compact(found.turn)))) AS n_numbers",
        "left(found[0].role, 1) AS first_role",
        "left(element_at(found, -1).role, 1) AS last_role",
        *(
            f"bigint(size(filter(found, e -> e.fault = '{name}'))) AS {name}"
            for name in FAULTS
        ),
        f"bigint(size(filter(found, (e, i) -> {is_illegal}))) AS illegal",
        "array_join(edits.letter, '') AS audit",
        f"array_join({lines}, '\\n') AS repaired",
    )
    unsplit = segments.where("is_whole").withColumn("repaired", F.sha2("repaired", 256))
    merged = _merge_segments(
        segments.where("NOT is_whole"), illegal_pair_sql("role_before", "first_role")
    )
    return (
        unsplit.select(merged.columns)
        .unionByName(merged)
        .selectExpr(
            "conv_id",
            "coalesce(last_turn - first_turn + 1 - n_numbers, 0) AS gaps",
            *(*FAULTS, "illegal", "cost", "audit"),
            "repaired AS repaired_sha256",
        )
    )


def _edits_excluding(letter: str) -> str:
    return f"filter(edits, e -> e.letter <> '{letter}')"


def _as_single_segments(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        f"row_number() {over(['conv_id', 'role', 'text'], 'turn')} > 1 AS seen"
    )
    grouped = aggregate(
        rows.repartition("conv_id").selectExpr("*", is_duplicate),
        ["conv_id"],
        _COLLECT_TURNS_SQL,
    )
    boundary_states = f"{START} AS entry", f"{ACCEPT} AS exit"
    return grouped.selectExpr(
        "*", "0L AS segment", "true AS is_whole", *boundary_states
    )


def _split_into_segments(rows: DataFrame, segment_turns: int) -> DataFrame:
    # Duplicate rows are interchangeable, so any materialized unique id works as a tiebreaker.
    with_ids = materialize(
        rows.selectExpr("*", "monotonically_increasing_id() AS copy")
    )
    sort_keys = ["turn", "role", "text", "copy"]
    numbered = materialize(
        with_running_totals(with_ids, ["conv_id"], sort_keys, {"place": "1L"})
    )
    first_seen = aggregate(numbered, ["conv_id", "role", "text"], "min(place) AS place")
    first_seen = first_seen.selectExpr("conv_id", "place", "true AS is_first")
    flagged = join_on(numbered, first_seen, ["conv_id", "place"], "left").selectExpr(
        "*", "is_first IS NULL AS seen", f"(place - 1) DIV {segment_turns} AS segment"
    )
    return materialize(aggregate(flagged, ["conv_id", "segment"], _COLLECT_TURNS_SQL))


def _with_boundary_states(
    segments: DataFrame, grammar: RoleGrammar, parser: RepairParser
) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` parser states along the minimum-cost path."""
    alphabet = _alphabet(grammar)

    def score_transitions(codes: list[int]) -> list[list[int]]:
        tokens = [alphabet[code] for code in codes]
        parse_args = [
            (is_last, entry) for is_last in (False, True) for entry in parser.stacks
        ]
        repairs = [
            repair
            for args in parse_args
            for repair in parser.parse(tokens, *args).values()
        ]
        audits = sorted({repair.audit for repair in repairs})
        return [[*repair[:3], audits.index(repair.audit)] for repair in repairs]

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(score_transitions, batch.to_pylist()), pa.list_(pa.list_(pa.int64()))
        )

    def find_paths(batch: pa.Array) -> pa.Array:
        paths = (
            list(map(list, pairwise(find_min_cost_path(transitions))))
            for transitions in batch.to_pylist()
        )
        return pa.array(paths, pa.list_(pa.list_(pa.int32())))

    transitions = map_slices(
        score_batch, F.expr(_token_codes_sql(grammar)), "array<array<bigint>>"
    ).alias("ways")
    collect_sorted = "sort_array(collect_list(struct(segment, ways))).ways AS ways"
    conv_transitions = aggregate(
        segments.select("conv_id", "segment", transitions), ["conv_id"], collect_sorted
    )
    paths = (
        conv_transitions.withColumn(
            "legs", map_slices(find_paths, F.col("ways"), "array<array<int>>")
        )
        .selectExpr("conv_id", "posexplode(legs) AS (segment, leg)")
        .selectExpr("conv_id", "bigint(segment)", "leg[0] AS entry", "leg[1] AS exit")
    )
    # Force a sort-merge join: broadcast segments would all end up in the task holding their path.
    joined = join_on(segments, materialize(paths).hint("merge"), ["conv_id", "segment"])
    return joined.selectExpr("*", "false AS is_whole")


def _alphabet(grammar: RoleGrammar) -> list[Token]:
    return [
        (role, fault) for role in (None, *grammar.roles) for fault in (None, *FAULTS)
    ]


def _token_codes_sql(grammar: RoleGrammar) -> str:
    """Return SQL that encodes each turn of a segment as its index in ``_alphabet``."""
    initials = literal_array((role[0] for role in grammar.roles), "string")
    fault = f"coalesce(array_position({literal_array(FAULTS, 'string')}, t.fault), 0)"
    code = f"array_position({initials}, left(t.role, 1)) * {len(FAULTS) + 1} + {fault}"
    return f"transform(turns, t -> int({code}))"


def _with_edits(
    segments: DataFrame, grammar: RoleGrammar, parser: RepairParser
) -> DataFrame:
    alphabet = _alphabet(grammar)

    def plan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(
            1024
        )  # Most conversations share one of a few role and fault sequences.
        def plan_segment(entry: int, exit_state: int, *codes: int) -> dict:
            tokens = [alphabet[code] for code in codes]
            repair = parser.parse(tokens, exit_state == ACCEPT, entry)[exit_state]
            n_consumed = accumulate(letter != "I" for letter in repair.audit)
            steps = [
                (*e, None if e.letter == "I" else n - 1)
                for e, n in zip(repair.edits, n_consumed)
            ]
            return {"cost": repair.cost, "steps": steps}

        for batch in batches:
            yield pa.array(
                [plan_segment(*plan_args) for plan_args in batch.to_pylist()],
                _PLAN_TYPE,
            )

    plan_args = F.expr(f"concat(array(entry, exit), {_token_codes_sql(grammar)})")
    plan_udf = F.arrow_udf(plan_batches, from_arrow_type(_PLAN_TYPE))
    planned = segments.withColumn("plan", plan_udf(plan_args))
    edit = struct(
        letter="s.letter",
        new_role="IF(s.letter = 'K', turns[s.place].role, s.role)",
        turn="turns[s.place].turn",
        role="turns[s.place].role",
        text="coalesce(turns[s.place].text, '')",
        fault="turns[s.place].fault",
    )
    edits = f"transform(plan.steps, s -> {edit}) AS edits"
    return planned.selectExpr("conv_id", "segment", "is_whole", "plan.cost", edits)


def _merge_segments(segments: DataFrame, illegal_boundary_sql: str) -> DataFrame:
    """Aggregate segment statistics per conversation, accounting for segment boundaries."""
    keys = ["conv_id", "segment"]
    window = over(["conv_id"], "segment")
    segments = materialize(segments)
    stats = segments.withColumn("repaired", F.col("repaired") != "").selectExpr(
        "*",
        f"lag(last_turn) {window} AS turn_before",
        f"lag(last_role) {window} AS role_before",
        f"repaired AND any(repaired) {over(['conv_id'], 'segment', PRECEDING_ROWS_FRAME)} AS continues",
    )
    totals = aggregate(
        stats,
        ["conv_id"],
        "min(first_turn) AS first_turn",
        "max(last_turn) AS last_turn",
        "sum(n_numbers) - count_if(turn_before = first_turn) AS n_numbers",
        *(f"sum({name}) AS {name}" for name in (*FAULTS, "cost")),
        f"sum(illegal) + count_if({illegal_boundary_sql}) AS illegal",
        "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit",
    )
    chunks = join_on(segments, stats.select(*keys, "continues"), keys).selectExpr(
        *keys, "IF(continues, '\\n', '') || repaired AS repaired"
    )
    return join_on(
        totals, digest_pieces(chunks, "conv_id", "segment", ["repaired"]), ["conv_id"]
    )
