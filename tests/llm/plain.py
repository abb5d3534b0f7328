"""Brute-force reference implementations of repeated-run detection and conversation repair."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

Turn = tuple[int | None, str, str]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run by checking each period at each position."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, p) for span, p in period_by_span.items()), key=lambda run: run[::2]
    )


def collapse_repeats(words: list[str]) -> str:
    dropped = {
        i
        for start, length, period in find_repeated_runs(words)
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def summarize_runs(doc_id: int, words: list[str]) -> dict:
    runs = find_repeated_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=[None] * 3)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        **dict(zip(["start", "length", "period"], top_run)),
        "exponent_milli": 1000 * top_run[1] // top_run[2] if runs else None,
        "runs_sha256": sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        "collapsed_sha256": sha256(collapse_repeats(words)),
    }


def find_turn_violations(turns: list[Turn]) -> list[str | None]:
    seen, violations = set(), []
    for _, role, text in turns:
        last_char = "".join(split_words(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, violated in checks.items() if violated), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns: list[Turn]) -> tuple[int, str, tuple[str, ...]]:
    """Return (cost, audit, repaired lines) by memoized recursion on position and previous role."""
    violations = find_turn_violations(turns)
    allowed_transitions = {"": ["s", "u"], "s": ["u"], "u": ["a"], "a": ["u"]}

    def iter_edits(pos: int) -> Iterator[tuple[int, str, int, str, str]]:
        yield from ((3, "I", pos, role, "") for role in ("user", "assistant"))
        if pos < len(turns) and violations[pos] in (None, "truncated"):
            (_, original_role, text), penalty = turns[pos], 3 * bool(violations[pos])
            yield penalty, "K", pos + 1, original_role, text
            yield from (
                (3 + penalty, "R", pos + 1, role, text)
                for role in ("user", "assistant")
            )

    @cache
    def solve(
        pos: int, prev_role: str, n_inserts: int
    ) -> tuple[int, str, tuple[str, ...]]:
        candidates = [
            (0 if pos == len(turns) and prev_role in ("", "a") else 10**9, "", ())
        ]
        if pos < len(turns):
            cost, audit, lines = solve(pos + 1, prev_role, 0)
            candidates.append((cost + 4, "D" + audit, lines))
        for edit_cost, op, next_pos, role, text in iter_edits(pos):
            if role[:1] in allowed_transitions[prev_role] and (
                op != "I" or n_inserts < 3
            ):
                cost, audit, lines = solve(
                    next_pos, role[0], n_inserts + 1 if op == "I" else 0
                )
                candidates.append(
                    (cost + edit_cost, op + audit, (f"{role}:{text}", *lines))
                )
        return min(candidates)

    return solve(0, "", 0)


def repair_report(conv_id: int | None, turns: list[Turn]) -> dict:
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    transitions = (a[1][:1] + b[1][:1] for a, b in pairwise(turns))
    cost, audit, lines = find_min_cost_repair(turns)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: find_turn_violations(turns).count(name)
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(pair not in ("su", "ua", "au") for pair in transitions),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(lines)),
    }
