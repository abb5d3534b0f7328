"""Generalised LR parsing (Tomita, 1985) in which edits are weighted actions.

All parses advance together, turn by turn, on one graph-structured stack. Each stack top may delete
the turn, or shift it with its original or a reassigned role. Between turns it may reduce, or shift
an inserted turn. Tops in the same state are merged, keeping the one with the lowest (cost, audit).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

from separatrix.llm.repair.grammar import (
    ACCEPT,
    START,
    EditCosts,
    ParseTable,
    RoleGrammar,
)

# One turn as (role, fault). The role is None if not in the grammar; the fault is None if absent.
Token = tuple[str | None, str | None]


class Edit(NamedTuple):
    """An edit code (D: delete, I: insert, K: keep, R: rerole) and the role it assigns to a turn."""

    letter: str
    role: str | None = None


class Repair(NamedTuple):
    """The minimum-cost edit sequence from parser state ``entry`` to state ``exit``."""

    entry: int
    exit: int
    cost: int
    edits: list[Edit]

    @property
    def audit(self) -> str:
        """The edit codes concatenated into an audit string."""
        return "".join(edit.letter for edit in self.edits)


class _StackNode(NamedTuple):
    state: int
    below: _StackNode | None


class _StackTop(NamedTuple):
    """An active parse. Its audit string is an already ranked prefix followed by ``fresh``.

    Ranked prefixes all end at the same turn, so none is a prefix of another and they can be
    compared by ``rank``. Comparisons therefore take constant time at any conversation length.
    """

    cost: int
    rank: int
    fresh: str
    node: _StackNode
    history: tuple | None

    def after(self, edit: Edit, cost: int, node: _StackNode) -> _StackTop:
        suffix = self.fresh + edit.letter
        return _StackTop(
            self.cost + cost, self.rank, suffix, node, (self.history, edit)
        )


class RepairParser:
    """Repairs whole conversations, or segments of them that start and end in any state."""

    def __init__(self, grammar: RoleGrammar, costs: EditCosts):
        self.table = ParseTable(grammar)
        self.assignable = grammar.assignable
        self.costs = costs
        self.stacks = {START: _StackNode(START, None)}
        for state, transitions in enumerate(self.table.moves):
            self.stacks |= {
                target: _StackNode(target, self.stacks[state])
                for target in transitions.values()
            }
        if ACCEPT not in self.parse([], is_last=True):
            raise ValueError(
                "the grammar must allow a conversation of assignable roles alone"
            )

    def parse(
        self, tokens: Sequence[Token], is_last: bool, entry: int = START
    ) -> dict[int, Repair]:
        """Return the best repair per reachable exit state, or for ``ACCEPT`` if ``is_last``."""
        tops = [_StackTop(0, 0, "", self.stacks[entry], None)]
        for token in tokens:
            successors = (
                new
                for top in self._between_turns(tops)
                for new in self._consume(top, token)
            )
            tops = _merge_and_rank_tops(successors)
        exits = {
            top.node.state: top
            for top in (self._between_turns(tops) if is_last else tops)
        }
        if is_last:
            exits = {
                ACCEPT: top
                for state, top in exits.items()
                if state == self.table.accepting
            }
        return {
            state: Repair(entry, state, top.cost, _backtrack_edits(top))
            for state, top in exits.items()
        }

    def _between_turns(self, tops: Iterable[_StackTop]) -> list[_StackTop]:
        """Compute the closure of the tops under reductions and insertions, in best-first order."""
        counter, best_by_state = count(), {}
        heap = sorted((top[:3], next(counter), top) for top in tops)
        while heap:
            *_, top = heappop(heap)
            if best_by_state.setdefault(top.node.state, top) is top:
                inserted = self._shift(top, "I", self.assignable, self.costs.insert)
                for new in (*self._reduce(top), *inserted):
                    heappush(heap, (new[:3], next(counter), new))
        return list(best_by_state.values())

    def _consume(self, top: _StackTop, token: Token) -> Iterator[_StackTop]:
        role, fault = token
        yield top.after(Edit("D"), self.costs.delete, top.node)
        if fault in (None, "truncated"):
            penalty = self.costs.truncated if fault else 0
            yield from self._shift(top, "K", [role], penalty)
            yield from self._shift(
                top, "R", self.assignable, self.costs.rerole + penalty
            )

    def _shift(
        self, top: _StackTop, edit_code: str, roles: Iterable[str], cost: int
    ) -> Iterator[_StackTop]:
        transitions = self.table.moves[top.node.state]
        for role in roles:
            if role in transitions:
                yield top.after(
                    Edit(edit_code, role), cost, _StackNode(transitions[role], top.node)
                )

    def _reduce(self, top: _StackTop) -> Iterator[_StackTop]:
        for head, length in self.table.reductions[top.node.state]:
            base = top.node
            for _ in range(length):
                base = base.below
            if head in self.table.moves[base.state]:
                yield top._replace(
                    node=_StackNode(self.table.moves[base.state][head], base)
                )


def find_min_cost_path(
    segments: Iterable[Iterable[tuple[int, int, int, int]]],
) -> list[int]:
    """Return the segment boundary states on the minimum-cost path from ``START`` to ``ACCEPT``.

    Each segment lists its transitions as (entry, exit, cost, audit rank within the segment).
    """
    frontier, backpointers = {START: (0, 0)}, []
    for transitions in segments:
        candidates = sorted(
            (frontier[entry][0] + cost, (frontier[entry][1], rank), entry, state)
            for entry, state, cost, rank in transitions
            if entry in frontier
        )
        best = {state: candidate for *candidate, state in reversed(candidates)}
        audits = sorted({audit for _, audit, _ in best.values()})
        frontier = {
            state: (cost, audits.index(audit))
            for state, (cost, audit, _) in best.items()
        }
        backpointers.append({state: entry for state, (*_, entry) in best.items()})
    path = [ACCEPT]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return path[::-1]


def _merge_and_rank_tops(tops: Iterable[_StackTop]) -> list[_StackTop]:
    """Keep the best top per state after consuming a turn, and rank their audit strings."""
    best_by_state = {}
    for top in sorted(tops, key=lambda top: top[:3]):
        best_by_state.setdefault(top.node.state, top)
    audits = sorted({top[1:3] for top in best_by_state.values()})
    return [
        top._replace(rank=audits.index(top[1:3]), fresh="")
        for top in best_by_state.values()
    ]


def _backtrack_edits(top: _StackTop) -> list[Edit]:
    edits, history = [], top.history
    while history:
        history, edit = history
        edits.append(edit)
    return edits[::-1]
