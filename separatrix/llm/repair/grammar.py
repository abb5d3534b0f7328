"""The grammar of valid role sequences, its parse table, and the edit costs used for repairs."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import astuple, dataclass
from itertools import pairwise

# Parser states for an empty stack and for the end of a complete conversation.
START, ACCEPT = 0, -1


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for keeping a ``truncated`` turn."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


@dataclass(frozen=True)
class RoleGrammar:
    """A left-linear grammar of valid role sequences.

    The default accepts an empty conversation, or an optional system turn followed by pairs of user
    and assistant turns.

    Attributes:
        rules: Productions such as ``"Dialogue -> Dialogue user assistant"``. The first rule's head
            is the start symbol, and the terminals are roles. Rules may be ambiguous, but a
            nonterminal may only appear first in a body. The top of a parser stack then determines
            the rest of it, so merging stacks with equal tops never loses the minimum-cost repair.
        assignable: The roles that may be assigned to an existing or inserted turn.

    Roles are matched by their first character, which must therefore be unique.
    """

    rules: tuple[str, ...] = (
        "Chat ->",
        "Chat -> Dialogue",
        "Dialogue -> Opening user assistant",
        "Dialogue -> Dialogue user assistant",
        "Opening ->",
        "Opening -> system",
    )
    assignable: tuple[str, ...] = ("user", "assistant")

    def __post_init__(self) -> None:
        heads = {head for head, _ in self.productions}
        if not heads or any(
            heads.intersection(body[1:]) for _, body in self.productions
        ):
            raise ValueError(
                "a grammar needs rules, in whose bodies a head may stand only first"
            )
        if len({role[0] for role in self.roles}) < len(self.roles):
            raise ValueError("the roles must differ in their first character")
        if not set(self.assignable) <= set(self.roles):
            raise ValueError("only roles of the grammar can be assigned")

    @property
    def productions(self) -> list[tuple[str, tuple[str, ...]]]:
        """The rules parsed into ``(head, body)`` pairs."""
        split_rules = (rule.split("->") for rule in self.rules)
        return [(head.strip(), tuple(body.split())) for head, body in split_rules]

    @property
    def roles(self) -> list[str]:
        """The terminal symbols, in alphabetical order."""
        heads, bodies = zip(*self.productions)
        return sorted({symbol for body in bodies for symbol in body}.difference(heads))

    @property
    def legal_pairs(self) -> list[tuple[str, str]]:
        """The ordered pairs of adjacent roles that the rules allow."""
        last_sets = defaultdict(set, {role: {role} for role in self.roles})
        for head, body in self.productions * len(self.rules):
            last_sets[head].update(*(last_sets[last] for last in body[-1:]))
        pairs = (pair for _, body in self.productions for pair in pairwise(body))
        return sorted(
            {(role, right) for left, right in pairs for role in last_sets[left]}
        )


class ParseTable:
    """The LR(0) automaton of a grammar, including any conflicts.

    Attributes:
        moves: For each state, the next state after shifting a role or reducing to a nonterminal.
        reductions: For each state, the head and body length of every completed rule.
        accepting: The state reached after reducing to the start symbol.
    """

    def __init__(self, grammar: RoleGrammar):
        rules = [(None, (grammar.productions[0][0],)), *grammar.productions]
        # Nonterminals only appear first in a body, so closure adds items only to the start state.
        states = [[(head, body, 0) for head, body in rules]]
        self.moves: list[dict[str, int]] = []
        self.reductions: list[list[tuple[str, int]]] = []
        for items in states:
            goto_items = defaultdict(list)
            for head, body, dot in items:
                if dot < len(body):
                    goto_items[body[dot]].append((head, body, dot + 1))
            self.moves.append(
                {symbol: n for n, symbol in enumerate(goto_items, len(states))}
            )
            self.reductions.append(
                [(h, dot) for h, body, dot in items if h and dot == len(body)]
            )
            states.extend(goto_items.values())
        self.accepting = self.moves[START][rules[0][1][0]]
