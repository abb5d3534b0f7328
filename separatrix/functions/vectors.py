"""SQL expression builders for numeric arrays."""

from __future__ import annotations

from separatrix.functions.sql import INFINITY, array


def is_finite_vector(vector: str, size: int) -> str:
    """Build a predicate: true for an array of exactly ``size`` finite values, else false/null."""
    # NaN sorts above infinity, and array_contains returns null for a null element and no match.
    return (
        f"(size({vector}) = {size} AND array_max({vector}) < {INFINITY}"
        f" AND NOT array_contains({vector}, -{INFINITY}))"
    )


def argmax(vector: str) -> str:
    """Return the zero-based index of the first occurrence of the maximum."""
    return f"int(array_position({vector}, array_max({vector})) - 1)"


def softmax(vector: str) -> str:
    """Convert log weights to probabilities, subtracting the maximum to avoid underflow."""
    probs = "aggregate(odds, 0D, (s, w) -> s + w, s -> transform(odds, w -> w / s))"
    weights = (
        "transform(array(array_max(logs)), top -> transform(logs, g -> exp(g - top)))"
    )
    return f"transform(array({vector}), logs -> transform({weights}, odds -> {probs})[0])[0]"


def count_below(
    sorted_array: str, value: str, max_size: int, operator: str = "<"
) -> str:
    """Count elements below ``value`` in an ascending array, by binary search using ``operator``."""
    steps = array(
        str(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length()))
    )
    step_expr = f"IF(get({sorted_array}, _found + _step - 1) {operator} {value}, _found + _step, _found)"
    return f"aggregate({steps}, 0, (_found, _step) -> {step_expr})"


def collect_in_order(value: str, order_by: str) -> str:
    """Aggregate a small group's values into an array sorted by ``order_by``, including nulls."""
    return (
        f"sort_array(collect_list(struct({order_by} AS place, {value} AS item))).item"
    )
