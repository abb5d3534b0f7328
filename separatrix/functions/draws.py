"""SQL expressions for deterministic, hash-based random draws.

Each draw hashes a seed, a salt and the row's key columns. Unlike ``rand(seed)``, it does not
depend on row order or partitioning, so task retries produce the same values. Different salts
give independent draws from the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from separatrix.functions.sql import literal, quote_all


def draw(seed: int, salt: str, keys: Sequence[str]) -> str:
    """Hash the seed, salt and ``keys`` columns to a uniformly distributed 64-bit integer."""
    salted_seed = f"xxhash64(bigint({literal(seed)}), {literal(salt)})"
    return f"xxhash64({', '.join([salted_seed, *quote_all(keys)])})"


def redraw(first_draw: str, number: str) -> str:
    """Derive the draw at index ``number`` in a row's sequence of independent draws."""
    return f"xxhash64({first_draw}, int({number}))"


def to_unit_interval(draw_expr: str) -> str:
    """Scale a draw to a double in [0, 1), preserving order."""
    return f"(shiftright({draw_expr}, 11) / {2**53}D + 0.5D)"
