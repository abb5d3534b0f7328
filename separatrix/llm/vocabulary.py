"""Helpers for public tokenizer files, which are read on the driver and then broadcast."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder, name))


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    extra_codes = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(extra_codes))
        for b in range(256)
    ]
