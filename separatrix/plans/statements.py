"""Loader for the reference SQL that defines a job's result."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def read_job_sql(job: Callable) -> str | None:
    """Return the DuckDB query in ``<job>.sql`` next to the job's module, or ``None`` if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
