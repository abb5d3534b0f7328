"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text."""

from separatrix.llm.periodic.runs import collapse_runs, periodic_runs, strongest_run

__all__ = ["collapse_runs", "periodic_runs", "strongest_run"]
