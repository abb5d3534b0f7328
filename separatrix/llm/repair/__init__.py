"""Detect faults in conversations and repair their role order with minimum-cost edits."""

from separatrix.llm.repair.conversations import (
    plan_repairs,
    repair_report,
    repaired_turns,
)
from separatrix.llm.repair.grammar import EditCosts, RoleGrammar

__all__ = [
    "EditCosts",
    "RoleGrammar",
    "plan_repairs",
    "repair_report",
    "repaired_turns",
]
