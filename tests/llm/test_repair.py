"""Tests that repairs minimize cost, breaking ties by audit string. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from separatrix.llm import (
    EditCosts,
    RoleGrammar,
    plan_repairs,
    repair_report,
    repaired_turns,
)
from separatrix.llm.repair.grammar import ACCEPT
from separatrix.llm.repair.parser import RepairParser
from tests.compare import assert_rows_equal
from tests.frames import frame, get_physical_plan
from tests.llm import plain

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hello.", "Hello.", "Why? \n", "cut of", "é!\xa0", "", " \t\x0b\x0c\r", None]

TOOL_CALL_GRAMMAR = RoleGrammar(
    (
        "Answered -> Asked assistant",
        "Asked -> user",
        "Asked -> Answered user",
        "Asked -> Asked assistant tool",
    )
)


def make_malformed_conversation(rng, n_turns):
    texts = [*TEXTS, *(f"Line {i}{rng.choice('..!x')}" for i in range(2 * n_turns))]
    turn_numbers = [None, *range(-2, 2 * n_turns)]
    return [
        (rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(n_turns)
    ]


def enumerate_edit_scripts(roles):
    """Yield (cost, audit, role initials) for every edit script with at most one insert per gap."""
    insert_options = [(0, "", ""), (3, "I", "u"), (3, "I", "a")]
    choices = [insert_options]
    for role in roles:
        choices += [
            [(0, "K", role[0]), (3, "R", "u"), (3, "R", "a"), (4, "D", "")],
            insert_options,
        ]
    for script in product(*choices):
        costs, edit_codes, initials = zip(*script)
        yield sum(costs), "".join(edit_codes), "".join(initials)


@pytest.mark.parametrize(
    ("grammar", "pattern"),
    [(RoleGrammar(), "(s?(ua)+)?"), (TOOL_CALL_GRAMMAR, "(u(at)*a)+")],
)
def test_parser_finds_optimal_edit_script(grammar, pattern):
    parser = RepairParser(grammar, EditCosts())
    is_valid = re.compile(pattern).fullmatch
    for n_turns in (1, 2, 3):
        for roles in product(["system", "user", "assistant", "tool"], repeat=n_turns):
            best = min(
                script[:2]
                for script in enumerate_edit_scripts(roles)
                if is_valid(script[2])
            )
            repair = parser.parse([(role, None) for role in roles], is_last=True)[
                ACCEPT
            ]
            assert (repair.cost, repair.audit) == best
            assert is_valid("".join(edit.role[0] for edit in repair.edits if edit.role))


@pytest.mark.parametrize("segment_turns", [1024, 7, 1])
def test_reports_and_turns_do_not_depend_on_segment_size(
    spark, many_partitions, segment_turns
):
    rng = random.Random(3)
    chats = {
        conv_id: make_malformed_conversation(rng, rng.randint(1, 12))
        for conv_id in range(150)
    }
    chats |= {
        None: make_malformed_conversation(rng, 90),
        900: [(1, "user", "Again.")] * 30,
    }
    chats[901] = [(turn, "user", "") for turn in range(20)]
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat],
    )
    repairs = plan_repairs(turns.repartition(3), segment_turns=segment_turns)
    null_filled = {
        conv_id: [(n, role or "", text or "") for n, role, text in chat]
        for conv_id, chat in chats.items()
    }
    expected = [
        plain.repair_report(conv_id, chat) for conv_id, chat in null_filled.items()
    ]
    assert_rows_equal(repair_report(repairs), expected)
    lines_by_conv = {conv_id: [] for conv_id in chats}
    for row in repaired_turns(repairs).orderBy("turn").collect():
        assert row.turn == len(lines_by_conv[row.conv_id])
        lines_by_conv[row.conv_id].append(f"{row.role}:{row.text}")
    assert [plain.sha256("\n".join(lines)) for lines in lines_by_conv.values()] == [
        report["repaired_sha256"] for report in expected
    ]


def test_large_conversation_is_repaired_in_bounded_segments(spark, many_partitions):
    role_expr = "IF(id % 2 = 0 OR id = 9001, 'user', 'assistant') AS role"
    turns = spark.range(20_000).selectExpr(
        "5L AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    repairs = plan_repairs(turns)
    segments = repairs.selectExpr("size(edits)", "spark_partition_id()").collect()
    assert (
        max(size for size, _ in segments) == 1024
        and len({partition_id for _, partition_id in segments}) > 3
    )
    report = repair_report(repairs).first()
    assert (report.cost, report.illegal, report.audit) == (
        3,
        2,
        "K" * 9001 + "R" + "K" * 10_998,
    )


def test_custom_grammars_and_edit_costs(spark):
    roles = ["user", "assistant", "tool", "assistant", "tool"]
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(1, turn, role, f"{turn}.") for turn, role in enumerate(roles)],
    )
    report = repair_report(
        plan_repairs(turns, TOOL_CALL_GRAMMAR), TOOL_CALL_GRAMMAR
    ).first()
    assert (report.audit, report.illegal) == ("KKKKKI", 0)
    assert plan_repairs(turns, TOOL_CALL_GRAMMAR, EditCosts(delete=1)).first().cost == 1
    with pytest.raises(ValueError, match="only first"):
        RoleGrammar(("Chat -> user Chat assistant",))


def test_handles_long_texts_conflicting_columns_and_empty_tables(spark):
    long_text = "word " * 400_000
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "user", long_text + "a."), (1, 1, "user", long_text + "b.")],
    )
    turns = turns.selectExpr(
        "*", "1 AS segment", "2 AS seen", "3 AS turns", "4 AS n_turns"
    )
    repairs = plan_repairs(turns)
    assert get_physical_plan(repairs).count("Exchange") == 1
    repaired = repaired_turns(repairs).orderBy("turn").collect()
    assert [(t.role, t.edit, t.text) for t in repaired] == [
        ("user", "K", long_text + "a."),
        ("assistant", "R", long_text + "b."),
    ]
    empty_repairs = plan_repairs(turns.limit(0))
    assert (
        repair_report(empty_repairs).count()
        == repaired_turns(empty_repairs).count()
        == 0
    )
