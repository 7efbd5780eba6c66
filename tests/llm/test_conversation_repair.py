"""Tests for conversation repair. All chat messages are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import asdict
from itertools import product

import pytest

from tests.llm import brute_force
from tests.llm.corpus import table, with_conflicting_columns
from wearline.llm import conversation_repair
from wearline.llm.conversation_repair import EditCosts, repair_conversations
from wearline.llm.kernels.edits import END, EditSolver

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def make_malformed_messages(n_conversations, max_turns):
    rng = random.Random(11)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    texts = [
        "Hello.",
        "Hello.",
        "Really?\n",
        "Stop! ",
        "and then",
        "wait. ",
        "",
        " \t\x0b",
        None,
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(max_turns)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"No {n}."] * 9]),
        )
        for conv_id in [None, *range(n_conversations)]
        for n in range(rng.randint(1, max_turns))
    ]


def assert_equals_brute_force(result, rows, costs=EditCosts()):
    conversations = defaultdict(list)
    repaired = defaultdict(list)
    for conv_id, *message in rows:
        conversations[conv_id].append(message)
    expected = {
        conv_id: brute_force.repair_report(messages, **asdict(costs))
        for conv_id, messages in conversations.items()
    }
    report = result.report.collect()
    assert (
        len(report) == len(expected)
        and {row[0]: tuple(row[1:]) for row in report} == expected
    )
    for row in result.messages.orderBy("position").collect():
        assert row.position == len(repaired[row.conv_id])
        repaired[row.conv_id].append((row.role, row.text))
    for conv_id, messages in conversations.items():
        assert (
            tuple(repaired[conv_id])
            == brute_force.find_min_cost_repair(
                brute_force.sort_messages(messages), **asdict(costs)
            )[2]
        )


def test_solver_minimises_cost_and_breaks_ties_lexicographically():
    solver = EditSolver(**asdict(EditCosts()))
    for sequence in (
        symbols for size in range(5) for symbols in product("suaoUAx", repeat=size)
    ):
        messages = [
            (n, s.lower(), "" if s == "x" else f"{n}{'.' * s.islower()}")
            for n, s in enumerate(sequence)
        ]
        moves = list(solver.walk("".join(sequence) + END))
        actual = sum(move.cost for move in moves), "".join(move.edit for move in moves)
        assert actual == brute_force.find_min_cost_repair(messages)[:2], sequence


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(rerole=1, delete=1, insert=1, truncated=0)],
    ids=str,
)
def test_repairs_match_brute_force(spark, costs):
    rows = make_malformed_messages(150, 14)
    assert_equals_brute_force(
        repair_conversations(table(spark, rows, MESSAGES_SCHEMA), costs), rows, costs
    )


def test_splitting_into_sections_does_not_change_repairs(spark):
    rows = (
        make_malformed_messages(40, 60)
        + [(100, 7, "user", "Again.")] * 50
        + [(101, None, None, None)] * 30
    )
    assert_equals_brute_force(
        repair_conversations(table(spark, rows, MESSAGES_SCHEMA), section_rows=5), rows
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", "Anyone?"),
    ]
    result = repair_conversations(
        table(spark, rows, MESSAGES_SCHEMA), expected=spark.range(1, 3).toDF("conv_id")
    )
    transcript = "system:Be brief.\nuser:Hi!\nassistant:Anyone?"
    assert [tuple(row) for row in result.report.orderBy("conv_id").collect()] == [
        (1, 2, 0, 1, 0, 2, 7, "KKDR", brute_force.sha256(transcript)),
        (2, 0, 0, 0, 0, 0, 0, "", brute_force.sha256("")),
    ]
    assert [
        (row.edit, row.turn) for row in result.messages.orderBy("position").collect()
    ] == [*zip("KKR", [0, 1, 5])]


def test_skewed_conversation_is_split_into_bounded_sections(spark):
    messages_df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id DIV 4) AS conv_id",
        "if(id < 10000, NULL, id) AS turn",
        "if(id % 2 = 0 OR id % 1001 = 0, 'user', 'assistant') AS role",
        "if(id < 5000, 'Same.', 'Message ' || id || '.') AS text",
    )
    hot_key_df = messages_df.where("conv_id = -1").selectExpr(
        "struct(conv_id) AS conversation", "*", "200 AS section_size"
    )
    section_sizes = (
        conversation_repair._split_into_sections(hot_key_df)
        .selectExpr("size(messages) AS n")
        .toPandas()
        .n
    )
    assert section_sizes.sum() == 30_000 and section_sizes.max() <= 200

    split_result, unsplit_result = (
        repair_conversations(messages_df, section_rows=limit)
        for limit in (100, 100_000)
    )
    assert (
        split_result.report.where("conv_id = -1").collect()
        == unsplit_result.report.where("conv_id = -1").collect()
    )
    roles = (
        split_result.messages.where("conv_id = -1").orderBy("position").toPandas().role
    )
    assert re.fullmatch("(ua)+", "".join(roles.str[0]))


def test_handles_long_texts_extreme_turn_numbers_and_conflicting_columns(spark):
    rows = [
        (1, -(2**62), "user", "word " * 4_000_000 + "?"),
        (1, 2**62 - 1, "assistant", "more " * 3_000_000),
    ]
    messages_df = with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA))
    messages_df = messages_df.selectExpr(
        "*",
        *(f"0 AS {name}" for name in ("conversation", "section", "row", "messages")),
    )
    assert [
        tuple(row[1:]) for row in repair_conversations(messages_df).report.collect()
    ] == [brute_force.repair_report([row[1:] for row in rows])]


def test_empty_input_returns_empty_results(spark):
    result = repair_conversations(table(spark, [], MESSAGES_SCHEMA))
    assert result.report.count() == result.messages.count() == 0


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
