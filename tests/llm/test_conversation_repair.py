"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import concat, least, lit, when

from patronlens.llm import turn_search
from patronlens.llm.conversation_repair import (
    TURNS_PER_CHUNK,
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from patronlens.workspace import materialize
from tests.llm import brute_force
from tests.llm.examples import add_conflicting_columns
from tests.support import assert_rows, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_turns(pattern):
    texts = [
        "" if symbol == "-" else f"{position}{'.' * symbol.islower()}"
        for position, symbol in enumerate(pattern)
    ]
    return list(zip(pattern.lower(), texts, strict=True))


def assert_matches_brute_force(turns_df, rows, turns_per_chunk=TURNS_PER_CHUNK):
    conversations = defaultdict(list)
    repaired = defaultdict(tuple)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = {
        conv_id: brute_force.repair_report(turns)
        for conv_id, turns in conversations.items()
    }
    edits_df = materialize(plan_repairs(turns_df, part_turns=turns_per_chunk))
    assert_rows(
        build_repair_report(edits_df),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    for conv_id, _, role, text in rows_of(apply_repairs(edits_df).orderBy("step")):
        repaired[conv_id] += ((role, text),)
    assert repaired == {
        conv_id: result for conv_id, (_, result) in expected.items() if result
    }


def test_all_short_turn_patterns_match_brute_force():
    for pattern in (
        "".join(symbols)
        for n in range(5)
        for symbols in itertools.product("suaxSUAX-", repeat=n)
    ):
        route = turn_search.find_best_route(pattern + "$")
        assert (route.cost, "".join(route.steps)) == brute_force.repair_conversation(
            parse_turns(pattern)
        )[:2], pattern


def test_chained_chunk_routes_match_unchunked_repair():
    rng = random.Random(0)
    for _ in range(400):
        chunks = [
            "".join(rng.choices("uuaasxSUAX-", k=rng.randint(1, 5))) for _ in range(4)
        ]
        chunks[-1] += "$"
        chunk_routes = [turn_search.find_chunk_routes(chunk) for chunk in chunks]
        full_route = next(turn_search.chain_routes(chunk_routes))
        segments = zip(chunk_routes, itertools.pairwise(full_route.steps), strict=True)
        edits = "".join(
            edit
            for routes, states in segments
            for route in routes
            if route[:2] == states
            for edit in route.steps
        )
        assert (full_route.cost, edits) == brute_force.repair_conversation(
            parse_turns("".join(chunks)[:-1])
        )[:2], chunks


def test_repair_matches_hand_computed_example(frame):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello. "),
        ("user", "Why is"),
    ]
    edits_df = plan_repairs(
        frame(
            [(7, 2 * turn, *message) for turn, message in enumerate(messages)],
            TURNS_SCHEMA,
        )
    )
    assert_rows(build_repair_report(edits_df), [(7, 4, 0, 1, 1, 3, 11, "KKDRD")])
    assert rows_of(apply_repairs(edits_df).orderBy("step").select("role", "text")) == [
        *messages[:2],
        ("assistant", "Hello. "),
    ]


@pytest.mark.parametrize("part_turns", [TURNS_PER_CHUNK, 3])
def test_edge_case_rows_match_brute_force(frame, part_turns):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usher", "User", "", None]
    texts = [
        None,
        "",
        " \t\r\n",
        "Yes.",
        "No! \n",
        "é 👍🏽?",
        " ",
        "so. ",
        *[f"Line {n}." for n in range(20)],
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 14)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(120)]
        for _ in range(rng.randint(1, 14))
    ]
    rows += [*rows[:30], (-1, None, "user", "long " * 100_000), (-2, None, None, None)]
    assert_matches_brute_force(
        add_conflicting_columns(frame(rows, TURNS_SCHEMA)), rows, part_turns
    )


def test_empty_input(frame):
    assert_matches_brute_force(frame([], TURNS_SCHEMA), [])


def test_gap_count_is_null_on_bigint_overflow(frame):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")]
    assert_rows(
        build_repair_report(plan_repairs(frame(rows, TURNS_SCHEMA))),
        [(1, None, 0, 0, 0, 0, 0, "KK")],
    )


def test_repairs_large_conversation_split_across_tasks(spark):
    # Every 100th assistant turn is mislabelled as a user turn, and the last turn has 5,000 duplicates.
    turn = least("id", lit(29_999))
    role = when((turn % 2 == 0) | (turn % 200 == 101), "user").otherwise("assistant")
    turns_df = spark.range(35_000).select(
        lit(1), turn, role, concat(turn.cast("string"), lit("."))
    )
    report_df = build_repair_report(
        plan_repairs(turns_df.toDF("conv_id", "turn", "role", "text"))
    )
    expected_edits = ("K" * 101 + "R" + "K" * 98) * 150 + "D" * 5000
    assert_rows(
        report_df, [(1, 0, 0, 5000, 0, 5300, 3 * 150 + 4 * 5000, expected_edits)]
    )
