"""Test conversation repair against an exhaustive search over edit scripts. All chat turns here are synthetic."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pytest

from gridmill.llm import queries
from gridmill.llm.conversations import (
    EditCosts,
    audit_conversations,
    repair_conversations,
)
from gridmill.llm.survivors import Transition, SurvivorPaths
from tests.compare import assert_rows, collect_rows
from tests.expected.corpus import group_by
from tests.llm.inputs import EDGE_CASE_TEXTS, make_dataframe, read_rows, split_words

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def find_message_faults(messages):
    for i, (role, text) in enumerate(messages):
        words = split_words(text)
        truncation_fault = None if words and words[-1][-1] in ".!?" else "truncated"
        yield (
            "blank"
            if not words
            else "duplicate" if (role, text) in messages[:i] else truncation_fault
        )


def find_min_cost_alignment(messages, costs):
    """Return the minimum ``(cost, audit, lines)`` over all alignments to all valid role sequences."""
    faults = list(find_message_faults(messages))

    @cache
    def align(i, target_roles):
        candidates = [] if i < len(messages) or target_roles else [(0, "", ())]

        def add_candidate(cost, edit_code, lines, *next_state):
            suffix = align(*next_state)
            candidates.append(
                (cost + suffix[0], edit_code + suffix[1], (*lines, *suffix[2]))
            )

        if target_roles[:1] in ROLES:
            add_candidate(
                costs.insert, "I", [f"{ROLES[target_roles[0]]}:"], i, target_roles[1:]
            )
        if i < len(messages):
            (role, text), penalty = messages[i], costs.truncated * (
                faults[i] == "truncated"
            )
            add_candidate(costs.delete, "D", [], i + 1, target_roles)
            if target_roles and faults[i] in (None, "truncated"):
                if role[:1] == target_roles[0]:
                    add_candidate(
                        penalty, "K", [f"{role}:{text}"], i + 1, target_roles[1:]
                    )
                if target_roles[0] in ROLES:
                    add_candidate(
                        costs.rerole + penalty,
                        "R",
                        [f"{ROLES[target_roles[0]]}:{text}"],
                        i + 1,
                        target_roles[1:],
                    )
        return min(candidates, default=(float("inf"), "", ()))

    targets = (
        prefix + "ua" * n for n in range(len(messages) + 2) for prefix in ("", "s")
    )
    return min(
        align(0, target) for target in targets if VALID_ROLE_SEQUENCE.fullmatch(target)
    )


def compute_expected_audits(rows, expected_ids=(), costs=EditCosts()):
    conversations = group_by(
        (row for row in rows if row[0] is not None), lambda row: row[0]
    )
    for conv_id in {*conversations, *expected_ids}:
        sorted_rows = sorted(
            (turn is not None, turn, role or "", text or "")
            for _, turn, role, text in conversations[conv_id]
        )
        messages, turns = [row[2:] for row in sorted_rows], {
            row[1] for row in sorted_rows
        } - {None}
        n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        fault_counts = map(
            list(find_message_faults(messages)).count,
            ("blank", "duplicate", "truncated"),
        )
        n_illegal = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        )
        cost, audit, lines = find_min_cost_alignment(messages, costs)
        yield conv_id, n_missing_turns, *fault_counts, n_illegal, cost, audit, sha256(
            "\n".join(lines).encode()
        ).hexdigest()


@pytest.fixture(scope="module")
def messages():
    rng = random.Random(3)
    patterns = [
        roles
        for n in range(1, 6)
        for roles in product(["system", "user", "assistant", "tool"], repeat=n)
    ]
    rows = [
        (i, turn, role, f"Line {turn}.")
        for i, roles in enumerate(patterns)
        for turn, role in enumerate(roles)
    ]
    roles = ["user", "assistant"] * 4 + ["system", "User", "agent", "", None]
    for conv_id in range(-200, 0):
        for turn in range(rng.choice([1, 3, 8, 30])):
            text = rng.choice(
                [
                    f"Line {turn}!\n",
                    f"Line {turn}?",
                    f"Cut {turn}",
                    "Again.",
                    rng.choice(EDGE_CASE_TEXTS),
                ]
            )
            row = (
                conv_id,
                rng.choice([turn] * 6 + [None, -turn, 3 * turn]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows + [(None, 0, "user", "Nobody's.")]


@pytest.mark.parametrize(
    "costs, sizes",
    [
        (EditCosts(), {}),
        (EditCosts(), {"segment_turns": 2}),
        (
            EditCosts(rerole=2, delete=1, insert=1, truncated=0),
            {"segment_turns": 7, "part_chars": 100},
        ),
    ],
)
def test_repairs_match_min_cost_alignment_regardless_of_segmentation(
    spark, messages, costs, sizes
):
    repaired_df = repair_conversations(
        make_dataframe(spark, "conversations", messages), costs, **sizes
    )
    expected_ids_df = make_dataframe(
        spark, "conversations", [(-1,), (9999,), (9999,), (None,)]
    )
    assert_rows(
        audit_conversations(repaired_df, expected_ids_df),
        compute_expected_audits(messages, [9999], costs),
    )


def test_repaired_sample_has_valid_role_sequences_and_preserves_text(spark, sample):
    repaired_df = queries.repair_conversations(spark, sample.folder)

    rows = read_rows(sample.folder, "conversations")
    assert_rows(audit_conversations(repaired_df), compute_expected_audits(rows))
    texts = {(conv_id, turn): text for conv_id, turn, _, text in rows}
    for conv_id, is_complete, repaired_messages in collect_rows(
        repaired_df.select("conv_id", "whole", "messages")
    ):
        assert is_complete and VALID_ROLE_SEQUENCE.fullmatch(
            "".join(message["role"][0] for message in repaired_messages)
        )
        assert all(
            message["text"] == texts.get((conv_id, message["turn"]), "")
            for message in repaired_messages
        )


@pytest.mark.parametrize("length, opening", [(20_000, ""), (20_001, "KI")])
def test_last_turn_breaks_tie_across_segments(spark, length, opening):
    user_only_df = make_dataframe(
        spark,
        "conversations",
        [(1, turn, "user", f"Line {turn}.") for turn in range(length)],
    )
    repaired_df = repair_conversations(user_only_df)
    assert repaired_df.select("segment").distinct().count() == 5
    assert_rows(
        audit_conversations(repaired_df).select("audit", "illegal"),
        [(opening + "KR" * 10_000, length - 1)],
    )


@pytest.mark.parametrize("segment_turns", [1, 4])
def test_messages_with_duplicate_or_null_turns_are_segmented_by_position(
    spark, segment_turns
):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant", "system", None]
    texts = [*(f"Line {i}." for i in range(40)), *EDGE_CASE_TEXTS]
    rows = [
        (1, rng.choice([0, 0, 1, 5, 40]), rng.choice(roles), rng.choice(texts))
        for _ in range(70)
    ]
    rows += [(2, None, rng.choice(roles), rng.choice(texts)) for _ in range(50)] + [
        (2, 3, "user", "Last.")
    ]
    rows += [(3, 7, "user", "Again.")] * 45 + [
        (4, turn, "user", f"Line {turn}.") for turn in (0, 1, 9)
    ]

    repaired_df = repair_conversations(
        make_dataframe(spark, "conversations", rows),
        segment_turns=segment_turns,
        part_chars=100,
    )

    assert_rows(audit_conversations(repaired_df), compute_expected_audits(rows))
    segments = group_by(
        collect_rows(repaired_df.select("conv_id", "segment", "audit")),
        lambda row: row[:2],
    )
    assert (
        max(
            sum(len(part[2].replace("I", "")) for part in parts)
            for parts in segments.values()
        )
        == segment_turns
    )


def test_duplicate_messages_are_distributed_across_all_partitions(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "1 AS conv_id", "0 AS turn", "'user' AS role", "'Hello?' AS text"
    )
    repaired_df = repair_conversations(duplicates_df)
    partition_ids_df = repaired_df.selectExpr("spark_partition_id()").distinct()
    assert partition_ids_df.count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    audit_df = audit_conversations(repaired_df).select(
        "gaps", "duplicate", "illegal", "audit"
    )
    assert_rows(audit_df, [(0, 59_999, 59_999, "K" + "D" * 59_999 + "I")])


def test_transitions_are_emitted_once_survivor_paths_merge():
    self_loops = [Transition(0, 0, 0, "a"), Transition(1, 1, 0, "b")]
    branches = [Transition(0, 0, 0, "a"), Transition(0, 1, 0, "c")]
    paths = SurvivorPaths(0)
    assert [
        paths.advance(transitions) for transitions in (branches, self_loops, self_loops)
    ] == [[], [], []]
    assert paths.advance(branches) == [self_loops[0]] * 3
    assert paths.finish(1) == [branches[1]]


def test_dominated_state_does_not_delay_output():
    transitions = [
        Transition(0, 0, 4, "wait"),
        Transition(0, 1, 0, "start"),
        Transition(1, 1, 0, "go on"),
    ]
    paths = SurvivorPaths(0, hopeless=[(0, 1, 4)])
    assert [len(paths.advance(transitions)) for _ in range(4)] == [0, 2, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        repair_conversations(make_dataframe(spark, "conversations", []))
    ).isEmpty()
