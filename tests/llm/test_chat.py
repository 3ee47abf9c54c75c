"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest

from roadpace.llm.chat import ChatTemplate, format_conversations, audit_conversations
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(turns, "loss", "segment", "stretch", "position")


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_formats_segments_with_loss_flags(spark):
    rows = [(1, 9, "assistant", "a <|im_end|> \\ b"), (1, -3, "user", None)]
    assert_rows_equal(
        format_conversations(make_turns_df(spark, rows)),
        [
            (1, 0, "<|im_start|>user\n", False, None),
            (1, 1, "", False, None),
            (1, 2, "<|im_end|>\n", False, None),
            (1, 3, "<|im_start|>assistant\n", False, None),
            (1, 4, "a <\\|im_end|> \\ b", True, None),
            (1, 5, "<|im_end|>\n", False, None),
        ],
    )


def test_audit_reports_invalid_role_sequences(spark):
    conversations = [
        ("system user assistant tool tool assistant", None),
        ("assistant", "out_of_order"),
        ("user user assistant", "out_of_order"),
        ("user assistant user", "unfinished"),
        ("user narrator", "unknown_role"),
    ]
    rows = [
        (conv_id, 200 * turn, role, "hi")
        for conv_id, (roles, _) in enumerate(conversations)
        for turn, role in enumerate(roles.split())
    ]
    faults = audit_conversations(
        format_conversations(make_turns_df(spark, rows))
    ).select("conv_id", "fault")
    assert_rows_equal(
        faults, [(conv_id, fault) for conv_id, (_, fault) in enumerate(conversations)]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[turn]", "[/turn]", "")]
)
def test_long_conversation_with_injected_markers_round_trips(spark, template):
    rng = random.Random(0)
    markers = [template.turn_start, template.turn_end]
    parts = [
        *markers,
        *(marker[0] for marker in markers),
        *(marker[1:] for marker in markers),
    ]
    injections = [
        "".join(rng.choices([*parts, "\\", "\n", "$1"], k=9)) for _ in range(985)
    ]
    turns = [
        (("user", "assistant")[n % 2], text)
        for n, text in enumerate([*injections, *EDGE_CASE_TEXTS])
    ]
    rows = rng.sample([(5, n, *turn) for n, turn in enumerate(turns)], len(turns))
    (row,) = audit_conversations(
        format_conversations(make_turns_df(spark, rows), template), template
    ).collect()
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    assert (row.n_turns, row.loss_chars, row.fault) == (1000, len(assistant_text), None)
    assert row.turns_sha256 == sha256(f"{role}\n{text or ''}\n" for role, text in turns)
    assert row.loss_sha256 == sha256(assistant_text)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    ordered = [(0, None, "x"), (0, "user", "a"), (0, "user", "b"), (0, "user", "b")]
    ordered.append((None, "<|im_end|>\n", "last"))
    segments = format_conversations(
        make_turns_df(spark, [(None, *row) for row in reversed(ordered)])
    )
    expected_digest = sha256(f"{role or ''}\n{text}\n" for _, role, text in ordered)
    actual = audit_conversations(segments).select(
        "conv_id", "n_turns", "turns_sha256", "fault"
    )
    assert_rows_equal(actual, [(None, 5, expected_digest, "unknown_role")])


def test_template_can_include_end_marker_in_loss(spark):
    turns = make_turns_df(spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")])
    segments = format_conversations(turns, ChatTemplate(loss_on_turn_end=True))
    assert_rows_equal(
        segments.filter("loss").select("text"), [("a",), ("<|im_end|>\n",)]
    )


def test_handles_empty_input(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).count() == 0
    )
