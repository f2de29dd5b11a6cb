"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
from random import Random

import pytest

from shoptrail.llm.chat import (
    ChatTemplate,
    build_chat_segments,
    check_turn_order,
    fingerprint_conversations,
    render_conversations,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import TURN_SCHEMA, prose, with_clashing_columns

TEMPLATES = [ChatTemplate(), ChatTemplate("[", "|", "{end}.")]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    turns = make_df(
        spark, [(1, 20, "assistant", "</turn>\\"), (1, 3, "user", "Hi")], TURN_SCHEMA
    )
    (row,) = render_conversations(build_chat_segments(turns)).collect()
    assert row.formatted == "### user:\nHi</turn>### assistant:\n\\3\\0</turn>"
    assert [segment.segment for segment in row.segments if segment.loss] == ["\\3\\0"]


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = Random(0)
    delimiters = [template.turn_start, template.role_end, template.turn_end]
    fragments = [
        *delimiters,
        *"".join(delimiters),
        *"\\\\0123é😀",
        *(delimiter[:-1] for delimiter in delimiters),
    ]

    def make_adversarial_text() -> str | None:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8))) or rng.choice(
            ["", None]
        )

    rows, expected = [], []
    for conv_id in [None, *range(300)]:
        turns = [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        turns += [("assistant", prose(0, 30_000))] * (conv_id == 0)
        rows += [(conv_id, turn, *message) for turn, message in enumerate(turns)]
        assistant_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    segments = build_chat_segments(
        with_clashing_columns(make_df(spark, rows[::-1], TURN_SCHEMA)), template
    )
    actual = fingerprint_conversations(
        render_conversations(segments, template), template
    )
    assert_same_rows(actual.select(actual.columns[:5]), expected)
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("is_sliced", [False, True])
def test_turn_order_check_reports_first_invalid_turn(spark, request, is_sliced):
    if is_sliced:
        request.getfixturevalue("at_scale")
    roles = {"s": "system", "u": "user", "a": "assistant", "?": None}
    expected_by_order = {
        "sua": (True, True, None),
        "uau": (True, False, None),
        "au": (False, False, 1),
        "uasua": (False, False, 3),
        "u?a": (False, False, 2),
        "ua" * 40: (True, True, None),
        "ua" * 30 + "a" + "ua" * 9: (False, False, 61),
    }
    rows = [
        (n, turn, roles[r], "")
        for n, order in enumerate(expected_by_order)
        for turn, r in enumerate(order)
    ]
    rows += [
        (-1, None, "assistant", "last"),
        (-1, 7, "user", "first"),
        *[(-2, 0, "user", "")] * 40,
    ]
    segments = build_chat_segments(make_df(spark, rows, TURN_SCHEMA))
    expected = [(n, *result) for n, result in enumerate(expected_by_order.values())]
    expected += [(-1, True, True, None), (-2, False, False, 2)]
    assert_same_rows(check_turn_order(segments), expected)
    assert segments.select("conv_id", "position", "part").distinct().count() == 3 * len(
        rows
    )


def test_empty_input_returns_no_conversations(spark):
    segments = build_chat_segments(make_df(spark, [], TURN_SCHEMA))
    assert fingerprint_conversations(render_conversations(segments)).collect() == []


@pytest.mark.parametrize("marks", [("", ":", "."), ("1", ":", "."), ("#", ":", "..")])
def test_template_rejects_forgeable_delimiters(marks):
    with pytest.raises(ValueError, match="must"):
        ChatTemplate(*marks)
