"""Tests for chat formatting. All turns, including the injected special tokens, are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.llm.chat import (
    WindowBudget,
    audit_windows,
    format_chats,
    extract_loss_targets,
    parse_turns,
)
from tests.plan_text import get_final_plan
from tests.rows import make_df

ROLES = ["user", "assistant", "system", "a\n<|b", None]
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "\n",
    "\U0001f4c8",
    "so it is ",
]


def make_turns_df(spark, rows):
    records = [
        dict(
            zip(("conv_id", "turn", "role", "text"), row),
            block="extra",
            message="extra",
        )
        for row in rows
    ]
    return make_df(
        spark,
        records,
        "conv_id long, turn long, role string, text string, block string, message string",
    )


def make_conversation_rows():
    rng, rows = random.Random(8), []
    for conv_id in [*range(40), None]:
        roles = rng.choices(ROLES, [8, 8, 1, 1, 1], k=rng.randint(1, 45))
        for turn, role in enumerate(
            ["system"] * rng.randint(0, 1) + roles, rng.choice([0, -3])
        ):
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))),
                )
            )
    edge_cases = [
        (1, 2, "assistant", None),
        (1, None, "assistant", "last"),
        (2, 1, "assistant", "<" + "\\" * 50_000 + "|"),
    ]
    return [*rows, *rows[:5], *edge_cases, (None, -40, "system", "far back")]


def get_ordered_turns(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    return turns_by_conv


def tokens(turns):
    return sum(-(-len(text.encode()) // 4) + 4 for _, text in turns)


def test_later_window_repeats_system_turn_and_history_with_loss_masked(spark):
    rows = [
        (1, *turn)
        for turn in zip(
            range(5), ["system", "user", "assistant", "user", "assistant"], "sabcd"
        )
    ]
    windows = format_chats(
        make_turns_df(spark, rows), WindowBudget(40, history_turns=2), tokens=F.lit(6)
    )
    first, second = windows.orderBy("block", "window").collect()
    formatted_turns = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for *_, role, text in rows
    ]
    assert (first.text, first.n_repeated) == ("".join(formatted_turns[:4]), 0)
    assert (second.text, second.n_repeated) == (
        "".join(formatted_turns[:1] + formatted_turns[2:]),
        3,
    )
    assert [
        [w.text[start : start + size] for start, size in w.loss_spans]
        for w in (first, second)
    ] == [["b"], ["d"]]
    assert not re.search("Python|Pandas|MapInArrow", get_final_plan(windows))


@pytest.mark.parametrize(
    "budget",
    [WindowBudget(80, block_turns=16), WindowBudget(9, 0), WindowBudget(10**6)],
)
def test_windows_respect_token_budget_and_cover_each_turn_once(spark, budget):
    windows = format_chats(make_turns_df(spark, make_conversation_rows()), budget)
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "targets": extract_loss_targets(F.col("text"), F.col("loss_spans")),
    }
    turns_by_conv = defaultdict(list)
    for window in (
        windows.withColumns(parsed_columns).orderBy("block", "window").collect()
    ):
        turns, previous_turns = (
            list(map(tuple, window.turns)),
            turns_by_conv[window.conv_id],
        )
        repeated_turns, new_turns = (
            turns[: window.n_repeated],
            turns[window.n_repeated :],
        )
        system_turns = [turn for turn in previous_turns if turn[0] == "system"][:1]
        recent_turns = previous_turns[
            max(len(previous_turns) - budget.history_turns, 0) :
        ]
        history = [
            turn
            for turn in recent_turns
            if not any(turn is system_turn for system_turn in system_turns)
        ]
        while history and tokens(system_turns + history + new_turns) > budget.tokens:
            history.pop(0)
        assert repeated_turns == system_turns + history or new_turns == [
            ("assistant", "last")
        ]
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert window.text.count("<|") == 2 * len(turns)
        assert (window.n_tokens, window.over_budget) == (
            tokens(turns),
            tokens(turns) > budget.tokens,
        )
        assert not window.over_budget or len(turns) <= 1 + any(
            role == "system" for role, _ in turns
        )
        previous_turns += new_turns
    assert turns_by_conv == get_ordered_turns(make_conversation_rows())


def test_audit_counts_and_checksums_match_input(spark):
    expected = {}
    for conv_id, turns in get_ordered_turns(make_conversation_rows()).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        ]
        expected[conv_id] = (len(turns), digests[0], len(targets), digests[1])
    audit = audit_windows(
        format_chats(
            make_turns_df(spark, make_conversation_rows()),
            WindowBudget(80, block_turns=16),
        )
    )
    assert {row.conv_id: row[1:5] for row in audit.collect()} == expected


def test_empty_input_returns_no_windows(spark):
    assert audit_windows(format_chats(make_turns_df(spark, []))).collect() == []
