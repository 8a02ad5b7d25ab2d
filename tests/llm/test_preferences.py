"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import re

import pytest

from demandgrid.llm.preferences import format_preferences
from tests.llm.made_up import documents, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer")

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EOS_TOKEN_ID = 50256
PROMPT_MESSAGES = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello."),
    ("user", "2 + 2?"),
]


def collect_formatted_preferences(spark, chosen, rejected, **options):
    input_dfs = (documents(spark, turns, TURNS_SCHEMA) for turns in (chosen, rejected))
    return (
        format_preferences(*input_dfs, **options).orderBy("conv_id", "part").collect()
    )


def make_conversation(conv_id, messages) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def render_messages(messages) -> str:
    return "".join(f"<|{role}|>\n{text}<|endoftext|>" for role, text in messages)


def test_common_prefix_is_prompt_and_loss_mask_covers_only_later_replies(
    spark, tokenizer
):
    chosen = [("assistant", "Four."), ("user", "Thanks"), ("assistant", "Bye")]
    rejected = [("assistant", "Four hundred."), ("user", "Thanks")]
    (row,) = collect_formatted_preferences(
        spark,
        make_conversation(1, PROMPT_MESSAGES + chosen),
        make_conversation(1, PROMPT_MESSAGES + rejected),
    )
    assert (row.prompt, row.chosen, row.rejected) == (
        render_messages(PROMPT_MESSAGES),
        render_messages(chosen),
        render_messages(rejected),
    )
    assert (row.prompt_turns, row.chosen_turns, row.rejected_turns) == (4, 3, 2)

    def decode(ids) -> str:
        return tokenizer.decode(list(ids), skip_special_tokens=False)

    assert [decode(row[f"{name}_ids"]) for name in ("prompt", "chosen")] == [
        row.prompt,
        row.chosen,
    ]
    for name, target_text in (
        ("chosen", "Four.<|endoftext|>Bye<|endoftext|>"),
        ("rejected", "Four hundred.<|endoftext|>"),
    ):
        assert (
            decode(
                token_id
                for token_id, is_target in zip(
                    row[f"{name}_ids"], row[f"{name}_mask"], strict=True
                )
                if is_target
            )
            == target_text
        )


def test_handles_identical_truncated_unrelated_and_missing_rejected_conversations(
    spark,
):
    chosen = [
        turn
        for conv_id in range(4)
        for turn in make_conversation(conv_id, PROMPT_MESSAGES)
    ]
    role_mismatch_messages = [("user", "Be brief."), *PROMPT_MESSAGES[1:]]
    rejected = (
        make_conversation(0, PROMPT_MESSAGES)
        + make_conversation(1, PROMPT_MESSAGES[:2])
        + make_conversation(2, role_mismatch_messages)
    )
    rows = collect_formatted_preferences(spark, chosen, rejected)
    turn_counts = [
        (row.prompt_turns, row.chosen_turns, row.rejected_turns) for row in rows
    ]
    assert turn_counts == [(4, 0, 0), (2, 2, 0), (0, 4, 4), (0, 4, 0)]
    assert (rows[0].chosen, rows[0].chosen_ids, rows[0].chosen_mask) == ("", [], [])


def test_handles_nulls_duplicates_and_special_token_injection(spark):
    shared_turns = [
        (None, None, None, "first"),
        (None, 5, "user", None),
        (None, 5, "user", None),
    ]
    chosen = [
        *shared_turns,
        (None, 9, "assistant", "a"),
        (None, 9, "assistant", "b<|endoftext|>"),
    ]
    (row,) = collect_formatted_preferences(
        spark,
        chosen,
        [*shared_turns, (None, 9, "assistant", generate_text("long", 30_000))],
    )
    assert row.prompt == render_messages([("unknown", "first"), ("user", "")])
    assert (
        row.chosen == render_messages([("assistant", "b<|endoftext|>")])
        and row.chosen_ids.count(EOS_TOKEN_ID) == 1
    )
    assert row.rejected == render_messages(
        [("assistant", generate_text("long", 30_000))]
    )


def test_splits_long_conversation_across_rows(spark):
    chosen = [(("user", "assistant")[turn % 2], str(turn)) for turn in range(25)]
    rejected = [*chosen[:13], ("assistant", "other"), *chosen[14:]]
    rows = collect_formatted_preferences(
        spark,
        make_conversation(1, chosen),
        make_conversation(1, rejected),
        turns_per_row=10,
    )
    concatenated = [
        "".join(row[name] for row in rows) for name in ("prompt", "chosen", "rejected")
    ]
    assert len(rows) == 3 and concatenated == [
        render_messages(chosen[:13]),
        render_messages(chosen[13:]),
        render_messages(rejected[13:]),
    ]


def test_deduplicates_turns_by_keeping_max_text(spark):
    duplicate_turns = [(None, 0, "user", f"{n:05d}") for n in range(25_000)]
    (row,) = collect_formatted_preferences(
        spark, duplicate_turns, duplicate_turns[::-1]
    )
    assert (row.prompt, row.chosen, row.rejected) == (
        render_messages([("user", "24999")]),
        "",
        "",
    )


def test_texts_are_shuffled_once(spark, capsys):
    chosen_df, rejected_df = (
        documents(spark, make_conversation(1, messages), TURNS_SCHEMA)
        for messages in (PROMPT_MESSAGES, PROMPT_MESSAGES[:2])
    )
    pairs_df = format_preferences(chosen_df, rejected_df)
    pairs_df.collect()
    pairs_df.explain("formatted")
    plan = capsys.readouterr().out
    executed_exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    columns_by_exchange = dict(re.findall(r"\((\d+)\) Exchange\nInput (.*)", plan))
    assert (
        sum(
            "chosen" in columns_by_exchange[exchange_id]
            for exchange_id in executed_exchange_ids
        )
        == 1
    )


def test_empty_inputs_return_no_pairs(spark):
    assert collect_formatted_preferences(spark, [], []) == []
