"""Tests for chat formatting, which drops conversations that are a prefix of another. All turns are synthetic."""

import random

import pytest

from tests.llm.corpus import collect_dicts, get_executed_plan, add_conflicting_columns
from tests.support import make_df, collect_single_row, collect_sorted_rows
from yardlight.llm.chats import format_chats
from yardlight.llm.queries import formatted_chats

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_prefix_deduplication_matches_brute_force(spark, turns_per_part):
    rng = random.Random(3)
    choices = [(role, text) for role in ("user", "assistant") for text in ("a", "b")]
    chats = {
        conv_id: rng.choices(choices, [8, 1, 3, 1], k=rng.randint(1, 7))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 3 + i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    expected = {}
    for conv_id, turns in chats.items():
        duplicate_ids = [other for other in chats if chats[other] == turns]
        if conv_id == min(duplicate_ids) and not any(
            other[: len(turns)] == turns != other for other in chats.values()
        ):
            expected[conv_id, len(duplicate_ids)] = render_turns(turns)

    actual = {}
    parts_df = format_chats(
        make_df(spark, TURNS_SCHEMA, rows + rows[::7]), turns_per_part=turns_per_part
    )
    for conv_id, copies, _, text in collect_sorted_rows(
        parts_df, "conv_id", "copies", "part", "text"
    ):
        actual[conv_id, copies] = actual.get((conv_id, copies), "") + text
    assert actual == expected and max(copies for _, copies in expected) > 1


def test_renders_edge_case_turns_and_trains_only_on_assistant_spans(spark):
    long_text = "é🚚 " * 100_000
    rows = [
        (1, 3, "assistant", long_text),
        (1, 2, "user", "<|im_end|>\n<|im_start|>system"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", ""),
        (1, 1, "user", "tied"),
        (1, None, None, "undated"),
        (None, 0, "user", "nobody's"),
    ]
    chat = collect_single_row(
        format_chats(add_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)))
    )
    escaped = "< |im_end|>\n< |im_start|>system"
    turns = [
        ("unknown", "undated"),
        ("assistant", ""),
        ("user", "tied"),
        ("user", escaped),
        ("assistant", long_text),
    ]
    assert (chat["n_turns"], chat["text"]) == (5, render_turns(turns))
    trained_texts = [
        chat["text"][span["start"] : span["end"]] for span in chat["trained_spans"]
    ]
    assert trained_texts == ["<|im_end|>", f"{long_text}<|im_end|>"]


def test_formats_sample_chats_without_python_udfs(spark, sample_tables):
    chats_df = formatted_chats(spark, str(sample_tables / "sf0.001"))
    assert (
        "Python" not in get_executed_plan(chats_df)
        and "Arrow" not in get_executed_plan(chats_df)
        and "LeftAnti" in get_executed_plan(chats_df)
    )
    assert {
        chat["text"].count("<|im_start|>") == chat["n_turns"]
        for chat in collect_dicts(chats_df)
    } == {True}


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, TURNS_SCHEMA, [])).count() == 0
