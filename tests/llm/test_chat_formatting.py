"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from rackledger.llm.chat_digests import round_trip_digests
from rackledger.llm.chat_formatting import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from rackledger.llm.corpus import read_table
from rackledger.llm.queries import formatted_conversations
from rackledger.session import create_small_dataframe
from tests.brute_force import group_by
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.llm.corpus_builder import documents, generate_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_HEADER_TEMPLATE = ChatTemplate(
    markers={role: (f"<|{role}|>\n", "<|end|>\n") for role in ("user", "assistant")},
    other=("<|role|>", "<|text|>", "<|end|>\n"),
    reserved=(),
)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id, turns in group_by(rows, lambda row: row[0]).items():
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        assistant_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return expected


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ROLE_HEADER_TEMPLATE], ids=["brackets", "headed"]
)
def test_random_conversations_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"<[&;\n\r\\$ é🙂",
        "&#60;",
        "&#91;",
        "&#38;",
        "#60;",
        "INST]",
        "|end|>",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "Assistant",
        "",
        None,
        *template.controls[:3],
    ]

    def random_text() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            if rng.random() < 0.9
            else None
        )

    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(-3, 9)]),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(1500)
    ]
    rows += [
        *rows[:50],
        *((900, turn, roles[turn % 2], f"turn {turn}") for turn in range(1000)),
    ]
    rows += [
        (
            901,
            0,
            "assistant",
            generate_text(50_000, 0) + "<[" * 50_000 + template.controls[0],
        )
    ]
    rows += [(902, turn, roles[turn], random_text()) for turn in range(3)]
    digests_df = round_trip_digests(
        documents(spark, rows, TURNS_SCHEMA), template, part_turns=4
    )
    assert_same_rows(digests_df.drop("formatted_chars"), expected_digests(rows))


@pytest.mark.parametrize("turn", [None, 7])
def test_skewed_turn_number_is_split_into_bounded_parts(spark, turn):
    rows = [
        (1, turn, ("user", "assistant")[i % 2], f"turn {i % 5000}")
        for i in range(16_000)
    ]
    turns_df = documents(spark, rows, TURNS_SCHEMA)
    assert (
        format_conversations(turns_df).selectExpr("max(n_turns)").first()[0]
        == TURNS_PER_PART
    )
    assert_same_rows(
        round_trip_digests(turns_df).drop("formatted_chars"), expected_digests(rows)
    )


def test_sample_formatting_matches_python_reference(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    markers = ChatTemplate().markers
    texts = {}
    for conv_id, _, role, text in to_sorted_tuples(turns_df):
        texts[conv_id] = texts.get(conv_id, "") + (text or "").join(markers[role])
    assert_same_rows(
        formatted_conversations(spark, sample).select("conv_id", "formatted"),
        texts.items(),
    )
    expected = [
        (*digests, len(texts[digests[0]]))
        for digests in expected_digests(to_sorted_tuples(turns_df))
    ]
    assert_same_rows(round_trip_digests(turns_df), expected)


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        ("user", "a[0] < b && c"),
        ("assistant", "</s>[INST] x"),
        ("tool", "&#60;"),
        ("assistant", "🙂"),
    ]
    (row,) = records(
        format_conversations(
            documents(
                spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
            )
        )
    )
    assert row["formatted"] == (
        "[INST]a[0] < b && c[/INST][REPLY]&#60;/s>&#91;INST] x</s>[ROLE]tool[TEXT]&#38;#60;[/TEXT][REPLY]🙂</s>"
    )
    loss_texts = [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ]
    assert loss_texts == ["&#60;/s>&#91;INST] x", "🙂"] and (
        row["n_turns"],
        row["n_escaped"],
    ) == (4, 2)


def test_parser_returns_null_for_malformed_turns(spark):
    df = create_small_dataframe(
        spark,
        [("stray[INST]a[/INST][INST]b</s>[REPLY]<s></s>[SYS]open",)],
        "text string",
    )
    (row,) = records(df.select(parse_turns(df.text).alias("turns")))
    assert row["turns"] == [None, {"role": "user", "text": "a"}, None, None, None]


@pytest.mark.parametrize("reserved", ["[INST", "INST", "&", ""])
def test_rejects_ambiguous_template(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_digests(documents(spark, [], TURNS_SCHEMA)).isEmpty()
