"""Tests for chat formatting round trips and loss masks."""

import random
from dataclasses import astuple

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    physical_plan,
    random_texts,
    with_conflicting_columns,
)
from tillstar.llm.chat import ChatFormatter, ChatTemplate
from tillstar.llm.tasks import read_tokenizer

pytestmark = pytest.mark.usefixtures("side_by_side")

TOKENIZER = "byte_bpe_50k.json"
# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("aa", "aab", "ba")])
def test_escaping_removes_control_strings_and_round_trips(template):
    rng = random.Random(1)
    fragments = [*astuple(template), *"".join(astuple(template)), "\\", "\\\\", "\n"]
    for _ in range(2000):
        content = "".join(rng.choices(fragments, k=rng.randrange(8)))
        escaped = template.escape(content)
        assert template.unescape(escaped) == content
        assert not any(marker in escaped for marker in astuple(template))


@pytest.mark.parametrize("train_on_turn_end", [False, True])
def test_segments_are_encoded_separately_between_special_tokens(
    spark, train_on_turn_end
):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(TOKENIZER))
    turns = [(1, 1, "assistant", " Fine </s>"), (1, 0, "user", "How are you?")]
    formatter = ChatFormatter(spark, TOKENIZER, train_on_turn_end=train_on_turn_end)
    formatted = formatter.format(spark.createDataFrame(turns, TURNS_SCHEMA))
    user, question, assistant, answer = (
        tokenizer.encode(text).ids
        for text in ("user", "How are you?", "assistant", r" Fine <\/s>")
    )
    prompt = [50257, *user, 50258, *question, 50259, 50257, *assistant, 50258]
    assert physical_plan(formatted).count("Exchange hashpartitioning") == 1
    row = formatted.first()
    assert row.input_ids == [*prompt, *answer, 50259]
    assert row.loss_mask == [False] * len(prompt) + [True] * len(answer) + [
        train_on_turn_end
    ]
    assert formatter.read_back(formatted).first().formatted_text == (
        r"[INST]user[/INST]How are you?</s>[INST]assistant[/INST] Fine <\/s></s>"
    )


def test_edge_case_turns_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(300),
        "\\",
        "\\[INST]",
        "long text " * 100_000,
    ]
    turns = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    turns += [
        (None, None, "user", "last"),
        (None, 5, "[/INST]", "b"),
        (None, 5, None, None),
    ] * 2
    formatter = ChatFormatter(spark, TOKENIZER)
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA), "part", "turns", "whole"
    )
    decoded = by_id(formatter.read_back(formatter.format(turns_df)), "conv_id")
    assert [turn["text"] for turn in decoded[1]["turns"]] == [
        text or "" for text in texts
    ]
    assert decoded[1]["loss_text"] == "".join(filter(None, texts))
    expected = [("", "")] * 2 + [("[/INST]", "b")] * 2 + [("user", "last")] * 2
    assert [tuple(turn.values()) for turn in decoded[None]["turns"]] == expected
    assert decoded[None]["loss_text"] == ""


def test_turns_and_masks_do_not_leak_across_conversations(spark):
    rng = random.Random(1)
    texts = ["", "\\", "</s>", *random_texts(20)]
    turns = [
        (rng.randrange(150), i, rng.choice(["user", "assistant"]), rng.choice(texts))
        for i in range(400)
    ]
    formatter = ChatFormatter(spark, TOKENIZER, train_on_turn_end=True)
    formatted = formatter.format(spark.createDataFrame(turns, TURNS_SCHEMA))
    encoded = by_id(formatted, "conv_id")
    decoded = by_id(formatter.read_back(formatted), "conv_id")
    assert decoded.keys() == {conv_id for conv_id, *_ in turns}
    for conv_id, row in decoded.items():
        expected = [
            (role, text)
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert [tuple(turn.values()) for turn in row["turns"]] == expected
        assert row["loss_text"] == "".join(
            text for role, text in expected if role == "assistant"
        )
        first, *_, last = encoded[conv_id]["loss_mask"]
        assert (first, last) == (False, expected[-1][0] == "assistant")


@pytest.mark.parametrize("turn", ["id", "id * id * id - 500", "if(id < 90, 7, NULL)"])
def test_long_conversation_is_split_by_max_turns(spark, turn):
    turns = spark.range(200).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'user' AS role", "lpad(id, 3, '0') AS text"
    )
    formatter = ChatFormatter(spark, TOKENIZER)
    parts = sorted(formatter.read_back(formatter.format(turns, max_turns=16)).collect())
    assert all(len(part.turns) <= 16 and not part.whole for part in parts)
    assert [int(turn.text) for part in parts for turn in part.turns] == list(range(200))


def test_empty_input_returns_no_rows(spark):
    assert (
        ChatFormatter(spark, TOKENIZER)
        .format(spark.createDataFrame([], TURNS_SCHEMA))
        .isEmpty()
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError):
        ChatFormatter(spark, "word_bpe_49k.json")
