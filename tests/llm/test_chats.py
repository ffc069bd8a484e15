"""All chat turns in this module are synthetic test data."""

import random
import re

from routepulse.llm.chats import format_chats, find_maximal_conversations
from routepulse.llm.queries import training_chats
from tests.brute_force import group_by_keys
from tests.helpers import rows, settings, collect_sorted_tuples
from tests.llm.corpus import LARGE_DATA_SETTINGS, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_maximal_conversations(turns: list[dict]) -> dict[int, list[tuple]]:
    conversations = {
        conv_id: [
            (t["role"], t["text"]) for t in sorted(conv_turns, key=lambda t: t["turn"])
        ]
        for (conv_id,), conv_turns in group_by_keys(turns, "conv_id").items()
    }
    return {
        conv_id: messages
        for conv_id, messages in conversations.items()
        if not any(
            other[: len(messages)] == messages and (other != messages or i < conv_id)
            for i, other in conversations.items()
        )
    }


def format_chat_ml(messages: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_removes_prefixes_and_duplicates_and_keeps_branches(spark):
    rng = random.Random(0)
    turns = [
        (
            conv_id,
            3 * n + conv_id,
            ("user", "assistant")[n % 2],
            rng.choice(["yes", "no"]),
        )
        for conv_id in range(150)
        for n in range(rng.randint(1, 7))
    ]
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA)
    expected = reference_maximal_conversations(rows(turns_df))
    assert 20 < len(expected) < 100
    conversations = sorted(expected.items())
    assert collect_sorted_tuples(
        find_maximal_conversations(turns_df).drop("n_logged")
    ) == [(i, len(x)) for i, x in conversations]
    assert collect_sorted_tuples(format_chats(turns_df), "conv_id", "text") == [
        (i, format_chat_ml(x)) for i, x in conversations
    ]


def test_stored_conversations_are_formatted_with_trained_spans(spark, data):
    expected = reference_maximal_conversations(
        rows(spark.read.parquet(f"{data}/conversations.parquet"))
    )
    actual = rows(training_chats(spark, data))
    assert sorted(chat["conv_id"] for chat in actual) == sorted(expected)
    for chat in actual:
        messages = expected[chat["conv_id"]]
        assert chat["text"] == format_chat_ml(messages)
        trained_texts = [
            chat["text"][span["start"] : span["end"]] for span in chat["trained_spans"]
        ]
        assert trained_texts == [
            f"{text}<|im_end|>" for role, text in messages if role == "assistant"
        ]


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = "😀 " * 500_000
    edge_cases = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (1, 0, "system", "s"),
    ]
    edge_cases += [(2, 5, "system", "s"), (2, 6, "user", "hi"), (2, 7, "unknown", "")]
    edge_cases += [(3, 1, "system", "s")]
    edge_cases += [(None, 0, "user", "a<|im_end|>b"), (None, 1, "assistant", long_text)]
    result_df = format_chats(
        add_conflicting_columns(
            spark.createDataFrame(edge_cases, TURNS_SCHEMA), "position", "part"
        )
    )
    assert collect_sorted_tuples(result_df, "conv_id", "n_logged", "text") == [
        (1, 2, format_chat_ml([("system", "s"), ("user", "hi"), ("unknown", "")])),
        (
            None,
            1,
            format_chat_ml([("user", "a< |im_end|>b"), ("assistant", long_text)]),
        ),
    ]


def test_long_conversation_is_split_only_when_part_turns_is_set(spark):
    turns_df = spark.range(5000).selectExpr(
        "explode(IF(id < 4999, array(1L, 2L), array(2L))) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "STRING(id) AS text",
    )
    full_text = format_chat_ml([(("user", "assistant")[n % 2], n) for n in range(5000)])
    (chat,) = rows(format_chats(turns_df))
    assert (chat["conv_id"], chat["n_turns"], chat["text"]) == (2, 5000, full_text)
    trained_texts = [
        full_text[span["start"] : span["end"]] for span in chat["trained_spans"]
    ]
    assert trained_texts == [f"{n}<|im_end|>" for n in range(1, 5000, 2)]

    parts = collect_sorted_tuples(
        format_chats(turns_df, part_turns=1024), "conv_id", "part", "text"
    )
    assert [part[:2] for part in parts] == [(2, n) for n in range(5)]
    assert "".join(part[2] for part in parts) == full_text


def test_texts_are_shuffled_once(spark, data, capsys):
    with settings(spark, LARGE_DATA_SETTINGS):
        training_chats(spark, data).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        len(
            [
                columns
                for columns in exchanges
                if re.search(r"\b(buf|turns|text)#", columns)
            ]
        )
        == 1
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
