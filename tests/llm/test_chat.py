"""Tests for chat layout detection, formatting and digests. All conversations are synthetic."""

import hashlib
import json
import random

from clicktrail.llm.chat_digests import digest_conversations
from clicktrail.llm.chat_format import (
    format_conversations,
    parse_turns,
    detect_layouts,
    unescape,
)
from clicktrail.llm.chat_layouts import (
    LAYOUTS,
    LayoutSelector,
    MessageListSpec,
    TurnSpec,
)
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
    },
    "conversations": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    "instruction_context": {"instruction": "Hi", "context": None, "response": "Hello"},
    "prompt_completion": {"prompt": "Hi", "completion": "Hello", "meta": {"tags": [1]}},
    "prompt_response": {"prompt": "Hi", "completion": None, "response": "Hello"},
    "question_answer": {"question": "Hi", "answer": "Hello"},
}


def extract_loss_span_texts(row) -> list[str]:
    return [unescape(row.formatted[start:end]) for start, end in row.loss_spans]


def test_all_layouts_produce_the_same_conversation(spark):
    lines = [
        *map(json.dumps, RECORDS.values()),
        '{"title": "x"}',
        "{broken",
        "[]",
        None,
    ]
    records = spark.createDataFrame(list(enumerate(lines)), "conv_id long, line string")
    detected = detect_layouts(records, "line").collect()
    assert [row.layout for row in detected] == [*RECORDS, None, None, None, None]

    rows = format_conversations(records, "line").collect()
    assert sorted(row.conv_id for row in rows) == list(range(len(RECORDS)))
    expected = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert all(
        (row.formatted, extract_loss_span_texts(row)) == (expected, ["Hello"])
        for row in rows
    )


def test_detects_layout_of_typed_rows_from_non_null_fields(spark):
    schema = "prompt string, completion string, messages array<struct<role string, content string>>"
    records = spark.createDataFrame(
        [("Hi", "Hello", None), (None, None, EXCHANGE)], schema
    )
    detected = detect_layouts(records).select("layout", "turns").collect()
    assert detected == [("prompt_completion", EXCHANGE), ("messages", EXCHANGE)]


def test_fingerprint_depends_only_on_nested_field_paths():
    def fingerprint(record):
        return LayoutSelector(LAYOUTS).convert(json.dumps(record))[0]

    baseline = fingerprint({"a": [{"b": 1}, {"c": 2}], "d": "x"})
    assert baseline == fingerprint({"d": "y", "a": [{"c": "other", "b": 0}]})
    assert baseline != fingerprint({"a": {"b": 1, "c": 2}, "d": "x"})
    assert fingerprint({"a": {"b": 1}}) != fingerprint({"a": 1, "a.b": 1})


def test_custom_layout_can_be_defined_declaratively():
    specs = (
        TurnSpec("system", "meta.rules", optional=True),
        TurnSpec("user", "ask", "detail"),
        MessageListSpec("log.lines", "who", "said.body", {"agent": "assistant"}),
    )
    record = {
        "meta": {"rules": "Be brief"},
        "ask": "Sum",
        "detail": "1 2",
        "log": {"lines": [None, {"who": "agent", "said": {"body": 3}}]},
    }
    _, layout, turns = LayoutSelector({"ticket": specs}).convert(json.dumps(record))
    assert layout == "ticket"
    assert turns == [("system", "Be brief"), ("user", "Sum\n\n1 2"), ("assistant", "3")]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(3)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<",
        "|",
        "\\",
        "\\n",
        "\n",
        "<\\|",
        "assistant",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (rng.choice(["user", "assistant", generate_text()]), generate_text())
        for _ in range(200)
    ]
    turns.append(("assistant", "long <|\\" * 200_000))
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert parse_turns(row.formatted) == turns
    assert row.formatted.count("<|") == 2 * len(turns)
    assert extract_loss_span_texts(row) == [
        text for role, text in turns if role == "assistant"
    ]


def test_handles_nulls_ties_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA),
        "turns layout part record formatted content",
    )
    (row,) = format_conversations(turns_df).collect()
    assert parse_turns(row.formatted) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
    ]
    assert (row.conv_id, row.loss_spans) == (None, [])
    assert digest_conversations(format_conversations(turns_df.limit(0))).collect() == []


def test_long_conversation_is_split_and_digest_covers_all_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"é {n}") for n in range(25)]
    rows = [
        (conv_id, 10 * n, *turn) for conv_id in (1, 2) for n, turn in enumerate(turns)
    ]
    records = spark.createDataFrame([*reversed(rows), (3, 0, "user", "")], TURN_SCHEMA)
    parts = format_conversations(records, records_per_part=10)
    first_conv_parts = parts.filter("conv_id = 1").collect()
    assert {row.part: len(parse_turns(row.formatted)) for row in first_conv_parts} == {
        0: 10,
        1: 10,
        2: 5,
    }

    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    turns_sha, loss_sha = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    digest_1, digest_2, digest_3 = sorted(digest_conversations(parts).collect())
    assert digest_1[1:5] == digest_2[1:5] == (25, turns_sha, len(loss_text), loss_sha)
    assert (digest_3.n_turns, digest_3.loss_chars) == (1, 0)
