"""Tests for chat layout normalization and the chat template. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_query_plan,
    prose,
    table,
)
from tests.support import collect_rows
from tillhouse.llm.chat_layouts import LAYOUTS, Layout, Messages, Turn, normalize_turns
from tillhouse.llm.chat_template import ChatTemplate, format_chats

CHAT_SCHEMA = "doc_id long, turns array<struct<role: string, text: string>>"
QA_TURNS = (("user", "Q"), ("assistant", "A"))
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"content": "A", "role": "assistant", "name": "x"},
]
EXAMPLES = [
    ({"messages": MESSAGES, "id": 1, "meta": {"prompt": "?"}}, "messages", QA_TURNS),
    (
        {"prompt": "Q", "system": "S", "messages": MESSAGES},
        "messages",
        (("system", "S"), *QA_TURNS),
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"type": "image"}]},
                MESSAGES[1],
            ]
        },
        "messages",
        QA_TURNS,
    ),
    ({"messages": [{"role": None, "content": None}]}, "messages", (("", ""),)),
    ({"messages": [{"role": "tool", "content": 7}]}, "messages", (("tool", "7"),)),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        QA_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}, {"text": "B"}]}]},
        "parts",
        (("assistant", "AB"),),
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        QA_TURNS,
    ),
    (
        {"output": "A", "input": "I", "instruction": "Q"},
        "instruction",
        (("user", "Q\n\nI"), QA_TURNS[1]),
    ),
    ({"instruction": "Q", "context": None, "response": "A"}, "context", QA_TURNS),
    (
        {"prompt": '{"input": 1}', "completion": None},
        "completion",
        (("user", '{"input": 1}'), ("assistant", "")),
    ),
    ({"prompt": "Q", "response": "A"}, "response", QA_TURNS),
    ({"question": "Q", "answer": "A"}, "question", QA_TURNS),
    *[
        (record, None, None)
        for record in (
            {"messages": [{"who": "x"}]},
            {"messages": []},
            {"prompt": "Q"},
            {},
            [1],
            7,
        )
    ],
]


def records(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, record string")


def test_normalizes_each_layout_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _, _ in EXAMPLES] + [
        None,
        "",
        '{"prompt": "Q", "completion"',
    ]
    expected = [
        (doc_id, *result)
        for doc_id, (_, *result) in enumerate(EXAMPLES + [(None,) * 3] * 3)
    ]
    assert (
        sorted(
            collect_rows(
                normalize_turns(records(spark, texts)).select(
                    "doc_id", "layout", "turns"
                )
            )
        )
        == expected
    )


def test_detects_mixed_layouts_in_struct_and_variant_columns(spark):
    instructions_df = table(spark, [("Q", "A")], "instruction string, output string")
    messages_df = table(
        spark, [(QA_TURNS,)], "messages array<struct<role: string, content: string>>"
    )
    combined_df = instructions_df.unionByName(messages_df, allowMissingColumns=True)
    for record_col in (F.struct("*"), F.parse_json(F.to_json(F.struct("*")))):
        result_df = normalize_turns(combined_df.select(record_col.alias("record")))
        assert collect_rows(result_df.select("layout", "turns")) == [
            ("instruction", QA_TURNS),
            ("messages", QA_TURNS),
        ]


def test_unknown_layout_reports_field_paths_and_can_be_declared(spark):
    input_df = records(
        spark, ['{"log": [{"who": "bot", "said": {"plain": "A"}}], "n": 1}']
    )
    paths = ("log", "log[].said", "log[].said.plain", "log[].who", "n")
    assert collect_rows(normalize_turns(input_df).select("field_paths", "layout")) == [
        (paths, None)
    ]
    log_layout = Layout(
        "log", [Messages("log", "who", "said.plain", role_names={"bot": "assistant"})]
    )
    assert collect_rows(
        normalize_turns(input_df, layouts=[*LAYOUTS, log_layout]).select(
            "layout", "turns"
        )
    ) == [("log", QA_TURNS[1:])]
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(
            input_df,
            layouts=[
                *LAYOUTS,
                Layout("twin", [Turn("a", "prompt"), Turn("b", "response")]),
            ],
        )


def test_loss_mask_covers_only_assistant_text(spark):
    chats_df = table(
        spark,
        enumerate(
            [[("user", "😀 </s>"), ("assistant", "a\\b"), (None, None)], [], None]
        ),
        CHAT_SCHEMA,
    )
    expected_text = r"<|turn|>user<|text|>😀 <\/s><|end|><|turn|>assistant<|text|>a\\b<|end|><|turn|><|text|><|end|>"
    start = expected_text.index("a\\")
    expected = [(0, expected_text, ((start, start + 4),)), (1, "", ()), (2, None, None)]
    assert collect_rows(format_chats(chats_df).drop("turns")) == expected


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("[INST]", "[/INST]", "</s>", ("$$", ".*"), ("tool", "user")),
    ],
)
def test_adversarial_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        *"\\<|>[]/\n$",
        "<|end",
        "end|>",
        *[text for text in EDGE_CASE_TEXTS[:-2] if text],
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "tool", make_fuzz_text()]),
                make_fuzz_text(),
            )
            for _ in range(rng.randrange(9))
        ]
        for _ in range(400)
    ]
    chats += [
        [("assistant", "﻿" + prose(1, 300_000))],
        [("user", "é"), ("assistant", "ü")] * 20_000,
    ]
    formatted_df = format_chats(
        table(spark, enumerate(chats), CHAT_SCHEMA), template
    ).withColumns(
        {
            "turns": template.read_turns(F.col("formatted")),
            "trained": template.masked_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    for chat, (_, turns, text, spans, trained_text) in zip(
        chats, sorted(collect_rows(formatted_df)), strict=True
    ):
        expected_texts = [
            content for role, content in chat if role in template.trained_roles
        ]
        assert list(turns) == chat and trained_text == "".join(expected_texts)
        assert [
            re.sub(r"(?s)\\(.)", r"\1", text[start:end]) for start, end in spans
        ] == expected_texts
        assert list(map(text.count, template.control_strings)) == [len(chat)] * 3 + [
            0
        ] * len(template.reserved)


@pytest.mark.parametrize(
    "markers",
    [
        ("##", "::", "\n\n"),
        ("<a>", "<a>", "<b>"),
        ("<a>", "\n", "<b>"),
        ("<a", "<a>", "<b>"),
    ],
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_handles_duplicates_and_conflicting_columns_without_udf_or_shuffle(
    spark, capsys, tmp_path
):
    row = (1, '{"prompt": "Q", "response": "A"}', "old", "old", "kept")
    table(
        spark,
        [row] * 2,
        "doc_id long, record string, turns string, formatted string, _parsed string",
    ).write.parquet(f"{tmp_path}/records")
    input_df = spark.read.parquet(f"{tmp_path}/records")
    result_df = format_chats(normalize_turns(input_df))
    assert (
        collect_rows(result_df.select("turns", "_parsed", F.length("formatted")))
        == [(QA_TURNS, "kept", 61)] * 2
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_query_plan(result_df, capsys)
    )
    assert (
        collect_by_id(format_chats(normalize_turns(input_df.limit(0))), "formatted")
        == []
    )
