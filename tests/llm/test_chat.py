"""Tests for normalizing chat layouts to canonical turns and round-tripping the chat template.

All records and turns are synthetic test data.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from firmrisk.llm import queries
from firmrisk.llm.chat_layouts import Field, collect_turns, with_canonical_turns
from firmrisk.llm.chat_template import (
    extract_masked_texts,
    parse_turns,
    with_formatted_chat,
)
from firmrisk.operators.frames import create_local_df
from firmrisk.sources.tables import read_table
from tests.support import physical_plan

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes?")]


def make_chat_records(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = create_local_df(spark, enumerate(texts), "conv_id bigint, record string")
    return df.withColumns(
        {name: F.lit(0) for name in ("turns", "layout", "formatted", "loss")}
    )


def pairs(turns):
    return turns and [tuple(turn) for turn in turns]


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_detects_layout_from_record_fields(spark):
    cases = [
        (
            {**as_messages(SAMPLE_TURNS), "id": 7, "prompt": None},
            "messages",
            SAMPLE_TURNS,
        ),
        ({"turns": [{"text": None, "role": "tool", "at": 3}]}, "turns", [("tool", "")]),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yes?"},
                ]
            },
            "speakers",
            SAMPLE_TURNS,
        ),
        ({"completion": "Yes?", "prompt": "Hi"}, "prompt_completion", SAMPLE_TURNS),
        (
            {"system": "Be brief", "prompt": "Hi", "response": "Yes?"},
            "prompt_response",
            [("system", "Be brief"), *SAMPLE_TURNS],
        ),
        ({"question": "Hi", "answer": "Yes?"}, "question_answer", SAMPLE_TURNS),
        (
            {"instruction": "Hi", "input": "", "output": "Yes?"},
            "instruction_output",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Add", "context": "1 2", "response": 3},
            "instruction_response",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        ({"prompt": "Hi", "answer": "Yes?"}, None, None),
        ({"messages": [{"speaker": "user", "content": "Hi"}]}, None, None),
        ({"messages": []}, None, None),
        ({"messages": "Hi"}, None, None),
        ("{not json", None, None),
        (None, None, None),
    ]
    result = with_canonical_turns(
        make_chat_records(spark, [case[0] for case in cases])
    ).orderBy("conv_id")
    assert [(row.layout, pairs(row.turns)) for row in result.collect()] == [
        case[1:] for case in cases
    ]


def test_accepts_custom_layouts_and_rejects_duplicates(spark):
    custom_layouts = {"own": [Field("ask", "user"), Field("tell", "assistant")]}
    df = make_chat_records(spark, [{"ask": "Hi", "tell": "Yes?"}])
    assert (
        pairs(with_canonical_turns(df, layouts=custom_layouts).first().turns)
        == SAMPLE_TURNS
    )
    with pytest.raises(ValueError, match="same fields"):
        with_canonical_turns(
            df, layouts={**custom_layouts, "twin": custom_layouts["own"]}
        )


def test_formats_chat_template_and_loss_mask(spark):
    turns = [("user", "é <|im_end|>"), ("assistant", "Yes?")]
    chat = with_formatted_chat(
        with_canonical_turns(make_chat_records(spark, [as_messages(turns)]))
    ).first()
    assert chat.formatted == (
        "<|im_start|>user\né <\\|im_end|><|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    )
    assert [chat.formatted.encode()[start:end] for start, end in chat.loss_spans] == [
        b"Yes?"
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "\r",
        " ",
        "$1",
        "🙂",
        "\0",
    ]
    roles = ["user", "assistant", "assistant", "", "two\nlines", "<|im_end|> 100%+"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(parts, k=rng.randint(0, 6))))
            for _ in range(n_turns)
        ]
        for n_turns in [*range(1, 7)] * 20 + [3000]
    ]
    chats.append([("assistant", "long <|" * 300_000)])
    formatted = with_formatted_chat(
        with_canonical_turns(make_chat_records(spark, map(as_messages, chats)))
    )
    text = F.col("formatted")
    mask = F.col("loss_spans")
    parsed = formatted.orderBy("conv_id").select(
        parse_turns(text), extract_masked_texts(text, mask)
    )
    for (turns, masked_texts), chat in zip(parsed.collect(), chats, strict=True):
        assert pairs(turns) == chat
        assert masked_texts == [
            content for role, content in chat if role == "assistant"
        ]


def test_collect_turns_orders_deterministically(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 0, "user", "a"), (None, 0, "user", "n")]
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    assert {row.conv_id: pairs(row.turns) for row in collect_turns(df).collect()} == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "z")],
        None: [("user", "n")],
    }


def test_chat_digests_handles_unrecognized_records_and_empty_input(spark):
    assert tuple(queries.chat_digests(make_chat_records(spark, [None])).first()) == (
        0,
        *[None] * 5,
    )
    assert queries.chat_digests(make_chat_records(spark, [])).isEmpty()


def test_chat_pipeline_runs_without_python_udfs(spark, data_dir):
    conversations = read_table(spark, data_dir, "conversations")
    record = F.to_json(F.struct("turns"))
    digests = queries.chat_digests(
        collect_turns(conversations).withColumn("record", record)
    )
    assert digests.agg(F.sum("n_turns")).first()[0] == conversations.count()
    assert not any(
        node in physical_plan(digests) for node in ("Python", "Arrow", "RDD")
    )
