"""Test conversation layout detection and lossless chat template round trips. All turns are synthetic."""

import json
import random

import pytest

from tests.builders import make_df, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, run_sql, with_conflicting_columns
from trackloom.llm import jobs
from trackloom.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    to_json_records,
    normalize_turns,
)
from trackloom.llm.chat_template import format_conversations, parse_turns, unescape

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    (
        {"prompt": "Q", "completion": "A", "meta": {"text": 1}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"response": "A", "prompt": "Q", "system": "S"},
        "prompt_response",
        [("system", "S"), *EXCHANGE],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", EXCHANGE),
    (
        {"question": "Q", "context": "C", "answer": 4},
        "question_answer",
        [("user", "Q\n\nC"), ("assistant", "4")],
    ),
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "Q"}, {"text": "?"}]}]},
        "message_parts",
        [("user", "Q?")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"prompt": "Q", "completion": "A", "instruction": None, "messages": None},
        "prompt_completion",
        EXCHANGE,
    ),
    ({"role": None, "text": "\ud800"}, "turn", [("", "?")]),
    ({"prompt": "Q"}, None, []),
    ([1, 2], None, []),
]


def parse_records(spark, records, layouts=LAYOUTS):
    df = with_conflicting_columns(
        make_df(spark, "record string", zip(records)), "layout", "turns"
    )
    return collect_rows(normalize_turns(df, layouts), "layout", "turns")


def collect_formatted(spark, rows, **options):
    records = to_json_records(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows), "record"),
        "role",
        "text",
    )
    parts = format_conversations(
        with_conflicting_columns(normalize_turns(records), "text", "section"), **options
    )
    return parts.orderBy("conv_id", parts.section.asc_nulls_last(), "part").collect()


def masked(part) -> list[str]:
    return [unescape(part.text[span.start : span.end]) for span in part.loss_spans]


def test_detects_layout_from_record_fields(spark):
    records = [*(json.dumps(record) for record, _, _ in RECORDS), None, "", "{broken"]
    assert parse_records(spark, records) == [
        *(expected[1:] for expected in RECORDS),
        *[(None, [])] * 3,
    ]


def test_supports_declarative_custom_layouts(spark):
    nested = Layout(
        "ticket", (TurnSpec(("body.plain",), role_from="by.kind", each="thread.posts"),)
    )
    record = {
        "thread": {
            "posts": [
                {"by": {"kind": role}, "body": {"plain": text}}
                for role, text in EXCHANGE
            ]
        }
    }
    assert parse_records(spark, [json.dumps(record)], [*LAYOUTS, nested]) == [
        ("ticket", EXCHANGE)
    ]
    with pytest.raises(ValueError, match="same fields"):
        parse_records(spark, [], [nested, nested._replace(name="twin")])


def test_escaping_prevents_turn_injection_and_splitting_is_lossless(spark):
    rng = random.Random(6)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\n\n🎵 "]
    roles = ["user", "assistant", "to\nol<|im_end|>\\n"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
        for _ in range(200)
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    (unsplit,), parts = collect_formatted(spark, rows), collect_formatted(
        spark, rows, section_turns=50, part_chars=500
    )
    assert (
        parse_turns(unsplit.text) == turns
        and unsplit.text.count("<|") == 2 * unsplit.n_turns == 400
    )
    assert masked(unsplit) == [text for role, text in turns if role == "assistant"]
    assert len(parts) > 10 and "".join(part.text for part in parts) == unsplit.text
    assert sum(map(masked, parts), []) == masked(unsplit)


def test_orders_and_formats_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    null_id_rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "b"),
        *[(None, 2, "user", "a")] * 2,
        (None, -1, None, "x"),
    ]
    *null_id_parts, edge_case_part = collect_formatted(
        spark,
        [*null_id_rows, *((7, i, "assistant", text) for i, text in enumerate(texts))],
    )
    assert parse_turns("".join(part.text for part in null_id_parts)) == [
        ("", "x"),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert masked(edge_case_part) == [text or "" for text in texts]
    assert collect_formatted(spark, []) == []


def test_sample_conversations_round_trip(spark, data_root):
    expected = run_sql(
        data_root / "sf0.001",
        "SELECT role, text FROM conversations ORDER BY conv_id, turn",
    )
    texts = collect_rows(
        jobs.formatted_conversations(spark, str(data_root / "sf0.001")).orderBy(
            "conv_id"
        ),
        "text",
    )
    assert parse_turns("".join(texts)) == [
        (row["role"], row["text"]) for row in expected.to_pylist()
    ]
