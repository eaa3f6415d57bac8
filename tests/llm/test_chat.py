"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.llm.chat import format_messages, build_transcripts
from meterline.llm.json_schema import schema_errors
from tests.llm.support import generate_text, uses_python_udf, with_conflicting_columns

MESSAGE_SCHEMA = """conv_id long, turn long, role string, text string, tool_call_id string,
    tool_calls array<struct<id:string, name:string, arguments:string, depends_on:array<string>>>"""
TOOLS = {
    "any": {},
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    },
}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None


def format_rows(spark, rows):
    df = with_conflicting_columns(
        create_local_df(spark, rows, MESSAGE_SCHEMA), "step", "json", "order"
    )
    return format_messages(df.repartition(3), TOOLS)


def test_builds_canonical_json_with_hash_join_and_no_python_udf(spark):
    text = 'say "é😀"\n\\'
    rows = [
        make_tool_response(1, 2, "late"),
        make_tool_call_message(
            1,
            1,
            ("late", "any", "[ 1.50 ]", ["early"]),
            ("early", "add", '{"b": {"z":null, "y":"\\u0041"}, "a":1}', None),
        ),
        make_tool_response(1, 9, "early", "2"),
        (1, 0, "user", text, None, None),
        (1, 3, "assistant", "done", None, []),
    ]
    result = build_transcripts(format_rows(spark, rows))
    early_call = {
        "id": "early",
        "name": "add",
        "arguments": {"a": 1, "b": {"y": "A", "z": None}},
    }
    late_call = {
        "id": "late",
        "name": "any",
        "arguments": [1.5],
        "depends_on": ["early"],
    }
    messages = [
        {"role": "user", "content": text},
        {"role": "assistant"},
        {"role": "assistant", "tool_call": early_call},
        {"role": "tool", "tool_call_id": "early", "content": "2"},
        {"role": "assistant", "tool_call": late_call},
        {"role": "tool", "tool_call_id": "late", "content": "ok"},
        {"role": "assistant", "content": "done"},
    ]
    expected = json.dumps(
        {"messages": messages}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    assert result.collect() == [(1, 0, 7, [], expected)]
    assert not uses_python_udf(result)
    assert "HashJoin" in result._jdf.queryExecution().executedPlan().toString()


def test_orders_tool_calls_by_topological_level(spark):
    rng, rows, expected = random.Random(7), [], {}
    for conv_id in range(40):
        graph = {
            str(n): [str(m) for m in range(n) if rng.random() < 0.3] for n in range(9)
        }
        call_ids = rng.sample(list(graph), len(graph))
        rows.append(
            make_tool_call_message(
                conv_id,
                0,
                *((call_id, "any", "{}", graph[call_id]) for call_id in call_ids),
            )
        )
        sorter, expected[conv_id] = TopologicalSorter(graph), []
        sorter.prepare()
        while ready_ids := sorter.get_ready():
            expected[conv_id] += sorted(ready_ids, key=call_ids.index)
            sorter.done(*ready_ids)
    for chat in build_transcripts(format_rows(spark, rows)).collect():
        calls = json.loads(chat.json)["messages"][1:]
        assert [call["tool_call"]["id"] for call in calls] == expected.pop(chat.conv_id)
    assert not expected


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_call(call_id, *depends_on):
        return call_id, "any", "{}", list(depends_on)

    cases = {
        "unknown_tool": [
            make_tool_call_message(0, 0, ("a", None, "{}", None)),
            make_tool_response(0, 1, "a"),
        ],
        "malformed_arguments": [
            make_tool_call_message(1, 0, ("a", "add", "{a:", None)),
            make_tool_response(1, 1, "a"),
        ],
        "$.a: type": [
            make_tool_call_message(2, 0, ("a", "add", '{"a":"1"}', None)),
            make_tool_response(2, 1, "a"),
        ],
        "unanswered_call": [
            make_tool_call_message(3, 0, make_call("a"), make_call(None, None))
        ],
        "orphan_result": [make_tool_response(4, 0, "a")],
        "repeated_call_id": [
            make_tool_call_message(5, 0, make_call("a")),
            make_tool_call_message(5, 1, make_call("a")),
            make_tool_response(5, 2, "a"),
        ],
        "repeated_result": [
            make_tool_call_message(6, 0, make_call("a")),
            make_tool_response(6, 1, "a"),
            make_tool_response(6, 2, "a", "again"),
        ],
        "cyclic_dependency": [
            make_tool_call_message(7, 0, make_call("a", "b"), make_call("b", "a")),
            make_tool_response(7, 1, "a"),
            make_tool_response(7, 1, "b"),
        ],
        "unmet_dependency": [
            make_tool_call_message(8, 0, make_call("a", "b", "c")),
            make_tool_call_message(8, 1, make_call("b", "a")),
            make_tool_response(8, 2, "a"),
            make_tool_response(8, 2, "b"),
        ],
    }
    result = format_rows(spark, [row for rows in cases.values() for row in rows])
    chats = build_transcripts(result).orderBy("conv_id").collect()
    for chat, (expected_error, rows) in zip(chats, cases.items(), strict=True):
        assert set(chat.problems) == {expected_error}
        assert len(json.loads(chat.json)["messages"]) == sum(
            1 + len(row[5] or ()) for row in rows
        )
    assert chats[8].problems == ["unmet_dependency"]


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^a"},
            },
            "mode": {"enum": ["on", 1.0, None], "minLength": 2},
        },
    }
    cases = {
        '{"n": 2.0, "tags": ["ab"], "mode": 1}': [],
        '{"n": null, "mode": null}': [],
        '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"n": "9", "x": 1}': ["$: additionalProperties", "$.n: type"],
        '{"mode": "x"}': ["$.n: required", "$.mode: enum", "$.mode: minLength"],
        '{"n": 1, "tags": ["b", 1, null]}': [
            "$.tags: maxItems",
            "$.tags[]: pattern",
            "$.tags[]: type",
        ],
        "[]": ["$: type"],
        None: [],
    }
    df = create_local_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", schema_errors(F.parse_json("text"), schema)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_errors(F.parse_json("text"), {"oneOf": []})


def test_handles_edge_case_rows_long_chats_and_empty_input(spark):
    long_text = generate_text(1, 30_000)
    rows = [(1, turn, "user", "hi") for turn in (0, 0, 1, 2, 3, 4)]
    rows += [
        (2, 0, None, None),
        (2, 0, "user", ""),
        (3, None, "user", long_text),
        (None, 0, "a", "x"),
        (None, 1, "b", "y"),
    ]
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    chats = build_transcripts(format_messages(df, {}), turns_per_part=2).collect()
    expected_sizes = [
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 1),
        (2, 0, 2),
        (3, None, 1),
        (None, 0, 1),
        (None, 0, 1),
    ]
    assert sorted((chat[:3] for chat in chats), key=repr) == expected_sizes
    messages = {chat.conv_id: json.loads(chat.json)["messages"] for chat in chats}
    assert (
        messages[2] == [{"content": "", "role": "user"}, {}]
        and messages[3][0]["content"] == long_text
    )
    assert build_transcripts(format_rows(spark, [])).collect() == []
