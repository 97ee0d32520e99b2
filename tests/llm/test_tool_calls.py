"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, parse_json

from chalklake.llm.json_schema import violations
from chalklake.llm.tool_calls import format_conversations

WEATHER_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["c", "f", None]},
        "near": {
            "type": "array",
            "items": {
                "required": ["x"],
                "properties": {"x": {"type": ["number", "null"]}},
            },
        },
    },
}
ARGUMENT_CASES = {
    '{"city": "Oslo", "days": 2.0, "unit": null, "near": [{"x": 1}, {"x": 0.5, "y": []}, {"x": null}]}': [],
    '{"days": 1.5, "a.b": 1}': [
        "$.a.b: not allowed",
        "$.city: required",
        "$.days: type",
    ],
    '{"city": 123, "days": "3"}': ["$.city: type", "$.days: type"],
    '{"city": "é", "days": 8, "unit": "k"}': [
        "$.city: minLength",
        "$.days: maximum",
        "$.unit: enum",
    ],
    '{"city": "Kuala Lumpur", "days": 0}': ["$.city: maxLength", "$.days: minimum"],
    '{"city": null, "near": [{"x": true}, {}]}': [
        "$.city: type",
        "$.near[0].x: type",
        "$.near[1].x: required",
    ],
    "[]": ["$: type"],
}


def make_tool_call(call_id, *depends_on, name="weather", arguments=None):
    fields = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {"city": "Oslo"},
    }
    return f"<tool_call>{json.dumps(fields, indent=1)}</tool_call>"


def make_assistant_message(*calls):
    return "assistant", "".join(calls)


def answer(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


CONVERSATIONS = {
    "ordered": [
        ("user", 'Say "é"\n<tool_call>'),
        make_assistant_message(
            "Let me see. ",
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a", arguments='{"days": 2, "city": "Rome"}'),
        ),
        answer("c"),
        answer("a", {"z": [1, {"b": None, "a": 2.5}], "y": True}),
        ("user", "Well?"),
        answer("b"),
        make_assistant_message(make_tool_call("d", "c")),
        answer("d"),
    ],
    "cycle": [
        make_assistant_message(
            make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
        *map(answer, "abc"),
    ],
    "later": [
        make_assistant_message(make_tool_call("a", "b", "nowhere")),
        answer("a"),
        make_assistant_message(make_tool_call("b")),
        answer("b"),
    ],
    "unlinked": [
        make_assistant_message(make_tool_call("a")),
        answer("z"),
        ("tool", "not json"),
    ],
    "twice": [
        make_assistant_message(make_tool_call("a")),
        answer("a"),
        make_assistant_message(make_tool_call("a")),
        answer("a", "again"),
    ],
    "invalid": [
        make_assistant_message(
            make_tool_call("a", name="other"),
            make_tool_call("b", arguments={"days": 1}),
            "<tool_call>{cut",
        ),
        *map(answer, "ab"),
    ],
    "nulls": [(None, "who?"), ("assistant", None), ("user", "x" * 300_000)],
}
EXPECTED_ISSUES = {
    "ordered": [],
    "cycle": ["unmet_dependency b"],
    "later": ["unknown_dependency nowhere", "unmet_dependency b"],
    "unlinked": ["missing_result a", "orphan_result", "orphan_result z"],
    "twice": ["duplicate_id a", "repeated_result a"],
    "invalid": ["bad_arguments b $.city: required", "malformed_call", "unknown_tool a"],
    "nulls": ["incomplete_message"],
}


def collect_formatted_conversations(spark, rows, **options):
    messages_df = spark.createDataFrame(
        rows, "conv_id string, turn long, role string, text string"
    )
    tools_df = spark.createDataFrame(
        [("weather", json.dumps(WEATHER_SCHEMA))] * 2 + [(None, None)],
        ["name", "parameters"],
    )
    conflicting_columns_df = messages_df.withColumns(
        dict.fromkeys(["calls", "json", "place", "variant"], lit("mine"))
    )
    return format_conversations(conflicting_columns_df, tools_df, **options).collect()


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (name, turn, *message)
        for name, turns in CONVERSATIONS.items()
        for turn, message in enumerate(turns)
    ]
    return {
        record.conv_id: record
        for record in collect_formatted_conversations(spark, rows[::-1] * 2)
    }


def test_calls_and_results_are_in_dependency_order(records):
    user, assistant, *rest = json.loads(records["ordered"].json)["messages"]
    assert user == {"role": "user", "content": 'Say "é"\n<tool_call>'}
    assert assistant["content"] == "Let me see."
    assert assistant["tool_calls"] == [
        {"id": "a", "name": "weather", "arguments": {"city": "Rome", "days": 2}},
        {
            "id": "b",
            "name": "weather",
            "arguments": {"city": "Oslo"},
            "depends_on": ["a"],
        },
        {
            "id": "c",
            "name": "weather",
            "arguments": {"city": "Oslo"},
            "depends_on": ["a", "b"],
        },
    ]
    assert [message.get("tool_call_id", message["role"]) for message in rest] == [
        *"abc",
        "user",
        "assistant",
        "d",
    ]
    assert rest[0]["content"] == {"z": [1, {"b": None, "a": 2.5}], "y": True}
    assert records["ordered"].n_calls == 4


@pytest.mark.parametrize("name", CONVERSATIONS)
def test_reports_issues_and_emits_complete_canonical_json(records, name):
    record = records[name]
    assert (record.issues, record.valid) == (
        EXPECTED_ISSUES[name],
        not EXPECTED_ISSUES[name],
    )
    assert (
        record.n_messages
        == len(json.loads(record.json)["messages"])
        == len(CONVERSATIONS[name])
    )
    assert record.json == json.dumps(
        json.loads(record.json), sort_keys=True, separators=",:", ensure_ascii=False
    )


def test_validates_arguments_at_every_nesting_level(spark):
    arguments_df = spark.createDataFrame([(text,) for text in ARGUMENT_CASES], ["text"])
    violations_df = arguments_df.select(
        "text",
        violations(parse_json("text"), parse_json(lit(json.dumps(WEATHER_SCHEMA)))),
    )
    assert {
        text: sorted(errors) for text, errors in violations_df.collect()
    } == ARGUMENT_CASES


def test_validates_schema_composition_const_and_bounds(spark):
    nullable_schema = {
        "anyOf": [
            {"type": "array", "items": {"type": "number", "exclusiveMinimum": 0}},
            {"type": "null"},
        ]
    }
    cases = [
        (nullable_schema, None, []),
        (nullable_schema, [1, 0.5], []),
        (nullable_schema, [1, 0], ["$[1]: exclusiveMinimum"]),
        (nullable_schema, "1", ["$: not allowed"]),
        ({"anyOf": [{"const": "a"}, {"const": "b"}]}, "b", []),
        (
            {"allOf": [{"required": ["a"]}, {"required": ["b"]}]},
            {"a": 1},
            ["$.b: required"],
        ),
        ({"const": {"a": [1], "b": None}}, {"b": None, "a": [1]}, []),
        ({"const": 1}, "1", ["$: const"]),
        ({"exclusiveMaximum": 5}, 5, ["$: exclusiveMaximum"]),
        ({"maximum": 5, "exclusiveMaximum": True}, 3, []),
        ({"minItems": 1}, [], ["$: minItems"]),
        ({"minItems": 1, "maxItems": 1}, [1, 2], ["$: maxItems"]),
        ({"minItems": 1}, "", []),
    ]
    cases_df = spark.createDataFrame(
        [(json.dumps(schema), json.dumps(value)) for schema, value, _ in cases],
        ["s", "v"],
    )
    results = cases_df.select(violations(parse_json("v"), parse_json("s"))).collect()
    assert [errors for (errors,) in results] == [errors for *_, errors in cases]


def test_long_conversations_are_split_into_bounded_records(spark):
    long_conversation = [("endless", turn, "user", str(turn)) for turn in range(95)]
    long_conversation += [
        ("endless", 9, *make_assistant_message(make_tool_call("a"))),
        ("endless", 90, *answer("a")),
    ]
    records = collect_formatted_conversations(
        spark,
        long_conversation + [(None, None, "user", str(i)) for i in range(200)],
        part_turns=10,
    )
    assert sum(record.n_messages for record in records) == 297
    assert max(record.n_messages for record in records) <= 25
    assert all("tool_call_id" in record.json for record in records if record.n_calls)
    assert {tuple(record.issues) for record in records if not record.conv_id} == {
        ("crowded", "incomplete_message")
    }


def test_empty_input_produces_no_records(spark):
    assert collect_formatted_conversations(spark, []) == []
