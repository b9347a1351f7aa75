"""Tests for chat formatting. All conversations and their defects are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import format_conversations
from firmfold.llm.chat.schemas import find_violations
from tests.llm.support import with_extra_columns
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import get_query_plan

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def make_tool_call(call_id: str, *deps: str, **overrides) -> dict:
    return {
        "name": "add",
        "id": call_id,
        "arguments": {"x": 1},
        "depends_on": deps,
        **overrides,
    }


def make_tool_call_turn(*calls: dict) -> tuple[str, str]:
    return "tool_call", json.dumps(calls)


def result(call_id: str, content: object = "ok") -> tuple[str, str]:
    return "tool", json.dumps({"id": call_id, "content": content})


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversations_df(spark, conversations):
    indexed_turns = (
        (i, *turn) for i, turns in enumerate(conversations) for turn in enumerate(turns)
    )
    return make_turns_df(
        spark, ((conv_id, index, *turn) for conv_id, index, turn in indexed_turns)
    )


def test_equivalent_conversations_produce_same_canonical_record(spark):
    user_turn = "user", 'Add "é"\n😀'
    raw_call = '{ "name":"add", "arguments": {"y": {"b": [1.50], "a": null}, "x": 1.0}, "id": "a"}'
    string_args_call = make_tool_call(
        "a", arguments='{"x": 1, "y": {"a": null, "b": [1.5]}}'
    )
    conversations = [
        [user_turn, ("Tool_Call", raw_call), result("a", {"z": 1, "k": "é"})],
        [
            user_turn,
            result("a", {"k": "é", "z": 1}),
            make_tool_call_turn(string_args_call),
        ],
    ]
    messages = [
        {"role": "user", "content": user_turn[1]},
        {
            **make_tool_call("a", arguments={"x": 1, "y": {"b": [1.5], "a": None}}),
            "role": "tool_call",
        },
        {"role": "tool", "id": "a", "content": {"z": 1, "k": "é"}},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    expected_record = json.dumps({"messages": messages}, **json_options)
    formatted_df = format_conversations(
        make_conversations_df(spark, conversations), TOOLS
    )
    assert_rows(
        formatted_df, [(conv_id, 0, 0, expected_record, 3, []) for conv_id in (0, 1)]
    )


@pytest.mark.usefixtures("small_pieces")
def test_sorts_calls_topologically_and_pairs_them_with_results(spark):
    rng, conversations = random.Random(1), []
    for _ in range(40):
        ids = [f"c{number}" for number in rng.sample(range(99), 12)]
        calls = [
            make_tool_call(call_id, *rng.sample(ids[:i], min(i, rng.randrange(3))))
            for i, call_id in enumerate(ids)
        ]
        call_turns = [
            make_tool_call_turn(*rng.sample(batch, 6))
            for batch in (calls[:6], calls[6:])
        ]
        conversations.append(
            [("user", "go"), *call_turns, *map(result, rng.sample(ids, 12))]
        )

    rows = collect_tuples(
        format_conversations(make_conversations_df(spark, conversations), TOOLS)
    )
    assert len(rows) == 40
    for *_, record, num_messages, problems in rows:
        _, *tool_messages = json.loads(record)["messages"]
        assert (num_messages, problems) == (25, [])
        completed_ids = set()
        for tool_call, tool_result in zip(tool_messages[::2], tool_messages[1::2]):
            assert (tool_call["role"], tool_result["role"]) == ("tool_call", "tool")
            assert tool_result["id"] == tool_call["id"]
            assert completed_ids >= set(tool_call["depends_on"])
            completed_ids.add(tool_call["id"])


def test_reports_each_defect_without_dropping_messages(spark):
    a = result("a")
    b = result("b")
    malformed_calls = ("{", "[]", "7", '{"id": "a"}', None)
    cases = [
        ([make_tool_call_turn(make_tool_call("a"))], 1, ["unanswered_call"]),
        ([a], 1, ["orphan_result"]),
        (
            [make_tool_call_turn(make_tool_call("a")), a, result("a", "other")],
            3,
            ["conflicting_results"],
        ),
        (
            [
                make_tool_call_turn(make_tool_call("a")),
                make_tool_call_turn(make_tool_call("a")),
                a,
            ],
            3,
            ["reused_call_id"],
        ),
        (
            [
                make_tool_call_turn(make_tool_call("a", "b"), make_tool_call("b", "a")),
                a,
                b,
            ],
            4,
            ["dependency_cycle"],
        ),
        ([make_tool_call_turn(make_tool_call("a", "a")), a], 2, ["dependency_cycle"]),
        (
            [make_tool_call_turn(make_tool_call("a", "never")), a],
            2,
            ["unmet_dependency"],
        ),
        (
            [
                make_tool_call_turn(make_tool_call("a", "b")),
                a,
                make_tool_call_turn(make_tool_call("b")),
                b,
            ],
            4,
            ["unmet_dependency"],
        ),
        (
            [make_tool_call_turn(make_tool_call("a", name="divide")), a],
            2,
            ["unknown_tool"],
        ),
        (
            [make_tool_call_turn(make_tool_call("a", arguments={"x": "1"})), a],
            2,
            ["type:arguments.x"],
        ),
        (
            [make_tool_call_turn({"id": "a", "name": "add"}), a],
            2,
            ["required:arguments.x"],
        ),
        ([("tool_call", text) for text in malformed_calls], 5, ["malformed_call"]),
        ([("tool", text) for text in ("plain", "{}", "")], 3, ["malformed_result"]),
        ([(None, None), ("user", "")], 2, ["missing_role"]),
    ]
    formatted_df = format_conversations(
        make_conversations_df(spark, (case[0] for case in cases)), TOOLS
    )
    expected = [(conv_id, *case[1:]) for conv_id, case in enumerate(cases)]
    assert_rows(formatted_df.select("conv_id", "messages", "problems"), expected)


def test_validates_nested_arguments_against_schema(spark):
    stop_schema = {
        "properties": {"city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"}}
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "class": {"enum": ["first", 2]},
            "stops": {"type": "array", "items": {**stop_schema, "required": ["city"]}},
        },
    }
    cases = [
        ('{"seats": null, "class": 2.0, "stops": [{"city": "Ox"}]}', []),
        ("{}", []),
        ("[]", ["type:$"]),
        ('{"extra": 1}', ["additionalProperties:$"]),
        ('{"seats": 9.5}', ["type:$.seats", "maximum:$.seats"]),
        ('{"seats": 0, "class": "2"}', ["minimum:$.seats", "enum:$.class"]),
        ('{"stops": [{}, {"city": "Ox"}, {}]}', ["required:$.stops[].city"]),
        (
            '{"stops": [{"city": "x"}]}',
            ["minLength:$.stops[].city", "pattern:$.stops[].city"],
        ),
    ]
    input_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "text string"
    )
    assert_rows(
        input_df.select("text", find_violations(F.parse_json("text"), schema, "$")),
        cases,
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"oneOf": []})


def test_splits_large_conversation_into_ordered_records_and_keeps_edge_case_rows(spark):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(100)]
    rows += [(1, 50, "user", f"tie {i}") for i in range(400)] + [
        (1, 7, "user", "turn 7")
    ] * 300
    rows += [(None, None, "user", "x" * 1_000_000)]
    rows += [
        (None, 1, *make_tool_call_turn(make_tool_call("a"))),
        (None, 2, *result("a")),
    ]
    turns_df = with_extra_columns(
        make_turns_df(spark, rows), "step", "message", "segment"
    )
    formatted_df = format_conversations(
        turns_df, TOOLS, segment_turns=32, piece_messages=64
    )
    null_id_row, *records = formatted_df.orderBy(
        "conv_id", "segment", "piece"
    ).collect()
    assert (null_id_row.messages, null_id_row.problems) == (3, ["missing_turn"])
    assert len(null_id_row.record) > 1_000_000

    texts = [
        msg["content"] for row in records for msg in json.loads(row.record)["messages"]
    ]
    assert (
        len(set(texts)) == len(texts) == 500
        and max(row.messages for row in records) < 100
    )
    assert texts[:50] + texts[-49:] == [
        f"turn {turn}" for turn in range(100) if turn != 50
    ]


def test_empty_input_returns_no_records_and_plans_have_no_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    turns_df = spark.range(1).selectExpr(
        "id conv_id", "id turn", "string(id) role", "'' text"
    )
    formatted_df = format_conversations(turns_df.where("turn > 0"), TOOLS)
    assert formatted_df.isEmpty()
    assert not re.findall(
        "Python|Arrow|Pandas", "".join([*plans, get_query_plan(formatted_df)])
    )
