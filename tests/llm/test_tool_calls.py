"""Tests for tool call linking. All chat turns, tools and results are synthetic."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastegrid.llm.json_schema import schema_violations
from tastegrid.llm.tool_calls import MESSAGE_SCHEMA, TOOL_SCHEMA, link_tool_calls
from tastegrid.scaling.scratch import create_small_dataframe
from tests.llm.samples import make_docs_df
from tests.support.compare import assert_rows_equal
from tests.support.spark import get_final_plan, collect_rows

TRIP_JSON_SCHEMA = {
    "type": "object",
    "required": ["to"],
    "additionalProperties": False,
    "properties": {
        "to": {"type": "string", "minLength": 2, "maxLength": 5},
        "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "legs": {
            "items": {"required": ["by"], "properties": {"by": {"enum": ["rail", 4]}}}
        },
    },
}
VALIDATION_CASES = {
    '{"to": "Oslo", "seats": 2.0, "legs": [{"by": "rail"}, {"by": 4, "x": 1}]}': [],
    '{"to": "Oslo", "seats": null, "legs": "any"}': [],
    '{"seats": 1.5, "odd": {}}': [
        "not allowed at $.odd",
        "required at $.to",
        "type at $.seats",
    ],
    '{"to": "O", "seats": 0}': ["minLength at $.to", "minimum at $.seats"],
    '{"to": "Bergen", "seats": 10}': ["maxLength at $.to", "maximum at $.seats"],
    '{"to": null, "seats": "2"}': ["type at $.seats", "type at $.to"],
    '{"to": "Oslo", "legs": [{}]}': ["required at $.legs[0].by"],
    '{"to": "Oslo", "legs": [{"by": 4}, {"by": "4"}]}': ["enum at $.legs[1].by"],
    "[1]": ["type at $"],
}


def make_tool_call_message(conv_id, turn, *tool_calls, text=None) -> tuple:
    return conv_id, turn, "assistant", text, None, list(tool_calls)


def make_echo_call(call_id: str, *dependency_ids: str) -> tuple:
    return (
        call_id,
        "echo",
        json.dumps({"of": [f"{{{{{dep_id}}}}}" for dep_id in dependency_ids]}),
    )


def result(conv_id, turn, call_id, text="ok") -> tuple:
    return conv_id, turn, "tool", text, call_id, None


MESSAGE_LOG = [
    (1, 0, "user", 'Book "it"\n\u00e9', None, None),
    make_tool_call_message(
        1,
        1,
        ("t", "trip", '{ "to":"Oslo",\n"legs":[{"z":1.50,"by":4}] }'),
        text="One moment",
    ),
    result(1, 2, "t", '{"price": 1e1, "booked": true}'),
    make_tool_call_message(
        2,
        0,
        make_echo_call("d", "b", "c"),
        make_echo_call("c", "b"),
        make_echo_call("x"),
        make_echo_call("b", "a"),
    ),
    make_tool_call_message(2, 1, make_echo_call("a"), make_echo_call("e", "d")),
    make_tool_call_message(
        3,
        0,
        make_echo_call("a", "b"),
        make_echo_call("b", "a"),
        make_echo_call("c", "c"),
        make_echo_call("d", "t"),
    ),
    *(result(2, 2, call_id) for call_id in "abcdex"),
    *(result(3, 2, call_id) for call_id in "abcd"),
    make_tool_call_message(
        4, 0, ("a", "nope", "{}"), ("b", "trip", "{oops"), ("c", "trip", "{}"), None
    ),
    *[
        result(4, 1, "a"),
        result(4, 2, "a", "late"),
        result(4, 3, "z"),
        result(4, 4, None),
    ],
    *[
        make_tool_call_message(None, 0, make_echo_call("a")),
        make_tool_call_message(None, 0, make_echo_call("a")),
        result(None, 0, "a", None),
    ],
    (None, None, None, None, None, []),
    (5, 0, "user", "long " * 100_000, None, None),
]


def run_link_tool_calls(spark, messages):
    tools = [
        ("trip", json.dumps(TRIP_JSON_SCHEMA)),
        ("trip", json.dumps(TRIP_JSON_SCHEMA)),
        ("echo", None),
        (None, "{}"),
    ]
    return link_tool_calls(
        make_docs_df(spark, messages, MESSAGE_SCHEMA),
        make_docs_df(spark, tools, TOOL_SCHEMA),
    )


@pytest.fixture(scope="module")
def steps_of(spark):
    linked_df = run_link_tool_calls(spark, MESSAGE_LOG[::-1])
    assert not re.search(
        "Python|Arrow|Cartesian|collect_list", get_final_plan(linked_df)
    )
    steps_by_conv_id = defaultdict(list)
    for step in sorted(linked_df.collect(), key=lambda step: step.step):
        steps_by_conv_id[step.conv_id].append(step)
    return steps_by_conv_id


def test_validates_values_against_nested_json_schema(spark):
    values_df = create_small_dataframe(
        spark, [(value,) for value in VALIDATION_CASES], "value STRING"
    )
    violations = schema_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(TRIP_JSON_SCHEMA)))
    )
    assert dict(collect_rows(values_df.select("value", violations))) == VALIDATION_CASES


def test_merges_call_and_result_into_one_canonical_json_step(steps_of):
    assert [step.json for step in steps_of[1]] == [
        '{"content":"Book \\"it\\"\\n\u00e9","role":"user"}',
        '{"content":"One moment","role":"assistant"}',
        '{"arguments":{"legs":[{"by":4,"z":1.5}],"to":"Oslo"},"id":"t","name":"trip",'
        '"result":{"booked":true,"price":10.0},"role":"assistant"}',
    ]
    assert len(json.loads(steps_of[5][0].json)["content"]) == 500_000


def test_calls_are_sorted_in_dependency_order(steps_of):
    assert [(step.step, step.call_id) for step in steps_of[2]] == list(
        enumerate("xabcde", 1)
    )
    assert not any(step.problems for step in steps_of[1] + steps_of[2])


def test_each_dependency_cycle_is_broken_at_one_call(steps_of):
    assert [(step.call_id, step.problems) for step in steps_of[3]] == [
        ("b", ["cyclic dependency"]),
        ("a", []),
        ("c", ["cyclic dependency"]),
        ("d", ["unknown dependency"]),
    ]


def test_invalid_calls_and_unmatched_results_are_retained_and_flagged(steps_of):
    assert [(step.kind, step.call_id, step.problems) for step in steps_of[4]] == [
        ("call", "a", ["unknown tool"]),
        ("call", "b", ["no result", "malformed arguments"]),
        ("call", "c", ["no result", "required at $.to"]),
        ("call", None, ["no call id", "unknown tool", "malformed arguments"]),
        ("result", "a", ["duplicate result"]),
        ("result", "z", ["no call"]),
        ("result", None, ["no call"]),
    ]
    assert json.loads(steps_of[4][0].json)["result"] == "ok"
    assert json.loads(steps_of[4][1].json)["arguments"] == "{oops"


def test_handles_nulls_and_duplicate_rows(steps_of):
    actual = [(step.step, step.kind, step.problems) for step in steps_of[None]]
    assert actual == [
        (1, "call", []),
        (2, "call", ["duplicate call"]),
        (3, "message", []),
    ]


def test_long_conversation_is_numbered_consecutively_across_partitions(
    spark, tight_limits
):
    long_conv = [
        row
        for n in range(100)
        for row in (
            make_tool_call_message(0, n, make_echo_call(f"c{n}")),
            result(0, n, f"c{n}"),
        )
    ]
    short_conv = [(None, 0, "user", "again", None, None)] * 2
    linked_df = run_link_tool_calls(
        spark, long_conv + short_conv + [(0, 100, "user", "again", None, None)] * 50
    )
    assert_rows_equal(
        linked_df.select("conv_id", "step", "call_id", "problems"),
        [(0, n + 1, f"c{n}" if n < 100 else None, []) for n in range(150)]
        + [(None, 1, None, []), (None, 2, None, [])],
    )
    assert "_range" in get_final_plan(linked_df)


def test_empty_log_returns_no_steps(spark):
    assert run_link_tool_calls(spark, []).isEmpty()
