from __future__ import annotations

import json
import random

from tessera.llm.tools import canonical, fault, levels, link_calls

SCHEMAS = {"f": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}, "y": {"enum": ["a"]}},
                 "additionalProperties": False}}
CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, level string"
RESULTS = "conv_id bigint, turn bigint, call_id string, content string, status string"


def use(call_id):
    return canonical({"x": {"$result": call_id}})


# Made up for the test.
MADE = [(1, 9, "c", "f", use("b")), (1, 5, "b", "f", use("a")), (1, 7, "a", "f", '{ "x" : 1 }'), (1, 8, "a", "f", '{"x":2}'),
        (2, 1, "a", "f", '{"x":"1"}'), (2, 2, "b", "f", "{"), (2, 3, "d", "g", "{}"), (2, 4, "e", "f", '{"x":1}'),
        (3, 1, "a", "f", use("b")), (3, 2, "b", "f", use("a")), (None, 1, "a", "f", '{"x":1}'), (4, 1, None, None, None)]
GOT = [(1, 1, "a", "é"), (1, 2, "b", None), (1, 3, "c", "r"), (1, 4, "c", "later"), (2, 1, "a", "r"), (2, 2, "b", "r"),
       (2, 3, "d", "r"), (3, 1, "a", "r"), (3, 1, "b", "r"), (9, 1, "a", "r"), (None, 1, "a", "r")]


def test_links(spark):
    calls = spark.createDataFrame([(*r, "x") for r in MADE], CALLS)
    results = spark.createDataFrame([(*r, "x") for r in GOT], RESULTS)
    rows = link_calls(calls, results, SCHEMAS).collect()
    got = {(r.conv_id, r.call_id, r.status): r.level for r in rows}
    assert len(rows) == 13 and got == {
        (1, "a", "linked"): 0, (1, "b", "linked"): 1, (1, "c", "linked"): 2, (2, "a", "bad_arguments"): 0,
        (2, "b", "bad_arguments"): 0, (2, "d", "unknown_tool"): 0, (2, "e", "no_result"): 0, (3, "a", "unordered"): None,
        (3, "b", "unordered"): None, (9, "a", "no_call"): None, (None, "a", "no_result"): None, (None, "a", "no_call"): None,
        (4, None, "no_result"): None}
    line = next(r.line for r in rows if (r.conv_id, r.call_id) == (1, "a"))
    assert line == '{"arguments":{"x":1},"id":"a","name":"f","result":"é"}' and canonical(json.loads(line)) == line
    assert link_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_faults():
    assert fault({"x": 1, "y": "a"}, SCHEMAS["f"]) is None
    assert fault({"x": True}, SCHEMAS["f"]) == "arguments.x is not of type integer"
    assert fault({"x": 1, "y": "b"}, SCHEMAS["f"]) == "arguments.y is not one of the allowed values"
    assert fault({"x": 1, "z": 0}, SCHEMAS["f"]) == "arguments.z is unknown"
    assert fault([1, "a"], {"type": "array", "items": {"type": "number"}}) == "arguments[1] is not of type number"


def test_arguments_that_no_json_can_hold(spark):
    # Made up for the test.
    odd = ['{"x":1e999}', '{"x":NaN}', '{"x":-Infinity}', '{"x":' + "[" * 100_000 + "]" * 100_000 + "}", '{"x":1,"y":"\\ud83d"}',
           '{"x":' + "9" * 5000 + "}", '{"x":1.5}', None]
    calls = spark.createDataFrame([(1, i, str(i), "f", a, "x") for i, a in enumerate([*odd, '{"x":2.0}'])], CALLS)
    results = spark.createDataFrame([(1, i, str(i), "r", "x") for i in range(len(odd) + 1)], RESULTS)
    got = {r.call_id: r.status for r in link_calls(calls, results, SCHEMAS).collect()}
    assert got == {str(i): "bad_arguments" for i in range(len(odd))} | {str(len(odd)): "linked"}


def test_levels_equal_the_longest_chain(spark):
    rng = random.Random(7)
    uses = {(c, i): [rng.randrange(12) for _ in range(rng.choice([0, 1, 1, 2]))] for c in range(12) for i in range(10)}

    def depth(call, seen=()):
        if call in seen or call not in uses:
            return None
        below = [depth((call[0], u), (*seen, call)) for u in uses[call]]
        return None if None in below else max(below, default=-1) + 1

    rows = [(c, str(i), canonical([{"$result": str(u)} for u in used])) for (c, i), used in uses.items()]
    got = {(r.conv_id, int(r.call_id)): r.level for r in levels(spark.createDataFrame(rows, "conv_id int, call_id string, arguments string")).collect()}
    assert got == {call: d for call in uses if (d := depth(call)) is not None}
