"""Tool-call linking on small conversations made up for the test."""

import json

from tidemart.llm.tool_calls import link_calls

CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>"


def test_link_calls(spark):
    calls = [(1, 1, "a", "find", '{"q": "x", "n": 2}', []), (1, 3, "b", "find", '{"q":"y"}', ["a"]), (1, 5, "c", "find", '{"q":"z"}', ["b", "a"]),
             (1, 6, "d", "find", '{"n":1}', None), (1, 7, "e", "find", '{"q":1}', []), (1, 8, "f", "find", "no json", []),
             (1, 9, "g", "none", "{}", []), (2, 1, "a", "find", '{"q":"x"}', ["b"]), (2, 2, "b", "find", '{"q":"x"}', ["a"]),
             (1, 11, "a", "find", '{"q":"x"}', []), (None, 1, "a", "find", '{"q":"x"}', []), (3, 1, "h", "find", '{"q":"x","more":1}', [])]
    results = [(1, 2, "a", 'say "hi"'), (1, 4, "b", None), (1, 6, "c", "r"), (1, 7, "c", "again"), (1, 8, "zz", "r"), (2, 3, "a", "r")]
    tools = spark.sql("""select 'find' tool, array(named_struct('name','q','type','string','required',true),
                         named_struct('name','n','type','integer','required',false)) parameters""")
    clash = lambda df: df.selectExpr("*", "1 as depth", "2 as first_turn", "3 as parameters", "4 as called")
    rows = link_calls(clash(spark.createDataFrame(calls, CALLS)), spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string").selectExpr("*", "1 as answer_turn", "2 as depth"), tools).collect()
    state = {(r.conv_id, r.turn, r.call_id, r.kind): (r.status, r.depth) for r in rows}
    assert len(rows) == len(calls) + len(results)
    assert [state[1, t, c, "call"] for t, c in ((1, "a"), (3, "b"), (5, "c"))] == [("ok", 0), ("ok", 1), ("ok", 2)]
    assert [state[1, t, c, "call"][0] for t, c in ((6, "d"), (7, "e"), (8, "f"), (9, "g"), (11, "a"))] == ["invalid"] * 4 + ["repeated"]
    assert state[2, 1, "a", "call"] == ("cyclic", None) and state[3, 1, "h", "call"][0] == "invalid" and state[None, 1, "a", "call"][0] == "unanswered"
    assert [state[1, t, c, "result"][0] for t, c in ((2, "a"), (6, "c"), (7, "c"), (8, "zz"))] == ["ok", "ok", "repeated", "orphan"]
    messages = {(r.conv_id, r.turn, r.kind): r.message for r in rows}
    assert messages[1, 1, "call"] == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","type":"call"}'
    assert messages[1, 2, "result"] == '{"content":"say \\"hi\\"","id":"a","type":"result"}'
    assert all(json.loads(m) for m in messages.values())
