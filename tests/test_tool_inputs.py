"""Paths into JSON and searches in code dictionaries, on made-up documents and entries."""

import pytest

from civitas.functions.json_path import steps
from civitas.plans.lookups import search_codes
from civitas.plans.text_jobs import path_matches

DOC = '{"b": [ {"n": 1.50, "t": "x y"}, {"n": null}, 3 ], "a b": {"é": true}, "": "e", "it\'s": [[]], "b2": {"z": {}, "a": -0}}'
SELECTED = {
    "$": [("object", '{"b":[{"n":1.50,"t":"x y"},{"n":null},3],"a b":{"é":true},"":"e","it\'s":[[]],"b2":{"z":{},"a":-0}}')],
    "$.b[*].n": [("number", "1.50"), ("null", "null")], "$.b[-1]": [("number", "3")], "$.b[-4]": [], "$.b[3]": [], "$.b.n": [], "$.b[0].t": [("string", "x y")],
    "$['a b'].é": [("boolean", "true")], '$["a b"]["é"]': [("boolean", "true")], "$['']": [("string", "e")], "$['it\\'s'][*]": [("array", "[]")],
    "$.b2.*": [("object", "{}"), ("number", "-0")], "$ .b2 [ 'a' ]": [("number", "-0")], "$.b2['\\u0061']": [("number", "-0")], "$.b[0][0]": [], "$.c": [],
}
REFUSED = ["", "b", "$.", "$b", "$..b", "$.b[", "$.b[01]", "$.b[-0]", "$.b[0:1]", "$.b[0,1]", "$.b[?@.n]", "$.1b", "$.a b", "$.b ", "$['a]", "$['\\x']", "$['\\u00']"]


def test_each_document_has_its_own_path(spark):
    paths = [*SELECTED, *REFUSED]
    rows = [(i, p, DOC) for i, p in enumerate(paths)] + [(100 + i, "$", d) for i, d in enumerate(["", "{", "1 2", "[01]", "NaN", "[" * 100_000, '"\\ud800"'])]
    got = {}
    for r in path_matches(spark.createDataFrame(rows, "input_id long, path string, document string")).orderBy("input_id", "match_no").collect():
        got.setdefault(r.input_id, []).append((r.type, r.value) if r.reason is None else r.reason)
    assert {p: got.get(i, []) for i, p in enumerate(SELECTED)} == SELECTED
    assert all(got[i] == ["path"] for i in range(len(SELECTED), len(paths)))
    assert all(got[100 + i] == ["document"] for i in range(7))


def test_path_steps():
    assert steps("$.a[0]['b c']") == ("a", 0, "b c")
    with pytest.raises(ValueError):
        steps("$[1.5]")


def test_searches_meet_entries_by_code_or_name(spark):
    entries = [(1, "city", "A10", "North Harbour", ["Harbour 1", None]), (2, "city", "a2", "100%_north", None), (3, "city", "B1", None, ["\\N"]), (4, "zone", "A1", "北港", [])]
    searches = {1: ("city", "a"), 2: ("city", "  NORTH　"), 3: ("city", "%"), 4: ("city", "_"), 5: ("city", "10"), 6: ("zone", "港"), 7: ("zone", "北港區"), 8: ("none", "a"),
                9: ("city", " "), 10: ("city", "\\n"), 11: ("city", "A10"), 12: ("city", "r 1"), 13: (None, "a"), 14: ("city", "0%")}
    found = {1: [1, 2], 2: [1, 2], 3: [2], 4: [2], 5: [2], 6: [4], 10: [3], 11: [1], 12: [1], 14: [2]}
    args = (spark.createDataFrame([(i, *s) for i, s in searches.items()], "input_id long, dictionary string, value string"),
            spark.createDataFrame(entries, "entry_id long, dictionary string, code string, name string, aliases array<string>"))
    code = {e[0]: e[2] for e in entries}
    assert sorted(tuple(r)[:3] for r in search_codes(*args).collect()) == [(i, k, code[e]) for i, es in found.items() for k, e in enumerate(es, 1)]
    assert sorted(tuple(r)[:2] for r in search_codes(*args, limit=1).collect()) == [(i, 1) for i in found]
