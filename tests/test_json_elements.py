"""JSON cell to child rows: the lenient element rules of the silver tables."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.normalize import unnest
from marquee.plans.movies import ID_NAME_ELEMENT

CASES = [
    ("normal", '[{"id":1,"name":"a"},{"id":2,"name":"b"}]', [(1, "a"), (2, "b")]),
    ("duplicates", '[{"id":1,"name":"a"},{"id":1,"name":"a"}]', [(1, "a"), (1, "a")]),
    ("empty array", "[]", []),
    ("json null", "null", []),
    ("truncated", '[{"id":1,"name":"a"},{"id":2', []),
    ("scalar elements", "[1,2]", []),
    ("null element", "[null]", [(None, None)]),
    ("bare object", '{"id":1,"name":"a"}', [(1, "a")]),
    ("missing key", '[{"id":1}]', [(1, None)]),
    ("extra key, number as name", '[{"id":1,"name":5,"z":1}]', [(1, "5")]),
    ("quoted number", '[{"id":"7","name":"a"}]', [(None, "a")]),
    ("key case differs", '[{"ID":1,"name":"a"}]', [(None, "a")]),
    ("single quotes", "[{'id':1,'name':'a'}]", [(1, "a")]),
    ("sql null", None, []),
    ("empty string", "", []),
    ("escaped text", '[{"id":3,"name":"\\u00e9"}]', [(3, "é")]),
]


@pytest.mark.parametrize("leading_empty", [False, True])
def test_cells_to_rows(spark, leading_empty):
    rows = [(i, c) for i, (_, c, _) in enumerate(CASES)]
    if leading_empty:
        rows = [(-1, "[]")] + rows
    df = spark.createDataFrame(rows, "k int, cell string")
    out = unnest(df, "cell", ID_NAME_ELEMENT, [("k", "k")]).collect()
    got = {}
    for r in out:
        got.setdefault(r["k"], []).append((r["id"], r["name"]))
    for i, (label, _, expected) in enumerate(CASES):
        assert sorted(got.get(i, []), key=repr) == sorted(expected, key=repr), label


def test_single_parse_in_plan(spark):
    df = spark.createDataFrame([(1, "[]")], "k int, cell string")
    plan = unnest(df, "cell", ID_NAME_ELEMENT, [("k", "k")])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
