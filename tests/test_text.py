"""Exporter text of scalars and strings matches Python's own ``repr``/``json.dumps``."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docplane.functions import text as X

FIXED_DOUBLES = [5e-324, 23.0, 1e7, 1e16, 1e-4, 1e-5, 0.1 + 0.2, -0.0, 0.0, 1e23, 123456.789, 2.5, -3.448, 1e300, float("nan"), float("inf"), float("-inf")]


def test_fixed_doubles_print_like_python(spark):
    df = spark.createDataFrame([(v,) for v in FIXED_DOUBLES], "x double")
    got = [r.s for r in df.select(F.expr(X.python_double("x")).alias("s")).collect()]
    assert got == [repr(v) for v in FIXED_DOUBLES]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15), min_size=1, max_size=300))
def test_random_doubles_print_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(F.expr(X.python_double("x")).alias("s")).collect()]
    assert got == [repr(v) for v in values]


# made-up strings with quotes, controls, non-ASCII and characters beyond U+FFFF
ODD_STRINGS = ["abc", "a'b", 'a"b', "a'\"b", "tab\there", "new\nline", "é ü", "\x01x\x7f", " nb", "😀", "back\\slash", "", "  ", "日本", " "]


def test_json_and_python_string_literals(spark):
    df = spark.createDataFrame([(s,) for s in ODD_STRINGS], "s string")
    rows = df.select("s", F.expr(X.json_string("s")).alias("j"), F.expr(X.python_string("s")).alias("p")).collect()
    for r in rows:
        assert r.j == json.dumps(r.s), r.s
        assert r.p == repr(r.s), r.s


def test_timestamps_drop_zero_fraction(spark):
    df = spark.sql("select timestamp_ntz'2024-01-02 03:04:05' a, timestamp_ntz'2024-01-02 03:04:05.12' b")
    row = df.select(F.expr(X.python_timestamp("a")).alias("a"), F.expr(X.python_timestamp("b")).alias("b")).first()
    assert (row.a, row.b) == ("2024-01-02T03:04:05", "2024-01-02T03:04:05.120000")


def test_containers_as_json_and_python_literals(spark):
    df = spark.createDataFrame(
        [(["é", None, "x"], [[1, 2], [3]], {"a": 1, "b": [1.5]}, [{"k": "sms", "v": None, "p": True}])],
        "t array<string>, g array<array<int>>, s struct<a:int,b:array<double>>, c array<struct<k:string,v:string,p:boolean>>",
    )
    expect = {
        "t": ('["\\u00e9", null, "x"]', "['é', None, 'x']"),
        "g": ("[[1, 2], [3]]", "[[1, 2], [3]]"),
        "s": ('{"a": 1, "b": [1.5]}', "{'a': 1, 'b': [1.5]}"),
        "c": ('[{"k": "sms", "v": null, "p": true}]', "[{'k': 'sms', 'v': None, 'p': True}]"),
    }
    for f in df.schema.fields:
        row = df.select(F.expr(X.json_text(X.quote(f.name), f.dataType)), F.expr(X.python_literal(X.quote(f.name), f.dataType))).first()
        assert (row[0], row[1]) == expect[f.name]
