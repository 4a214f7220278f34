"""Golden cases of flattening, denormalizing and routing, on small collections built here."""

import json

import pytest
from pyspark.sql import functions as F

from docplane.operators import documents as D
from docplane.operators.normalize import CollectionError, Route, normalize_documents, route_documents

N = None  # SQL NULL in expected rows


def docs_of(spark, *docs):
    rows = [(i + 1, "c", d if isinstance(d, str) else json.dumps(d, ensure_ascii=False)) for i, d in enumerate(docs)]
    return D.documents(spark.createDataFrame(rows, "line_id long, collection string, doc string"))


def nested(spark, *docs):
    table, _ = normalize_documents(docs_of(spark, *docs), route=Route(True, len(docs), len(docs), len(docs)))
    return table


def rows(df, cols):
    assert set(df.columns) == set(cols), df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=str)


def test_objects_flatten_with_underscores(spark):
    t = nested(spark, {"_id": 1, "a": {"b": 1, "c": {"d": True}}})
    assert rows(t, ["_id", "a_b", "a_c_d"]) == [("1", "1", "True")]


def test_of_a_repeated_key_the_last_counts(spark):
    t = nested(spark, '{"_id": 1, "a": 1, "b": {"c": 1, "c": 2}, "a": 3}')
    assert rows(t, ["_id", "a", "b_c"]) == [("1", "3", "2")]


def test_object_array_becomes_rows(spark):
    t = nested(spark, {"_id": 1, "items": [{"sku": "x"}, {"sku": "y"}]})
    assert rows(t, ["_id", "sku"]) == [("1", "x"), ("1", "y")]


def test_empty_and_missing_arrays_give_placeholders(spark):
    t = nested(spark, {"_id": 1, "items": [{"sku": "x"}]}, {"_id": 2, "items": []}, {"_id": 3})
    assert rows(t, ["_id", "items", "sku"]) == sorted([("1", N, "x"), ("2", "[]", ""), ("3", N, "")], key=str)


def test_sibling_groups_are_stacked_not_crossed(spark):
    t = nested(spark, {"_id": 1, "a": [{"x": 1}, {"x": 2}], "b": [{"y": 3}]})
    assert rows(t, ["_id", "x", "y"]) == sorted([("1", "1", N), ("1", "2", N), ("1", N, "3")], key=str)


def test_two_levels_group_per_outer_position(spark):
    t = nested(
        spark,
        {"_id": 1, "o": [{"n": "A", "it": [{"s": "p"}, {"s": "q"}]}, {"n": "B", "it": [{"s": "r"}]}]},
        {"_id": 2, "o": [{"n": "C"}]},
    )
    expect = [("1", "A", N), ("1", "B", N), ("1", N, "p"), ("1", N, "q"), ("1", N, "r"), ("2", "C", N), ("2", N, ""), ("2", N, "")]
    assert rows(t, ["_id", "n", "s"]) == sorted(expect, key=str)


def test_child_field_shadows_parent(spark):
    t = nested(spark, {"_id": "P", "items": [{"_id": "c1", "v": 1}, {"v": 2}]}, {"_id": "Q"})
    assert rows(t, ["_id", "v"]) == sorted([("c1", "1"), ("P", "2"), ("", "")], key=str)


def test_blank_values_are_dropped_and_null_is_text(spark):
    t = nested(spark, {"_id": 1, "it": [{"v": "\t"}, {"v": None}, {"v": "k"}]})
    assert rows(t, ["_id", "v"]) == [("1", "None"), ("1", "k")]


def test_numbered_names_form_a_group(spark):
    t = nested(spark, {"_id": 1, "m": {"k": 1}, "line_1_text": "a", "line_2_text": "b"})
    assert rows(t, ["_id", "m_k", "text"]) == [("1", "1", "a"), ("1", "1", "b")]


def test_scalar_arrays_become_json_text(spark):
    t = nested(spark, {"_id": 1, "m": {"k": 1}, "t": ["é", None, True], "g": [[1, 2], [3]], "e": {}})
    assert rows(t, ["_id", "m_k", "t", "g"]) == [("1", "1", '["\\u00e9", null, true]', "[[1, 2], [3]]")]


def test_simple_route_writes_python_literals(spark):
    docs = docs_of(spark, {"_id": 1, "t": ["é", None, True], "e": {}, "n": None})
    t, route = normalize_documents(docs)
    assert not route.has_nested
    assert rows(t, ["_id", "t", "e", "n"]) == [("1", "['é', None, True]", "{}", "None")]


def test_later_key_wins_on_collision(spark):
    t = nested(spark, {"_id": 1, "a": {"b": 1}, "a_b": 2})
    assert rows(t, ["_id", "a_b"]) == [("1", "2")]


def test_mixed_array_is_text_when_scalar_first_and_fails_otherwise(spark):
    t = nested(spark, {"_id": 1, "x": [5, {"a": 1}]})
    assert rows(t, ["_id", "x"]) == [("1", '[5, {"a": 1}]')]
    with pytest.raises(CollectionError):
        nested(spark, {"_id": 1, "x": [{"a": 1}, 5]})


@pytest.mark.parametrize(
    "nested_ids, total, expect",
    [(range(1, 11), 100, False), (range(1, 12), 100, True), (range(101, 201), 200, False)],
)
def test_route_threshold_on_first_hundred(spark, nested_ids, total, expect):
    chosen = set(nested_ids)
    docs = [{"_id": i, "a": {"b": 1}} if i in chosen else {"_id": i, "a": 1} for i in range(1, total + 1)]
    assert route_documents(docs_of(spark, *docs)).has_nested is expect


def test_empty_collection_exports_an_id_column(spark):
    empty = docs_of(spark, "not json")
    t, route = normalize_documents(empty)
    assert route == Route(False, 0, 0, 0)
    assert t.columns == ["_id"] and t.count() == 0


def test_wrappers_are_scalars(spark):
    # made-up extended-JSON document
    doc = '{"_id": {"$oid": "65a232e20000r10000000007"}, "at": {"$date": "2024-01-02T03:04:05.120Z"}, "d": {"$numberDecimal": "1.50"}}'
    t = docs_of(spark, doc).select(D.doc_id_text(F.col("v")).alias("id"), D.is_nested(F.col("v")).alias("n"))
    assert [tuple(r) for r in t.collect()] == [("65a232e20000r10000000007", False)]
    flat = D.leaves(docs_of(spark, doc)).select(F.inline("leaves")).collect()
    assert {r.path: r.value for r in flat} == {"_id": "65a232e20000r10000000007", "at": "2024-01-02T03:04:05.120000", "d": "1.50"}
