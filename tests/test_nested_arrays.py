"""Typed documents whose array elements hold arrays of objects, against the same documents as dump lines."""

from collections import Counter

from pyspark.sql import functions as F

from docplane.operators import documents as D
from docplane.operators.flatten import flatten_wide
from docplane.operators.normalize import denormalize_documents, denormalize_typed, flattened

SCHEMA = "_id string, a array<struct<n string, b array<struct<x string, c array<struct<y string>>>>, m struct<d array<struct<z string>>>>>"
DOCS = [
    ("1", [("p", [("q", [("r",), ("s",)]), ("t", None)], ([("u",)],)), ("v", [("w", [("x",)])], ([],))]),
    ("2", [("p", [], ([("z",), (" ",)],))]),
    ("3", []),
    ("4", None),
    ("5", [(None, [(None, [(None,)])], None)]),
]


def bag(df):
    return Counter(frozenset((k, v) for k, v in r.asDict().items() if v is not None) for r in df.collect())


def lines(df):
    rows = df.select(F.monotonically_increasing_id().alias("line_id"), F.to_json(F.struct("*")).alias("doc"))
    return flattened(D.documents(rows))


def test_typed_documents_give_the_rows_of_their_dump(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    typed, dumped = denormalize_typed(docs), denormalize_documents(lines(docs))
    assert set(typed.columns) == set(dumped.columns)
    assert bag(typed) == bag(dumped)


def test_wide_columns_number_every_array(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    wide = {r["_id"]: {k: v for k, v in r.asDict().items() if v is not None} for r in flatten_wide(docs).collect()}
    leaves = {}
    for r in lines(docs).select("leaves").collect():
        row = {x["path"]: x["value"] for x in r["leaves"]}
        leaves[row["_id"]] = row
    assert wide == leaves


def test_lineage_names_the_group_of_each_place(spark):
    found = denormalize_typed(spark.createDataFrame(DOCS[:1], SCHEMA), lineage=True)
    assert {(r["group"], r["index"]) for r in found.collect()} == {
        ("a", 0), ("a", 1), ("a_0_b", 0), ("a_0_b", 1), ("a_1_b", 0), ("a_0_m_d", 0), ("a_0_b_0_c", 0), ("a_0_b_0_c", 1), ("a_1_b_0_c", 0)
    }
