"""Inferred column types, reference integrity and nested CSV against plain-Python statements of their rules."""

import csv
import datetime
import glob
import io
import re
from collections import Counter

import pytest

from docplane.operators.column_types import infer_types, typed
from docplane.plans import export, relationships, sql
from docplane.sources.storage import export_dir

CELLS = {
    "boolean": ["True", "False", None, " "],
    "boolean_misfit": ["True", "true"],
    "bigint": ["5", "-12", "9223372036854775807", "", "0"],
    "leading_zero": ["00412", "5"],
    "too_large": ["9223372036854775808"],
    "double": ["5", "1.5", "1e-05", "nan", "-inf", "10000000.0", "-0.0"],
    "double_misfit": ["1.50"],
    "double_and_long": ["1.5", "1234567890123456"],
    "timestamp": ["2024-01-02T03:04:05", "2024-01-02T03:04:05.120000", "\t"],
    "timestamp_misfit": ["2024-01-02T03:04:05.12"],
    "mixed": ["True", "5"],
    "padded": [" 5", "5"],
    "blank": [None, "", "  "],
}
TYPES = {"boolean": "boolean", "bigint": "bigint", "double": "double", "timestamp": "timestamp"}


def test_types_fit_every_cell(spark):
    for name, cells in CELLS.items():
        table = spark.createDataFrame([(c,) for c in cells], f"`{name}` string")
        row, = infer_types(table).collect()
        blank = sum(c is None or not c.strip() for c in cells)
        assert tuple(row) == (name, TYPES.get(name, "string"), len(cells) - blank, blank)


def test_typed_values_turn_back_into_their_text(spark):
    table = spark.createDataFrame([(c,) for c in CELLS["double"]], "x string")
    assert [repr(r.x) for r in typed(table, {"x": "double"}).collect()] == [repr(float(c)) for c in CELLS["double"]]
    table = spark.createDataFrame([(c,) for c in CELLS["timestamp"]], "x string")
    assert [r.x for r in typed(table, {"x": "timestamp"}).collect()] == [datetime.datetime.fromisoformat(c) if c.strip() else None for c in CELLS["timestamp"]]


def test_texts_that_only_look_like_values_of_a_type_are_strings(spark):
    fitting = {"0.0001": "double", "123456.789": "double", "-0.0": "double", "1e-05": "double", "0.1234567890123456": "double", "inf": "double", "2024-02-29T23:59:59": "timestamp"}
    misfits = ["0.00001", "00.5", "1.0.0", "5.", ".5", "-", "-x", "infinite", "no", "False alarm", "0000-01-01T00:00:00", "2024-02-30T00:00:00", "2024-01-02T03:04:05.000000", "2024-01-02T", "1.5\n"]
    cells = fitting | dict.fromkeys(misfits, "string")
    table = spark.createDataFrame([tuple(cells)], ", ".join(f"c{i} string" for i in range(len(cells))))
    found = infer_types(table)
    assert "posexplode" not in found._jdf.queryExecution().toString()  # cells are counted in their rows
    assert dict(zip(cells, [r["type"] for r in found.collect()], strict=True)) == cells


def test_an_empty_table_has_string_columns(spark):
    assert [tuple(r) for r in infer_types(spark.createDataFrame([], "a string")).collect()] == [("a", "string", 0, 0)]


def test_typed_orders(spark, small):
    types = {r["column"]: r for r in export.typed_export(spark, small).collect()}
    assert {c: types[c]["type"] for c in ("_id", "placedAt", "total", "flags_gift", "qty", "sku")} == {
        "_id": "string", "placedAt": "timestamp", "total": "double", "flags_gift": "boolean", "qty": "bigint", "sku": "string"
    }
    table = spark.read.parquet(f"{export_dir(spark)}/orders_typed.parquet")
    assert {t["filled"] + t["blank"] for t in types.values()} == {table.count()}
    assert table.where("total IS NOT NULL").count() == types["total"]["filled"]


def test_reference_integrity(spark, folder):
    from docplane.plans.relationships import ORDER

    tables = {t: [r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ORDER}
    ids = {t: {r["_id"] for r in rows} for t, rows in tables.items()}
    candidates = [r for r in relationships.key_candidates(spark, folder).collect() if r["is_candidate"] and r["column_name"] != "_id"]
    expected = set()
    for r in candidates:
        name, column = r["table_name"], r["column_name"]
        values = Counter(str(x[column]) for x in tables[name] if x[column] not in (None, ""))
        refs, targets = values.total(), [t for t in ORDER if values.keys() & ids[t]]
        for target in targets or [None]:
            matched = sum(n for v, n in values.items() if target and v in ids[target])
            orphans = sum(1 for v in values if not target or v not in ids[target])
            expected.add((name, column, target, refs, matched, refs - matched, orphans, 100.0 * matched / refs if refs else None))
    assert {tuple(r) for r in relationships.reference_integrity(spark, folder).collect()} == expected


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_nested_csv_reads_back(spark, folder):
    lines = [r["line"] for r in sql.export_nested_csv(spark, folder).collect()]
    records = list(csv.reader(io.StringIO("\n".join(lines), newline="")))
    simple = export.simple_route(spark.read.parquet(f"{folder}/order_docs.parquet"))
    assert Counter(map(tuple, records)) == Counter(tuple(x or "" for x in r) for r in simple.collect())
    assert {len(r) for r in records} == {12}


def test_written_csv_has_the_same_records(spark, scratch_dir):
    from docplane.sources import tables

    df = spark.createDataFrame([("#a", " b ", None), ('say "hi"', "c,d", ""), ("x\ny", "é", "z")], "p string, q string, r string").coalesce(1)
    tables.write_csv(df, f"{scratch_dir}/out.csv")
    text = open(glob.glob(f"{scratch_dir}/out.csv/part-*")[0], encoding="utf-8", newline="").read()
    assert text == "".join(x + "\n" for x in ["p,q,r", *(r["line"] for r in tables.csv_records(df).collect())])
    assert re.search("^#a, b ,$", text, re.M)
