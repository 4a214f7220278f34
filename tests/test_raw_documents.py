"""Hand-written dump lines with the leaves and flags they must give. All documents are made up for the tests."""

import json

import pytest

from docplane.plans import audit, export

LONG = 'say "hi" \\ ' * 9000

CASES = [
    ({"a": 1}, False, {"a": "1"}),
    ({"a": {"b": {"c": {"d": 1}}}}, True, {"a_b_c_d": "1"}),
    ({"a": [{"b": [{"c": [{"d": None}]}]}]}, True, {"a_0_b_0_c_0_d": "None"}),
    ({"a": {}, "b": [], "c": [1, 2.0]}, False, {"b": "[]", "c": "[1, 2.0]"}),
    ({"a": {"$oid": "ab"}, "t": "{[{["}, False, {"a": "ab", "t": "{[{["}),
    ({"a": [1, {"b": 2}]}, True, {"a": '[1, {"b": 2}]'}),
    ({"a": [{"b": 2}, 1]}, True, {}),
    ({"n": 12345678901234567890, "w": [[1.0], {"x": 2.0}], "one": 1.0}, True, {"n": "12345678901234567890", "w": '[[1.0], {"x": 2.0}]', "one": "1.0"}),
    ({"a": [1, {"b": LONG}]}, True, {"a": json.dumps([1, {"b": LONG}])}),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("dump"))
    rows = [(i, "c", json.dumps(doc)) for i, (doc, _, _) in enumerate(CASES)]
    spark.createDataFrame(rows, "line_id long, collection string, doc string").selectExpr("*", "'f' AS source_file", "timestamp_ntz'2025-01-01 00:00:00' AS dumped_at").write.parquet(f"{path}/raw_docs.parquet")
    return path


def test_lines_that_are_no_documents_are_kept_and_logged(spark, tmp_path, caplog):
    rows = [(1, "app_settings", '{"a": 1}'), (2, "app_settings", '{"a": '), (3, "app_settings", "[1]"), (4, "other", "")]
    table = spark.createDataFrame(rows, "line_id long, collection string, doc string")
    table.selectExpr("*", "'f' AS source_file").write.parquet(f"{tmp_path}/raw_docs.parquet")
    with caplog.at_level("INFO"):
        assert [tuple(r) for r in export.normalize_settings_dump(spark, str(tmp_path)).collect()] == [("1",)]
    path = next(m for m in caplog.messages if "not documents" in m).split(": ", 1)[1]
    assert {(r.line_id, r.line) for r in spark.read.parquet(path).collect()} == {(2, '{"a": '), (3, "[1]")}


def test_a_damaged_file_fails_only_its_own_table(spark, tmp_path):
    for name in ("whole", "damaged"):
        spark.range(2000).selectExpr("id", "uuid() AS text").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    part = next((tmp_path / "damaged.parquet").glob("part-*"))
    data = bytearray(part.read_bytes())
    data[100:20000] = b"\0" * 19900
    part.write_bytes(data)
    for crc in (tmp_path / "damaged.parquet").glob(".part-*.crc"):
        crc.write_bytes(b"")
    assert {r.table_name: r.ok for r in audit.verify_all(spark, str(tmp_path), ["whole", "damaged"]).collect()} == {"whole": True, "damaged": False}
