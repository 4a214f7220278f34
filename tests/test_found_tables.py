"""Tables found by looking into a folder: verified, registered, damaged ones reported."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from docplane.plans import audit
from docplane.sources.tables import find_tables, register_tables


def test_every_exported_table_is_found_and_verified(spark, small):
    found = {r["table_name"]: r for r in audit.export_and_verify(spark, small).collect()}
    exported = {r["collection_name"] for r in pq.read_table(f"{small}/source_collections.parquet").to_pylist()}
    lines = pq.read_table(f"{small}/raw_docs.parquet", columns=["collection", "doc"]).to_pylist()
    assert "orders" in found and set(found) <= exported
    assert all(r["ok"] and r["non_string_columns"] == [] for r in found.values())
    for name, row in found.items():
        view = spark.table(f"`{row['view_name']}`")
        assert row["view_name"] == name.replace("-", "_").replace(" ", "_")
        assert (view.count(), len(view.columns)) == (row["row_count"], row["column_count"])
        cells = [x for r in view.collect() for x in r]
        assert sum(x is None for x in cells) == row["total_nulls"]
    # one row per document on the simple route
    settings = [x for x in lines if x["collection"] == "app_settings" and isinstance(parsed(x["doc"]), dict)]
    assert found["app_settings"]["row_count"] == len(settings)


def parsed(line):
    try:
        return json.loads(line.strip())
    except ValueError:
        return None


def test_a_damaged_table_is_reported_and_gets_no_view(spark, scratch_dir):
    spark.range(50_000).selectExpr("id", "uuid() AS name").coalesce(1).write.parquet(f"{scratch_dir}/half broken.parquet")
    spark.range(3).write.parquet(f"{scratch_dir}/whole-one.parquet")
    file = next(Path(scratch_dir, "half broken.parquet").glob("part-*"))
    data = bytearray(file.read_bytes())
    data[1000:200_000] = bytes(199_000)  # the footer still reads, the data doesn't
    file.write_bytes(data)
    file.with_name(f".{file.name}.crc").write_bytes(b"")
    paths = find_tables(spark, scratch_dir)
    assert [*paths] == ["half broken.parquet", "whole-one.parquet"]
    rows = {r["view_name"]: r for r in register_tables(spark, paths, check=True).collect()}
    assert not rows["half_broken"]["ok"] and rows["half_broken"]["error"]
    assert rows["whole_one"]["ok"] and rows["whole_one"]["error"] is None
    assert {t.name for t in spark.catalog.listTables()} & {"half_broken", "whole_one"} == {"whole_one"}
    verified = {r["table_name"]: r for r in audit.verify_folder(spark, scratch_dir).collect()}
    assert not verified["half broken"]["ok"] and verified["half broken"]["row_count"] is None
    assert verified["whole-one"]["row_count"] == 3 and verified["whole-one"]["non_string_columns"] == ["id"]
