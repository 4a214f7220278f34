"""Catalogs that list many collections without documents, and profiles of wide tables."""

import datetime

from docplane.operators import keys
from docplane.operators.profile import column_profile
from docplane.plans import audit, export


def _folder(spark, scratch_dir, n_empty):
    folder, when = f"{scratch_dir}/{n_empty}", datetime.datetime(2025, 1, 1)
    names = ["notes", *(f"nothing here {i}" for i in range(n_empty))]
    spark.createDataFrame([(n, "db", when, False) for n in names], "collection_name string, database string, created_at timestamp, is_capped boolean").write.parquet(f"{folder}/source_collections.parquet")
    lines = [(1, "notes", "a.jsonl", '{"_id": "x", "n": 1.5}', when), (2, "notes", "a.jsonl", "[1]", when)]
    spark.createDataFrame(lines, "line_id long, collection string, source_file string, doc string, dumped_at timestamp").write.parquet(f"{folder}/raw_docs.parquet")
    return folder


def test_collections_without_documents_take_no_jobs(spark, scratch_dir):
    def jobs(folder):
        before = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        results = export.export_many(spark, folder, out=f"{folder}/out")
        return results, len(set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before)

    few, many = (jobs(_folder(spark, scratch_dir, n)) for n in (1, 12))
    assert few[1] == many[1]
    assert {r.collection: (r.ok, r.rows, r.error) for r in many[0]} == {"notes": (True, 1, None)} | {f"nothing here {i}": (True, 0, None) for i in range(12)}
    found = {r.table_name: r for r in audit.verify_folder(spark, f"{scratch_dir}/12/out").collect()}
    assert len(found) == 13 and all(r.ok and r.non_string_columns == [] for r in found.values())
    assert (found["nothing here 3"].row_count, found["nothing here 3"].column_count, found["nothing here 3"].view_name) == (0, 1, "nothing_here_3")
    assert spark.table("nothing_here_3").columns == ["_id"]


def test_tables_known_to_be_empty_have_the_same_structure(spark):
    tables = [("a", spark.createDataFrame([("1", "x")], "_id string, owner_id string")), ("b", spark.createDataFrame([], "_id string"))]
    read, known = (sorted(map(tuple, keys.table_structure(tables, empty=e).collect())) for e in (frozenset(), frozenset("b")))
    assert read == known and len(read) == 3


def test_distinct_counts_hold_one_column_at_a_time(spark):
    table = spark.createDataFrame([(1, "a", float("nan")), (1, None, 2.0), (2, "b", 2.0)], "x int, y string, z double")
    profile = column_profile(table)
    assert "Expand" not in profile._jdf.queryExecution().toString()
    assert [(r.column, r.non_null, r.distinct_count) for r in profile.orderBy("position").collect()] == [("x", 3, 2), ("y", 2, 2), ("z", 2, 1)]
