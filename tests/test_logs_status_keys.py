"""Log analytics, export status and key discovery on small inputs built here."""

import hashlib
from collections import Counter

import pytest

from docplane.operators import audit as A
from docplane.operators import keys as K
from docplane.operators import logs as L
from docplane.plans import relationships

# a made-up run log
LINES = [
    "2024-01-01 00:00:01,000 - stage1 - INFO - Starting Stage1 for collection: a",
    "2024-01-01 00:00:02,000 - stage1 - INFO - Completed Stage1 for collection: a - 1,200 records processed - 0.25 MB",
    "2024-01-01 00:00:03,000 - stage1 - WARNING - Collection 'z' not found in database",
    "2024-01-01 00:00:04,000 - stage1 - ERROR - Error in Stage1 for collection: b: bad value: 7",
    "2024-01-01 00:00:05,000 - stage1 - INFO - Stage1 processing complete: 1/3 collections successful",
    "   ",
    "Traceback (most recent call last):",
]


@pytest.fixture()
def log(spark):
    rows = [(i + 1, "logs/stage1.log", line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_no long, log_file string, line string")


def test_classes_counts_and_completion(log):
    classes = [r["class"] for r in L.classify(log).orderBy("line_no").collect()]
    assert classes == ["info", "info", "warning", "error", "info", "plain"]
    m = L.monitor(L.tail(log, 500)).first()
    assert (m.info, m.success, m.warning, m.error, m.complete) == (3, 1, 1, 1, True)
    assert L.tail(log, 2).count() == 2


def test_run_metrics_parse_messages(log):
    rows = {r.collection: r for r in L.run_metrics(log).collect()}
    assert rows["a"].starts == 1 and rows["a"].completions == 1 and rows["a"].last_records == 1200
    assert rows["a"].last_mb == 0.25 and rows["a"].last_error is None
    assert rows["b"].errors == 1 and rows["b"].last_error == "bad value: 7"


def test_carry_last_crosses_blocks(spark):
    # one start far before the error, in an earlier block
    rows = [(1, "f", "x - INFO - Starting Stage1 for collection: early"), (5_000_000, "f", "x - ERROR - boom"), (7, "g", "x - ERROR - none")]
    lines = spark.createDataFrame(rows, "line_no long, log_file string, line string")
    got = {r.line_no: (r.start_line_no, r.started_collection) for r in L.asof_last_start(lines, block=1000).collect()}
    assert got == {5_000_000: (1, "early"), 7: (None, None)}


def test_export_status(spark):
    catalog = spark.createDataFrame([("a",), ("b",), ("c",)], "collection_name string")
    files = spark.createDataFrame(
        [("a.parquet", 10, 5, 2), ("b_stage1_20240102_030405.parquet", 20, 7, 3), ("x.parquet", 30, 1, 1), ("y.parquet", 40, None, None)],
        "file_name string, size_bytes long, row_count long, column_count int",
    )
    assert [r.collection for r in A.missing_collections(catalog, files).collect()] == ["c"]
    assert [r.collection for r in A.extra_tables(catalog, files).collect()] == ["x", "y"]
    inv = {r.file_name: r for r in A.inventory(files).collect()}
    assert inv["b_stage1_20240102_030405.parquet"].stamp == "2024-01-02 03:04"
    assert inv["y.parquet"].rows == 0 and inv["TOTAL"].rows == 13
    s = A.completion_status(catalog, files).first()
    assert (s.source_count, s.processed_count, s.missing_count) == (3, 4, 1)
    assert round(s.completion_rate, 1) == 133.3 and round(s.matched_rate, 1) == 66.7


def oid(tag, key):
    return hashlib.md5(f"{tag}:{key}".encode()).hexdigest()[:24]


def test_relationship_edges(spark):
    ord_ = spark.createDataFrame([(oid("order", i), oid("customer", i % 3)) for i in range(6)], "_id string, buyer string")
    cust = spark.createDataFrame([(oid("customer", i), str(i % 2)) for i in range(3)], "_id string, nationId string")
    nat = spark.createDataFrame([("0", "A"), ("1", "B")], "_id string, name string")
    supp = spark.createDataFrame([(oid("supplier", i), str(i % 2)) for i in range(2)], "_id string, NationId string")
    tables = [("ord", ord_), ("cust", cust), ("nat", nat), ("supp", supp)]
    edges = {(r.from_table, r.from_column, r.to_table, r.to_column, r.relationship_type) for r in K.detect_relationships(tables).collect()}
    assert ("ord", "buyer", "cust", "_id", "foreign_key") in edges
    assert ("cust", "nationId", "nat", "_id", "foreign_key") in edges
    assert ("cust", "nationId", "supp", "NationId", "common_field") in edges
    assert ("supp", "NationId", "nat", "_id", "foreign_key") not in edges
    both = {(r.from_table, r.from_column, r.to_table) for r in K.foreign_keys(tables, both_ways=True).collect()}
    assert ("supp", "NationId", "nat") in both
    roles = {(r.table_name, r.column_name): r.role for r in K.roles(K.key_candidates(tables)).collect()}
    assert roles[("ord", "_id")] == "Primary Key, Reference Field"
    assert roles[("ord", "buyer")] == "Foreign Key" and roles[("nat", "name")] == "Regular Field"


def test_the_relationship_job_stores_its_counts(spark, small, scratch_dir):
    roles = relationships.relationship_summary(spark, small, scratch_dir).collect()
    stored = K.load_catalog(spark, scratch_dir)
    edges = [r.relationship_type for r in stored["edges"].collect()]
    summary = stored["summary"].first()
    assert (summary.edges, summary.foreign_key_edges, summary.common_field_edges) == (len(edges), edges.count("foreign_key"), edges.count("common_field"))
    primary = Counter(r.table_name for r in roles if "Primary Key" in r.role)
    assert {r.table_name: (r.columns, r.primary_keys) for r in stored["tables"].collect()} == {t: (n, primary[t]) for t, n in Counter(r.table_name for r in roles).items()}
    assert summary.tables == stored["tables"].count()
