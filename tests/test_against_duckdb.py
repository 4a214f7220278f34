"""Jobs compared with independent DuckDB statements of their results."""

import datetime
import decimal
import math

import duckdb
import pytest

from docplane.plans import audit, logs, profiling, sql
from docplane.plans.duckdb import statement

TABLES = ["order_docs", "customer_docs", "product_docs", "raw_docs", "run_log_lines", "source_collections", "export_files"]

CASES = [
    (sql.sql_count, "dump_line_count"),
    (sql.sql_group_count, "orders_per_status"),
    (sql.sql_inner_join, "orders_with_customers"),
    (sql.sql_union_counts, "row_count_per_table"),
    (sql.sql_outer_joins, "customer_ids_on_either_side"),
    (sql.sql_semi_anti, "customers_with_orders_and_orphan_orders"),
    (sql.sql_range_join, "orders_before_customer_created"),
    (sql.sql_set_ops, "dump_and_catalog_collection_sets"),
    (sql.sql_subqueries, "busy_customers_with_large_orders"),
    (sql.sql_predicates, "filtered_orders_with_bands"),
    (sql.sql_aggregates, "order_stats_per_currency"),
    (sql.sql_grouping_sets, "order_rollup_by_currency_status"),
    (sql.sql_windows, "order_history_per_customer"),
    (sql.sql_top_k, "orders_ranked_11_to_30_by_total"),
    (sql.sql_scalar_functions, "derived_order_values"),
    (sql.orders_per_customer_tier, "orders_per_customer_tier"),
    (sql.sql_asof_join, "last_start_before_each_error"),
    (sql.sql_json_arrays, "review_ratings_votes_images"),
    (audit.missing_collections, "catalog_collections_without_export"),
    (audit.extra_tables, "exports_without_catalog_collection"),
    (audit.completion_status, "export_completion"),
    (logs.log_tail, "main_log_tail"),
    (logs.log_counts, "main_log_tail_marker_counts"),
    (logs.log_completion, "main_log_tail_completed"),
    (profiling.duplicate_rows, "repeated_dump_documents"),
    (profiling.null_summary, "customer_null_cells"),
    (profiling.numeric_summary, "order_total_summary"),
    (profiling.top_values, "frequent_order_values"),
]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(r):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job, name", CASES, ids=[c[1] for c in CASES])
def test_job_equals_duckdb_statement(spark, folder, job, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = job(spark, folder)
    rel = con.sql(statement(name))
    assert got.columns == rel.columns
    mine = sorted((tuple(norm(r[c]) for c in got.columns) for r in got.collect()), key=key)
    theirs = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=key)
    assert len(mine) == len(theirs)
    for a, b in zip(mine, theirs):
        assert close(a, b), (a, b)
