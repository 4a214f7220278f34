"""Verification and status jobs: are the exports readable, complete and consistent?"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docplane.operators import audit as A
from docplane.operators import logs as L
from docplane.operators.profile import null_report as null_report_of
from docplane.plans.export import export_many
from docplane.sources.storage import read_table, run_dir, stored, table_path
from docplane.sources.tables import find_tables, register_tables, view_name

TABLES = ["order_docs", "customer_docs", "product_docs", "raw_docs", "run_log_lines", "source_collections", "export_files"]


def verify_path(spark: SparkSession, path: str, name: str) -> tuple[Row, DataFrame | None]:
    """Verification row of one table, and the table; an unreadable table gives ``ok`` false."""
    try:
        table = spark.read.parquet(path)
        return A.verify_frame(table, name).first(), table
    except Exception:  # unreadable, maybe in one damaged file only: reported, not raised
        return Row(table_name=name, ok=False, row_count=None, column_count=None, non_string_columns=None, numbered_columns=None, total_nulls=None), None


def verify_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.createDataFrame([verify_path(spark, table_path(folder, name), name)[0]], A.VERIFY_SCHEMA)


def verify_folder(spark: SparkSession, folder: str, parallel: int = 16) -> DataFrame:
    """Find the tables that lie in ``folder``, verify each and register the readable ones as views.

    One row per table, several tables at a time, as most are small. The summary (tables, successes, failures
    and success rate) is logged and stored.
    """
    paths = find_tables(spark, folder)
    names = [n.removesuffix(".parquet") for n in paths]
    with ThreadPoolExecutor(max(1, parallel)) as pool:
        checked = list(pool.map(lambda path, name: verify_path(spark, path, name), paths.values(), names))
    rows = [row for row, _ in checked]
    register_tables(spark, {n: table for n, (row, table) in zip(paths, checked, strict=True) if row["ok"]})
    results = [(row["table_name"], view_name(row["table_name"]), *tuple(row)[1:]) for row in rows]
    out = spark.createDataFrame(results, A.VERIFY_SCHEMA.replace("ok boolean", "view_name string, ok boolean"))
    log_summary(out)
    return out


def export_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Export every catalog collection into a new folder, then verify and register the tables found there."""
    exports = run_dir(spark, "verified-exports")
    export_many(spark, folder, out=exports)
    return verify_folder(spark, exports)


def log_summary(results: DataFrame) -> None:
    summary = stored(A.verification_summary(results), "verification-summary")
    logging.getLogger(__name__).info("verification summary: %s", summary.first().asDict())


def verify_table(spark: SparkSession, folder: str) -> DataFrame:
    return verify_one(spark, folder, "order_docs")


def verify_all(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """One verification row per table; totals and success rate are logged and stored."""
    parts = [verify_one(spark, folder, t) for t in tables or TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    log_summary(out)
    return out


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    return null_report_of(read_table(spark, folder, "order_docs"))


def _catalog_and_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "source_collections"), read_table(spark, folder, "export_files")


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return A.inventory(read_table(spark, folder, "export_files"))


def missing_collections(spark: SparkSession, folder: str) -> DataFrame:
    return A.missing_collections(*_catalog_and_files(spark, folder))


def extra_tables(spark: SparkSession, folder: str) -> DataFrame:
    return A.extra_tables(*_catalog_and_files(spark, folder))


def completion_status(spark: SparkSession, folder: str) -> DataFrame:
    return A.completion_status(*_catalog_and_files(spark, folder))


def export_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Completion figures with the sorted names of missing and extra collections, in one row."""
    catalog, files = _catalog_and_files(spark, folder)
    status = A.completion_status(catalog, files)
    names = A.missing_collections(catalog, files).select(F.lit("missing").alias("kind"), "collection").unionByName(
        A.extra_tables(catalog, files).select(F.lit("extra").alias("kind"), "collection")
    )
    lists = names.agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == "missing", F.col("collection")))).alias("missing"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "extra", F.col("collection")))).alias("extra"),
    )
    # both sides are single-row aggregates; a constant key joins them
    return status.withColumn("__k", F.lit(1)).join(lists.withColumn("__k", F.lit(1)), "__k").drop("__k")


def log_export_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection with a completion line: last logged row count against its export's rows."""
    metrics = L.run_metrics(read_table(spark, folder, "run_log_lines")).filter(F.col("completions") > 0)
    files = read_table(spark, folder, "export_files").select(
        F.regexp_replace("file_name", r"\.parquet$", "").alias("collection"),
        F.col("row_count").alias("export_rows"),
        F.col("file_name"),
    ).filter(F.col("file_name").endswith(".parquet"))
    joined = metrics.select("collection", F.col("last_records").alias("logged_rows")).join(files, "collection", "left")
    return joined.select(
        "collection",
        "logged_rows",
        "export_rows",
        F.coalesce(F.col("logged_rows") == F.col("export_rows"), F.lit(False)).alias("match"),
    )
