"""Table exploration jobs: overview, preview, projection, search and column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docplane.operators import formats
from docplane.operators import profile as P
from docplane.plans.export import normalize_collection
from docplane.sources.storage import read_table

TABLES = ["order_docs", "customer_docs", "product_docs", "raw_docs", "run_log_lines", "source_collections", "export_files"]


def table_overview(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Rows, top-level columns and stored bytes of each table."""
    parts = []
    for name in tables or TABLES:
        df = read_table(spark, folder, name)
        files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        sizes = files.groupBy("p").agg(F.max("s").alias("s"), F.count(F.lit(1)).alias("n"))
        parts.append(
            sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"), F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"), "size_bytes"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` customers by ``_id``."""
    return P.preview(read_table(spark, folder, "customer_docs"), n, order_by="_id")


def project_columns(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Customers with the chosen columns (first ten by default, all for an empty choice)."""
    return P.project_columns(read_table(spark, folder, "customer_docs"), columns)


def search_rows(spark: SparkSession, folder: str, term: str = "ka|NONE") -> DataFrame:
    """Rows of the default customer projection where any string cell matches ``term``."""
    return P.search_rows(P.project_columns(read_table(spark, folder, "customer_docs")), term)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_profile(read_table(spark, folder, "order_docs"))


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    prof = P.column_profile(read_table(spark, folder, "order_docs"), approx=True)
    return prof.select("column", "type", "non_null", "null_count", "null_pct", "approx_distinct")


def type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.type_histogram(read_table(spark, folder, "order_docs"))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.numeric_summary(read_table(spark, folder, "order_docs"))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_values(read_table(spark, folder, "order_docs"))


def null_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_summary(read_table(spark, folder, "customer_docs"))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines repeating an earlier identical ``(collection, doc)``."""
    return P.duplicate_rows(read_table(spark, folder, "raw_docs").select("collection", "doc"))


def explore(df: DataFrame, term: str | None = None, columns: list[str] | None = None) -> dict[str, DataFrame]:
    """Every view of the explorer over one table, each a lazy DataFrame."""
    chosen = P.project_columns(df, columns)
    views = {
        "overview": P.table_shape(df, "table"),
        "preview": P.preview(df, 100),
        "profile": P.column_profile(df),
        "types": P.type_histogram(df),
        "numeric": P.numeric_summary(df),
        "top_values": P.top_values(df),
        "nulls": P.null_summary(df),
        "duplicates": P.duplicate_rows(df),
        "projection": chosen,
    }
    if term:
        views["search"] = P.search_rows(chosen, term)
    return views


def explore_table(spark: SparkSession, folder: str) -> DataFrame:
    """Explorer over every table, reported as one row per table and view with its row count."""
    rows = []
    for name in TABLES:
        for view, frame in explore(read_table(spark, folder, name), term="none").items():
            rows.append(frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.lit(view).alias("view"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def profile_normalized_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the exported orders table: NULL, blank-placeholder and distinct counts."""
    table = normalize_collection(spark, folder)
    cols = table.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"n{i}"), F.count_if(col == "").alias(f"e{i}"), F.count_distinct(col).alias(f"d{i}")]
    wide = table.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit("string").alias("type"),
                F.col(f"n{i}").cast("long").alias("non_null"),
                (F.col("__rows") - F.col(f"n{i}")).cast("long").alias("null_count"),
                F.col(f"e{i}").cast("long").alias("empty_count"),
                F.col(f"d{i}").cast("long").alias("distinct_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def value_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The formats of every text field of the typed collections, with counts and an example."""
    parts = [formats.value_formats(read_table(spark, folder, t), t) for t in ("order_docs", "customer_docs", "product_docs")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
