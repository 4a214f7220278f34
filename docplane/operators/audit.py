"""Verification of exported tables and reconciliation with the source catalog.

Export file names are ``{collection}.parquet`` or, from older runs,
``{collection}_stage1_{yyyyMMdd_HHmmss}.parquet``. The inventory, missing and
extra collections and completion figures are joins and aggregates over the
folder listing and the catalog, both small reference tables; the verifier
scans each table once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.operators.profile import is_missing

LEGACY_MARK = "_stage1_"


def collection_of(file_name: Column) -> Column:
    """Collection an export file belongs to: text before the first ``_stage1_``, else the name without ``.parquet``."""
    legacy = F.instr(file_name, LEGACY_MARK) > 0
    return F.when(legacy, F.substring_index(file_name, LEGACY_MARK, 1)).otherwise(
        F.regexp_replace(file_name, r"\.parquet$", "")
    )


def stamp_of(file_name: Column) -> Column:
    """Legacy time stamp: ``yyyy-MM-dd HH:mm`` when it reads as ``yyyyMMdd_HHmmss``, raw text if not, ``Unknown`` when absent."""
    legacy = F.instr(file_name, LEGACY_MARK) > 0
    after = F.regexp_replace(F.substring(file_name, F.instr(file_name, LEGACY_MARK) + len(LEGACY_MARK), 100000), r"\.parquet$", "")
    ts = F.try_to_timestamp(after, F.lit("yyyyMMdd_HHmmss"))
    nice = F.when(after.rlike(r"^[0-9]{8}_[0-9]{6}$") & ts.isNotNull(), F.date_format(ts, "yyyy-MM-dd HH:mm"))
    return F.when(legacy, F.coalesce(nice, after)).otherwise(F.lit("Unknown"))


def inventory(files: DataFrame) -> DataFrame:
    """One row per export file plus a ``TOTAL`` row (``rollup`` over the file name)."""
    readable = F.col("row_count").isNotNull()
    per_file = files.select(
        F.col("file_name"),
        collection_of(F.col("file_name")).alias("collection"),
        stamp_of(F.col("file_name")).alias("stamp"),
        readable.alias("readable"),
        F.when(readable, F.col("row_count")).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.when(readable, F.col("column_count")).otherwise(F.lit(0)).cast("int").alias("columns"),
        F.when(readable, F.col("size_bytes") / 1048576.0).otherwise(F.lit(0.0)).alias("size_mb"),
    )
    total = per_file.agg(
        F.lit("TOTAL").alias("file_name"),
        F.lit(None).cast("string").alias("collection"),
        F.lit(None).cast("string").alias("stamp"),
        F.lit(None).cast("boolean").alias("readable"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(None).cast("int").alias("columns"),
        F.coalesce(F.sum("size_mb"), F.lit(0.0)).alias("size_mb"),
    )
    return per_file.unionByName(total)


def exported_collections(files: DataFrame) -> DataFrame:
    return files.select(collection_of(F.col("file_name")).alias("collection")).distinct()


def missing_collections(catalog: DataFrame, files: DataFrame, name_col: str = "collection_name") -> DataFrame:
    """Catalog collections with no export file, sorted by code point."""
    names = catalog.select(F.col(name_col).alias("collection")).distinct()
    return names.join(exported_collections(files), "collection", "left_anti").orderBy(F.col("collection").cast("binary"))


def extra_tables(catalog: DataFrame, files: DataFrame, name_col: str = "collection_name") -> DataFrame:
    """Collections parsed from export files that the catalog does not list, sorted by code point."""
    names = catalog.select(F.col(name_col).alias("collection")).distinct()
    return exported_collections(files).join(names, "collection", "left_anti").orderBy(F.col("collection").cast("binary"))


def completion_status(catalog: DataFrame, files: DataFrame, name_col: str = "collection_name") -> DataFrame:
    """Source, processed and missing counts, totals, completion and matched rates."""
    names = catalog.select(F.col(name_col).alias("collection")).distinct().withColumn("in_catalog", F.lit(True))
    done = exported_collections(files).withColumn("exported", F.lit(True))
    both = names.join(done, "collection", "full_outer").select(
        "in_catalog", "exported", F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("size_mb")
    )
    file_rows = inventory(files).filter(F.col("file_name") != "TOTAL").select(
        F.lit(None).cast("boolean").alias("in_catalog"), F.lit(None).cast("boolean").alias("exported"), "rows", "size_mb"
    )
    counts = both.unionByName(file_rows).agg(
        F.count_if(F.col("in_catalog")).alias("source_count"),
        F.count_if(F.col("exported")).alias("processed_count"),
        F.count_if(F.col("in_catalog") & F.col("exported").isNull()).alias("missing_count"),
        F.count_if(F.col("in_catalog") & F.col("exported")).alias("matched"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("size_mb"), F.lit(0.0)).alias("total_size_mb"),
    )
    src = F.col("source_count")
    return counts.select(
        F.col("source_count").cast("long"),
        F.col("processed_count").cast("long"),
        F.col("missing_count").cast("long"),
        "total_rows",
        "total_size_mb",
        F.when(src > 0, 100.0 * F.col("processed_count") / src).alias("completion_rate"),
        F.when(src > 0, 100.0 * F.col("matched") / src).alias("matched_rate"),
    )


def verify_frame(df: DataFrame, table_name: str) -> DataFrame:
    """Shape and warnings of one readable table, from one scan."""
    fields = df.schema.fields
    non_string = [f.name for f in fields if not isinstance(f.dataType, T.StringType)]
    numbered = [f.name for f in fields if "_" in f.name and re.search(r"[0-9]", f.name)]
    nulls = [F.count_if(is_missing(f.name, f.dataType)) for f in fields]
    total = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    return df.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("total_nulls")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(True).alias("ok"),
        F.col("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in non_string]).cast("array<string>").alias("non_string_columns"),
        F.array(*[F.lit(n) for n in numbered]).cast("array<string>").alias("numbered_columns"),
        F.col("total_nulls"),
    )


VERIFY_SCHEMA = (
    "table_name string, ok boolean, row_count bigint, column_count int, "
    "non_string_columns array<string>, numbered_columns array<string>, total_nulls bigint"
)


def verification_summary(results: DataFrame) -> DataFrame:
    """Total tables, successes, failures and success rate of a verification run."""
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ok")).alias("successful"),
        F.count_if(~F.col("ok")).alias("failed"),
    ).select(
        "total",
        "successful",
        "failed",
        F.when(F.col("total") > 0, 100.0 * F.col("successful") / F.col("total")).alias("success_rate"),
    )
