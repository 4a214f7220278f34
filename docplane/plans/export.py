"""Export jobs: collections to flat all-string Parquet tables.

Typed collections are the nested Parquet tables ``order_docs``,
``customer_docs`` and ``product_docs`` (collections ``orders``,
``customers`` and ``products``); every other collection is read from the JSON
dump lines in ``raw_docs``. Each job takes the folder holding those tables.
Exports go to the session's export folder (see
:mod:`docplane.sources.storage`), one ``{collection}.parquet`` per collection,
replacing any earlier copy; progress goes to the run log.
"""

from __future__ import annotations

import concurrent.futures as cf
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docplane.operators import documents as D
from docplane.operators.column_types import infer_types, typed
from docplane.operators.flatten import encode_scalar_arrays as encode_arrays
from docplane.operators.flatten import export_simple as simple_route
from docplane.operators.flatten import flatten_objects as flatten_struct_fields
from docplane.operators.flatten import flatten_wide
from docplane.operators.normalize import (
    CollectionError,
    Route,
    denormalize_documents,
    denormalize_typed,
    kept_elements,
    normalize_documents,
    normalize_typed,
    path_catalog,
    route_documents,
    simple_documents,
)
from docplane.sources.storage import RunLog, copy_files, export_dir, publish, read_table, run_dir, shared_dir, stored_size_bytes, table_path

TYPED = {"orders": "order_docs", "customers": "customer_docs", "products": "product_docs"}
RESULT_SCHEMA = "collection string, ok boolean, rows bigint, error string"


@dataclass
class Exported:
    collection: str
    ok: bool
    rows: int | None
    size_mb: float | None
    error: str | None
    path: str | None
    #: False for a collection known to have no documents
    documents: bool = True


def write_export(spark: SparkSession, table: DataFrame, collection: str, folder: str, keep: bool = False) -> tuple[str, int, float]:
    """Write one export, replacing an earlier copy; rows come from an observation, not a second pass.

    Returns where to read it, its rows and MiB. With ``keep`` that is a copy of this run's
    own, which stays as it is when another export replaces the table.
    """
    path, staged = table_path(folder, collection), f"{folder.rstrip('/')}/_new/{uuid.uuid4().hex}"
    own = table_path(run_dir(spark, "exported"), collection) if keep else staged
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    table.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(own)
    rows, size = int(obs.get["rows"]), stored_size_bytes(spark, own)
    if keep:
        spark.read.schema(table.schema).parquet(own).write.parquet(staged)
    publish(spark, staged, path)
    return own if keep else path, rows, size / 1048576.0


def write_empty(spark: SparkSession, empty: str, collection: str, folder: str) -> tuple[str, int, float]:
    """Like :func:`write_export` for a collection without documents: its table is a copy of the stored table ``empty``."""
    path, staged = table_path(folder, collection), f"{folder.rstrip('/')}/_new/{uuid.uuid4().hex}"
    copy_files(spark, empty, staged)
    size = stored_size_bytes(spark, staged)
    publish(spark, staged, path)
    return path, 0, size / 1048576.0


def _log_route(log: RunLog, route: Route) -> None:
    if route.sample_size:
        pct = 100.0 * route.nested_count / route.sample_size
        log.info(f"Sampled {route.sample_size} documents, {pct:.1f}% of them nested")


def export_table(spark: SparkSession, collection: str, build, folder: str, log: RunLog, keep: bool = False, empty: str | None = None) -> Exported:
    """Run one collection's export; a failure is logged and reported, never raised.

    For a collection known to have no documents, ``empty`` is a stored table without rows.
    """
    log.info(f"Export of {collection} begins")
    log.stage_start(collection)
    try:
        if empty:
            path, rows, size_mb = write_empty(spark, empty, collection, folder)
        else:
            table, route = build()
            _log_route(log, route)
            path, rows, size_mb = write_export(spark, table, collection, folder, keep)
        log.stage_complete(collection, rows, size_mb)
        return Exported(collection, True, rows, size_mb, None, path, not empty)
    except Exception as exc:  # one collection's failure must not stop the others
        message = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
        log.stage_error(collection, message)
        return Exported(collection, False, None, None, message, None)


def stage_dump_lines(spark: SparkSession, raw: DataFrame) -> tuple[str, str]:
    """Split dump lines once into documents (partitioned by collection) and a quarantine table.

    Both are written to the shared folder, which cuts the lineage and lets
    each collection's export read only its own partition.
    """
    base = run_dir(spark, "staged")
    docs_path, bad_path = f"{base}/documents", f"{base}/quarantine"
    parsed = D.parse_lines(raw)
    parsed.filter("is_doc").select("line_id", "collection", "source_file", "text").write.partitionBy("collection").parquet(docs_path)
    parsed.filter("not is_doc").select("line_id", "collection", "source_file", F.col("doc").alias("line")).write.parquet(bad_path)
    return docs_path, bad_path


def staged_documents(spark: SparkSession, docs_path: str, collection: str) -> DataFrame:
    staged = spark.read.parquet(docs_path).filter(F.col("collection") == collection)
    return staged.withColumn("v", F.parse_json(F.col("text")))


def dump_documents(spark: SparkSession, folder: str, collection: str, log: RunLog) -> DataFrame:
    """Parsed document lines of one collection, straight from ``raw_docs``.

    Its other lines go to a quarantine table, whose path the run log names.
    """
    raw = read_table(spark, folder, "raw_docs").filter(F.col("collection") == collection)
    path = f"{run_dir(spark, 'quarantine')}/lines"
    D.quarantine(raw).select("line_id", "collection", "source_file", F.col("doc").alias("line"), "reason").write.parquet(path)
    log.info(f"Lines of {collection} that are not documents: {path}")
    return D.documents(raw)


# ------------------------------------------------------------------ jobs


def normalize_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Export the orders collection through the nested route and return the written table."""
    return export_documents(spark, read_table(spark, folder, TYPED["orders"]), "orders")


def export_documents(spark: SparkSession, docs: DataFrame, collection: str) -> DataFrame:
    """Export typed documents as the flat table ``collection``, replacing an earlier one, and return it."""
    log = RunLog()
    out = export_dir(spark)
    result = export_table(spark, collection, lambda: normalize_typed(docs, order_by="_id"), out, log, keep=True)
    log.store(spark, f"{shared_dir(spark)}/docplane-logs")
    if not result.ok:
        raise CollectionError(result.error)
    return spark.read.parquet(result.path)


def typed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export orders, infer each column's type from all its values and write the typed table; returns the types."""
    table = normalize_collection(spark, folder)
    types = infer_types(table).collect()
    write_export(spark, typed(table, {r["column"]: r["type"] for r in types}), "orders_typed", export_dir(spark))
    return spark.createDataFrame(types, "column string, type string, filled bigint, blank bigint")


def normalize_settings_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``app_settings`` from its dump lines through the simple route."""
    log = RunLog()
    out = export_dir(spark)
    docs = dump_documents(spark, folder, "app_settings", log)

    def build():
        route = route_documents(docs)
        return simple_documents(docs), route

    result = export_table(spark, "app_settings", build, out, log, keep=True)
    log.store(spark, f"{shared_dir(spark)}/docplane-logs")
    if not result.ok:
        raise CollectionError(result.error)
    return spark.read.parquet(result.path)


def normalize_raw_collection(spark: SparkSession, folder: str, collection: str = "support_tickets") -> DataFrame:
    """Export one dump collection (routing, flattening and denormalization decided by its data)."""
    log = RunLog()
    out = export_dir(spark)
    docs = dump_documents(spark, folder, collection, log)
    result = export_table(spark, collection, lambda: normalize_documents(docs), out, log, keep=True)
    log.store(spark, f"{shared_dir(spark)}/docplane-logs")
    if not result.ok:
        raise CollectionError(result.error)
    return spark.read.parquet(result.path)


def export_many(spark: SparkSession, folder: str, names: list[str] | None = None, parallel: int = 4, out: str | None = None) -> list[Exported]:
    """Export every catalog collection (or the named ones) into ``out``, a few Spark jobs at a time.

    A catalog may list thousands of collections without documents. One look at all dump
    lines finds them, and they take no Spark job each.
    """
    log = RunLog()
    out = out or export_dir(spark)
    if names is None:
        names = [r[0] for r in read_table(spark, folder, "source_collections").select("collection_name").collect()]
    log.info(f"The catalog lists {len(names)} collections")
    docs_path, _ = stage_dump_lines(spark, read_table(spark, folder, "raw_docs"))
    held = {r[0] for r in spark.read.schema("collection string").parquet(docs_path).distinct().collect()} | TYPED.keys()
    empty = f"{run_dir(spark, 'empty-export')}/table"
    spark.createDataFrame([], "_id string").write.parquet(empty)

    def build_for(name: str):
        if name in TYPED:
            return lambda: normalize_typed(read_table(spark, folder, TYPED[name]), order_by="_id")
        return lambda: normalize_documents(staged_documents(spark, docs_path, name))

    with cf.ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(export_table, spark, n, build_for(n), out, log, empty=None if n in held else empty) for n in names]
        results = [f.result() for f in futures]
    ok = sum(1 for r in results if r.ok)
    log.info(f"Stage1 processing complete: {ok}/{len(results)} collections successful")
    log.store(spark, f"{shared_dir(spark)}/docplane-logs")
    return results


def normalize_many(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalog collection: whether its export succeeded and how many rows it wrote."""
    results = export_many(spark, folder)
    rows = [(r.collection, r.ok, r.rows, r.error) for r in results]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def summarize_run(results: DataFrame) -> DataFrame:
    """Totals, successes, failures, success rate and sorted failed names of an export run."""
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ok")).alias("successful"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.sort_array(F.collect_list(F.when(~F.col("ok"), F.col("collection")))).alias("failed_names"),
    ).select(
        "total",
        "successful",
        "failed",
        F.when(F.col("total") > 0, 100.0 * F.col("successful") / F.col("total")).alias("success_rate"),
        "failed_names",
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_run(normalize_many(spark, folder))


def write_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers through the simple route as table ``customers``; report rows and MiB."""
    log = RunLog()
    out = export_dir(spark)
    docs = read_table(spark, folder, TYPED["customers"])
    path, rows, size_mb = write_export(spark, simple_route(docs), "customers", out)
    log.stage_complete("customers", rows, size_mb)
    log.store(spark, f"{shared_dir(spark)}/docplane-logs")
    return spark.createDataFrame([("customers", rows, size_mb)], "collection string, rows bigint, size_mb double")


def export_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Customers through the simple route: scalars as text, containers as Python literals."""
    return simple_route(read_table(spark, folder, TYPED["customers"]))


def stringify(spark: SparkSession, folder: str) -> DataFrame:
    """Orders' top-level scalars and flags as exporter text."""
    docs = read_table(spark, folder, TYPED["orders"])
    scalars = [f.name for f in docs.schema.fields if not f.dataType.typeName() in ("struct", "array", "map")]
    flat = flatten_struct_fields(docs.select(*scalars, "flags"))
    return flat


def flatten_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their nested objects flattened into underscore-joined columns."""
    return flatten_struct_fields(read_table(spark, folder, TYPED["customers"]))


def flatten_object_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Orders' payments spread into numbered columns, one set per array position."""
    docs = read_table(spark, folder, TYPED["orders"]).select("_id", "payments")
    return flatten_wide(docs)


def encode_scalar_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Orders' notes as one JSON text value each."""
    return encode_arrays(read_table(spark, folder, TYPED["orders"]), ["notes"])


def order_lines_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Exported item rows per order status, an order without kept items counting once.

    Each order contributes ``max(1, kept items)`` rows to the export; that is
    computed inside the row, so one partially aggregated ``groupBy`` does the
    rest and no item row is materialized.
    """
    docs = read_table(spark, folder, TYPED["orders"])
    per_order = docs.select(F.col("status"), F.greatest(kept_elements(docs, "items"), F.lit(1)).alias("n"))
    return per_order.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), F.sum("n").cast("long").alias("line_rows"))


__all__ = [
    "normalize_collection",
    "normalize_settings_dump",
    "normalize_raw_collection",
    "typed_export",
    "normalize_many",
    "run_summary",
    "write_collection",
    "export_simple",
    "stringify",
    "flatten_objects",
    "flatten_object_arrays",
    "encode_scalar_arrays",
    "order_lines_by_status",
    "denormalize_documents",
    "path_catalog",
]
