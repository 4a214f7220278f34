"""Key and relationship jobs over the typed collections, and over exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docplane.operators import integrity
from docplane.operators import keys as K
from docplane.sources.storage import read_table, run_dir, stored

ORDER = ["order_docs", "customer_docs", "product_docs"]


def _tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[tuple[str, DataFrame]]:
    """Readable tables in the given order; unreadable ones are skipped."""
    out = []
    for name in names or ORDER:
        try:
            out.append((name, read_table(spark, folder, name)))
        except Exception:  # a table that cannot be read takes no part
            continue
    return out


def objectid_columns(spark: SparkSession, folder: str) -> DataFrame:
    return K.objectid_columns(_tables(spark, folder))


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return K.key_candidates(_tables(spark, folder))


def table_structure(spark: SparkSession, folder: str) -> DataFrame:
    return K.table_structure(_tables(spark, folder))


def foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.foreign_keys(_tables(spark, folder))


def reference_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Matched references and orphans of each reference field and target; the orphan values are stored."""
    tables = _tables(spark, folder)
    fields = K.key_candidates(tables).where("is_candidate AND column_name <> '_id'").select("table_name", "column_name").collect()
    found = integrity.reference_integrity(tables, [tuple(r) for r in fields])
    stored(found.orphans, "orphan-values")
    return found.report


def common_fields(spark: SparkSession, folder: str) -> DataFrame:
    return K.common_fields(_tables(spark, folder))


def detect_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return K.detect_relationships(_tables(spark, folder))


def relationship_summary(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Role of each column; ``store`` also gets the counts per table, and of tables and edges."""
    store = store or run_dir(spark, "catalog")
    generate_catalog(spark, _tables(spark, folder), store)
    return K.load_catalog(spark, store)["roles"].drop("generated_at")


def generate_catalog(spark: SparkSession, tables: list[tuple[str, DataFrame]], folder: str, empty: frozenset[str] = frozenset()) -> DataFrame:
    """Profile, flag, find edges, summarise and store; return the edges as stored.

    The tables named in ``empty`` have no rows: they are in the catalog but share no values.
    """
    filled = [(name, df) for name, df in tables if name not in empty] or tables[:1]
    cands = K.key_candidates(tables, K.objectid_columns(filled)).cache()
    structure = K.table_structure(tables, cands, empty)
    edges = K.detect_relationships(filled, cands)
    K.save_catalog(spark, folder, structure, edges, cands)
    cands.unpersist()
    return K.load_catalog(spark, folder)["edges"].drop("generated_at")


def schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store the discovered catalog, then reload the column catalog from the store alone."""
    store = run_dir(spark, "catalog")
    generate_catalog(spark, _tables(spark, folder), store)
    return K.load_catalog(spark, store)["columns"]


def erd_generation(spark: SparkSession, folder: str) -> DataFrame:
    """The whole relationship job; returns the edges."""
    return generate_catalog(spark, _tables(spark, folder), run_dir(spark, "catalog"))


def relationships_of_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export every collection, then discover keys and relationships between the exported tables."""
    from docplane.plans.export import export_many

    # a folder of its own: other exports would replace the tables while they are compared
    results = export_many(spark, folder, out=run_dir(spark, "compared-exports"))
    nothing = spark.createDataFrame([], "_id string")
    tables = []
    for r in sorted((r for r in results if r.ok), key=lambda r: r.collection):
        tables.append((r.collection, spark.read.parquet(r.path) if r.documents else nothing))
    if not tables:
        return spark.createDataFrame([], K.EDGE_SCHEMA)
    return generate_catalog(spark, tables, run_dir(spark, "catalog"), frozenset(r.collection for r in results if r.ok and not r.documents))
