"""Key and relationship discovery between tables.

* Primary key: a column named exactly ``_id``.
* Reference field: a name ending in ``_id``, ``Id``, ``Ref`` or ``Reference``.
* Object-id column: a string column (not ``_id``) where more than half of the
  non-null values are 24 hex characters.
* Foreign-key edge: a candidate column of an earlier table shares a value
  with the ``_id`` of a later table (confidence ``high``).
* Common-field edge: same name ignoring case (not ``_id``) in two tables that
  share a non-null value (confidence ``medium``).

Values compare as exporter text. However many tables there are, edges come
from two joins over one deduplicated ``(table, column, value)`` relation, so
a popular value appears once per column and cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.functions.text import quote, scalar_text
from docplane.operators.profile import column_profile

OBJECT_ID = r"^[0-9a-fA-F]{24}$"
REFERENCE_ENDINGS = ("_id", "Id", "Ref", "Reference")
EDGE_SCHEMA = (
    "from_table string, from_column string, to_table string, to_column string, "
    "relationship_type string, confidence string, overlap bigint"
)

COMPARABLE = (
    T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DecimalType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType,
)


def is_reference_name(name: str) -> bool:
    return name.endswith(REFERENCE_ENDINGS)


def objectid_columns(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per string column other than ``_id``: non-null count, object-id-like count and the flag."""
    parts = []
    for name, df in tables:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "_id"]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            col = F.col(f"`{c}`")
            aggs += [F.count(col).alias(f"n{i}"), F.count_if(col.rlike(OBJECT_ID)).alias(f"m{i}")]
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("long").alias("non_null"),
                    F.col(f"m{i}").cast("long").alias("match_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    spark = tables[0][1].sparkSession
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, non_null bigint, match_count bigint, is_foreign_key boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_foreign_key", 2 * F.col("match_count") > F.col("non_null"))


def key_candidates(tables: list[tuple[str, DataFrame]], oid: DataFrame | None = None) -> DataFrame:
    """Per top-level column: primary key, reference field, object-id flag and candidate flag."""
    spark = tables[0][1].sparkSession
    rows = []
    for name, df in tables:
        for f in df.schema.fields:
            rows.append((name, f.name, f.name == "_id", is_reference_name(f.name)))
    names = spark.createDataFrame(rows, "table_name string, column_name string, is_primary_key boolean, is_reference_field boolean")
    if oid is None:
        oid = objectid_columns(tables)
    flags = oid.select("table_name", "column_name", "is_foreign_key")
    out = names.join(flags, ["table_name", "column_name"], "left").withColumn(
        "is_foreign_key", F.coalesce(F.col("is_foreign_key"), F.lit(False))
    )
    return out.select(
        "table_name",
        "column_name",
        "is_primary_key",
        "is_reference_field",
        "is_foreign_key",
        (F.col("is_foreign_key") | F.col("is_reference_field")).alias("is_candidate"),
    )


def table_structure(tables: list[tuple[str, DataFrame]], candidates: DataFrame | None = None, empty: frozenset[str] = frozenset()) -> DataFrame:
    """Per top-level column of every table: type, rows, distinct and NULL counts and key flags.

    The tables named in ``empty`` are known to have no rows and are not read.
    """
    if candidates is None:
        candidates = key_candidates(tables)
    spark = tables[0][1].sparkSession
    rows = [(name, f.name, f.dataType.simpleString(), 0, 0, 0, i + 1) for name, df in tables if name in empty for i, f in enumerate(df.schema.fields)]
    known = "table_name string, column_name string, column_type string, row_count bigint, distinct_count bigint, null_count bigint, position int"
    parts = [spark.createDataFrame(rows, known)] if rows else []
    for name, df in tables:
        if name in empty:
            continue
        prof = column_profile(df)
        parts.append(
            prof.select(
                F.lit(name).alias("table_name"),
                F.col("column").alias("column_name"),
                F.col("type").alias("column_type"),
                (F.col("non_null") + F.col("null_count")).alias("row_count"),
                F.col("distinct_count"),
                F.col("null_count"),
                F.col("position"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    flags = candidates.select("table_name", "column_name", "is_primary_key", "is_foreign_key", "is_reference_field")
    return out.join(flags, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "column_type", "row_count", "distinct_count", "null_count",
        "is_primary_key", "is_foreign_key", "is_reference_field",
    )


def _values(df: DataFrame, table: str, pos: int, columns: list[str]) -> DataFrame:
    """Distinct non-null ``(pos, table, column, value)`` of the chosen columns, values as text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.expr(scalar_text(quote(c), types[c])).alias("value")) for c in columns]
    )
    return (
        df.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .select(F.lit(pos).alias("pos"), F.lit(table).alias("table"), "column", "value")
        .distinct()
    )


def _comparable(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, COMPARABLE)]


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_keys(tables: list[tuple[str, DataFrame]], candidates: DataFrame | None = None, both_ways: bool = False) -> DataFrame:
    """Foreign-key edges: candidate values of an earlier table found among a later table's ``_id``.

    Every value is tested, not a sample. ``overlap`` counts the distinct shared
    values. ``both_ways=True`` also tests later tables against earlier ones.
    """
    spark = tables[0][1].sparkSession
    if candidates is None:
        candidates = key_candidates(tables)
    cand = {(r["table_name"], r["column_name"]) for r in candidates.filter("is_candidate").select("table_name", "column_name").collect()}
    src_parts, id_parts = [], []
    for pos, (name, df) in enumerate(tables):
        comparable = _comparable(df)
        cols = [c for c in comparable if (name, c) in cand]
        if cols:
            src_parts.append(_values(df, name, pos, cols).filter(F.col("value") != ""))
        if "_id" in comparable:
            id_parts.append(_values(df, name, pos, ["_id"]).select("pos", "table", "value"))
    src, ids = _union(src_parts), _union(id_parts)
    if src is None or ids is None:
        return spark.createDataFrame([], EDGE_SCHEMA)
    s, t = src.alias("s"), ids.alias("t")
    direction = (F.col("s.pos") != F.col("t.pos")) if both_ways else (F.col("s.pos") < F.col("t.pos"))
    hits = s.join(t, (F.col("s.value") == F.col("t.value")) & direction)
    return hits.groupBy(F.col("s.table").alias("from_table"), F.col("s.column").alias("from_column"), F.col("t.table").alias("to_table")).agg(
        F.count(F.lit(1)).alias("overlap")
    ).select(
        "from_table",
        "from_column",
        "to_table",
        F.lit("_id").alias("to_column"),
        F.lit("foreign_key").alias("relationship_type"),
        F.lit("high").alias("confidence"),
        F.col("overlap").cast("long"),
    )


def common_fields(tables: list[tuple[str, DataFrame]], min_overlap: int = 1, ignore_values: list[str] | None = None) -> DataFrame:
    """Common-field edges: same lower-cased name (not ``_id``) in two tables sharing a value."""
    spark = tables[0][1].sparkSession
    seen: dict[str, set[int]] = {}
    for pos, (_, df) in enumerate(tables):
        for c in _comparable(df):
            if c != "_id":
                seen.setdefault(c.lower(), set()).add(pos)
    shared = {k for k, v in seen.items() if len(v) > 1}
    parts = []
    for pos, (name, df) in enumerate(tables):
        cols = [c for c in _comparable(df) if c != "_id" and c.lower() in shared]
        if cols:
            parts.append(_values(df, name, pos, cols).withColumn("lname", F.lower(F.col("column"))))
    vals = _union(parts)
    if vals is None:
        return spark.createDataFrame([], EDGE_SCHEMA)
    if ignore_values:
        vals = vals.filter(~F.col("value").isin(*ignore_values))
    a, b = vals.alias("a"), vals.alias("b")
    hits = a.join(
        b, (F.col("a.lname") == F.col("b.lname")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.pos") < F.col("b.pos"))
    )
    edges = hits.groupBy(
        F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"),
        F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column"),
    ).agg(F.count(F.lit(1)).alias("overlap"))
    return edges.filter(F.col("overlap") >= min_overlap).select(
        "from_table", "from_column", "to_table", "to_column",
        F.lit("common_field").alias("relationship_type"), F.lit("medium").alias("confidence"), F.col("overlap").cast("long"),
    )


def detect_relationships(tables: list[tuple[str, DataFrame]], candidates: DataFrame | None = None, both_ways: bool = False) -> DataFrame:
    """Foreign-key and common-field edges for every ordered table pair."""
    if candidates is None:
        candidates = key_candidates(tables)
    return foreign_keys(tables, candidates, both_ways).unionByName(common_fields(tables))


def roles(candidates: DataFrame) -> DataFrame:
    """Role label per column: the applicable labels joined with ', ', else 'Regular Field'."""
    labels = F.concat_ws(
        ", ",
        F.when(F.col("is_primary_key"), F.lit("Primary Key")),
        F.when(F.col("is_foreign_key"), F.lit("Foreign Key")),
        F.when(F.col("is_reference_field"), F.lit("Reference Field")),
    )
    return candidates.select(
        "table_name", "column_name", F.when(labels == "", F.lit("Regular Field")).otherwise(labels).alias("role")
    )


def summary_counts(candidates: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-table column, primary-key and foreign-key counts; and graph totals by edge type."""
    per_table = candidates.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_if("is_primary_key").alias("primary_keys"),
        F.count_if("is_foreign_key").alias("foreign_keys"),
    )
    both = candidates.select("table_name", F.lit(None).cast("string").alias("relationship_type")).unionByName(
        edges.select(F.lit(None).cast("string").alias("table_name"), "relationship_type")
    )
    rel = F.col("relationship_type")
    totals = both.agg(
        F.count_distinct("table_name").alias("tables"),
        F.count(rel).alias("edges"),
        F.count_if(rel == "foreign_key").alias("foreign_key_edges"),
        F.count_if(rel == "common_field").alias("common_field_edges"),
    )
    return per_table, totals


def stamp(df: DataFrame, when: Column) -> DataFrame:
    return df.withColumn("generated_at", when)


def save_catalog(spark: SparkSession, folder: str, structure: DataFrame, edges: DataFrame, candidates: DataFrame) -> None:
    """Store the column catalog, roles, edges and summary counts, all stamped with one generation time.

    The counts come from the stored edges, so relationships are looked for once.
    """
    import datetime as _dt

    now = _dt.datetime.now()
    when = F.lit(now).cast("timestamp")
    stamp(structure, when).write.mode("overwrite").parquet(f"{folder}/columns")
    stamp(edges, when).write.mode("overwrite").parquet(f"{folder}/edges")
    stamp(roles(candidates), when).write.mode("overwrite").parquet(f"{folder}/roles")
    per_table, totals = summary_counts(candidates, spark.read.parquet(f"{folder}/edges"))
    stamp(per_table, when).write.mode("overwrite").parquet(f"{folder}/tables")
    stamp(totals, when).write.mode("overwrite").parquet(f"{folder}/summary")


def load_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Reload a stored catalog without rerunning discovery."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("columns", "roles", "edges", "tables", "summary")}
