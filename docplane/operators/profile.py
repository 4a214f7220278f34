"""Table profiling: shape, per-column counts, numeric summaries, frequent values.

All statistics are computed by Spark aggregates over the whole table; only
the small per-column result reaches the driver or the caller. Counting
distinct values of many columns at once is left to Catalyst, which rewrites
several ``count(DISTINCT ...)`` into one expand-and-aggregate plan with
map-side partial aggregation.

A NaN double counts as NULL, as in pandas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.sources.storage import stored

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_missing(name: str, dt: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = _q(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(dt) else c.isNull()


def present(name: str, dt: T.DataType) -> Column:
    """The value, with NaN turned into NULL."""
    c = _q(name)
    return F.when(~F.isnan(c), c) if _is_floating(dt) else c


def _distinct_safe(name: str, dt: T.DataType) -> Column:
    """Maps cannot be compared; count them by their JSON text instead."""
    if isinstance(dt, T.MapType):
        return F.to_json(_q(name))
    return present(name, dt)


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per top-level column: position, type, non-null, null, null % and distinct count.

    ``approx=True`` replaces the exact distinct count with HyperLogLog++
    (``approx_count_distinct``) at relative standard deviation ``rsd``; that
    needs no shuffle of the values, only of fixed-size sketches.

    Exact distinct counts are made column by column, so that a task holds the values
    of one column and never those of whole rows.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(is_missing(f.name, f.dataType)).alias(f"n{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(_distinct_safe(f.name, f.dataType), rsd).alias(f"d{i}"))
    wide = df.agg(*aggs)
    if not approx:
        for i, f in enumerate(fields):
            # both sides are single rows
            wide = wide.crossJoin(df.agg(F.count_distinct(_distinct_safe(f.name, f.dataType)).alias(f"d{i}")))
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("type"),
                (F.col("__rows") - F.col(f"n{i}")).alias("non_null"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"d{i}").cast("long").alias("distinct"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = wide.select(F.col("__rows"), F.inline(rows))
    pct = F.when(F.col("__rows") == 0, F.lit(0.0)).otherwise(100.0 * F.col("null_count") / F.col("__rows"))
    name = "approx_distinct" if approx else "distinct_count"
    return out.select(
        "column", "position", "type", "non_null", "null_count", pct.alias("null_pct"), F.col("distinct").alias(name)
    )


def type_histogram(df: DataFrame) -> DataFrame:
    """Number of top-level columns of each type (from the schema alone)."""
    spark = df.sparkSession
    rows = [(f.dataType.simpleString(),) for f in df.schema.fields]
    types = spark.createDataFrame(rows, "type string")
    return types.groupBy("type").agg(F.count(F.lit(1)).alias("n_columns"))


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def exact_quantiles(values: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Per ``column`` of (column, value) the asked quantiles, interpolated between closest ranks.

    Equal values are counted first and then laid out in order over all tasks. The sizes
    of the tasks' parts, a few numbers each, tell at which rank each part begins, so no task
    ever holds a whole column.
    """
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    laid = stored(counts.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("column", "part").agg(F.sum("n").alias("size"))
    parts = parts.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).withColumn("total", F.sum("size").over(Window.partitionBy("column")))
    within = F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    placed = laid.withColumn("within", within).join(parts, ["column", "part"]).withColumn("until", F.col("before") + F.col("within"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("until")) & (rank >= F.col("until") - F.col("n")), F.col("value")))

    ends, results = [], []
    for name, q in quantiles.items():
        place = q * (F.col("total") - 1)
        ends += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high")]
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        share = place - F.floor(place)
        results.append(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(name))
    return placed.groupBy("column", "total").agg(*ends).select("column", *results)


def numeric_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numeric columns.

    Quartiles are exact and interpolate linearly between closest ranks. NULL and NaN
    are left out.
    """
    num = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    spark = df.sparkSession
    schema = "column string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
    if not num:
        return spark.createDataFrame([], schema)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column"), present(f.name, f.dataType).cast("double").alias("value")) for f in num])
    values = df.select(F.inline(cells))
    sums = values.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    names = spark.createDataFrame([(f.name,) for f in num], "column string")
    out = names.join(sums, "column", "left").join(exact_quantiles(values.where("value IS NOT NULL"), QUARTILES), "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", *QUARTILES, "max")


def unpivot_text(df: DataFrame, columns: list[str], value_fn=None) -> DataFrame:
    """Long form ``(column, value)`` of the chosen columns, values as text."""
    value_fn = value_fn or (lambda name: _q(name).cast("string"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), value_fn(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def top_values(df: DataFrame, first_n: int = 5, max_distinct: int = 20, top: int = 10) -> DataFrame:
    """Frequent values of low-cardinality string columns among the first ``first_n``.

    Values are counted with one aggregate over ``(column, value)``. Columns
    with more than ``max_distinct`` distinct values are dropped before any
    ranking, so the window only ever sorts at most ``max_distinct`` rows per
    column.
    """
    cands = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)][:first_n]
    spark = df.sparkSession
    if not cands:
        return spark.createDataFrame([], "column string, value string, count bigint, rank int")
    long = unpivot_text(df, cands).filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = counts.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = per_col.filter(F.col("n_distinct") <= max_distinct).select("column")
    # at most one row per candidate column: a bounded broadcast
    kept = counts.join(F.broadcast(small), "column", "left_semi")
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("column", "value", "count", F.col("rank").cast("int"))


def null_summary(df: DataFrame) -> DataFrame:
    """Total top-level cells, NULL cells and NULL percentage (NaN counts as NULL)."""
    fields = df.schema.fields
    nulls = [F.count_if(is_missing(f.name, f.dataType)) for f in fields]
    total_nulls = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    out = df.agg(F.count(F.lit(1)).alias("rows"), total_nulls.cast("long").alias("null_cells"))
    total = (F.col("rows") * F.lit(len(fields))).cast("long")
    return out.select(
        total.alias("total_cells"),
        F.col("null_cells"),
        F.when(total == 0, F.lit(0.0)).otherwise(100.0 * F.col("null_cells") / total).alias("null_pct"),
    )


def null_report(df: DataFrame, first: int = 5) -> DataFrame:
    """Total NULL cells and the first ``first`` columns in schema order that hold any."""
    fields = df.schema.fields
    aggs = [F.count_if(is_missing(f.name, f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    per_col = F.array(
        *[F.struct(F.lit(f.name).alias("column"), F.col(f"n{i}").cast("long").alias("null_count")) for i, f in enumerate(fields)]
    )
    with_nulls = F.filter(per_col, lambda s: s.getField("null_count") > 0)
    total = F.aggregate(per_col, F.lit(0).cast("long"), lambda acc, s: acc + s.getField("null_count"))
    return wide.select(total.alias("total_nulls"), F.slice(with_nulls, 1, first).alias("null_columns"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each identical set; NULL equals NULL.

    Grouping by every column (not ``count(DISTINCT ...)``, which skips rows
    holding a NULL) keeps NULL-bearing rows; partial aggregation collapses
    repeats before the shuffle.
    """
    cols = [_q(f.name) for f in df.schema.fields]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Rows and top-level columns of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def stored_size(df: DataFrame) -> DataFrame:
    """Sum of the sizes of the files a file-based table reads (one value per distinct file)."""
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")).distinct()
    return files.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes"))


def search_rows(df: DataFrame, term: str, regex: bool = True, match_null: bool = True) -> DataFrame:
    """Rows where any string column matches ``term`` case-blind (Unicode-aware).

    A NULL cell is searched as the text ``None`` unless ``match_null=False``;
    with ``regex=False`` the term is a literal substring.
    """
    import re as _re

    pattern = term if regex else _re.escape(term)
    pattern = "(?iu)" + pattern
    tests = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cell = F.coalesce(_q(f.name), F.lit("None")) if match_null else _q(f.name)
            tests.append(F.coalesce(cell.rlike(pattern), F.lit(False)))
    if not tests:
        return df.limit(0)
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return df.filter(cond)


def project_columns(df: DataFrame, columns: list[str] | None = None, default_first: int = 10) -> DataFrame:
    """Chosen columns; by default the first ``default_first``; all when the choice is empty."""
    if columns is None:
        columns = df.columns[:default_first]
    elif len(columns) == 0:
        columns = df.columns
    return df.select(*[_q(c) for c in columns])


def preview(df: DataFrame, n: int = 100, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort); arbitrary rows otherwise."""
    if order_by:
        return df.orderBy(_q(order_by).asc_nulls_last()).limit(n)
    return df.limit(n)
