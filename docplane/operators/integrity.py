"""How well reference fields between tables hold: matched references and orphans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docplane.functions.text import quote, scalar_text
from docplane.sources.storage import stored

FIELD = ["from_table", "from_column"]


@dataclass
class Integrity:
    """``report``: a row for each field and target. ``orphans``: the values without a target, and their rows."""

    report: DataFrame
    orphans: DataFrame


def reference_counts(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows hold each value of the ``columns``, as text; NULL and '' are no reference."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(c).alias("from_column"), F.expr(scalar_text(quote(c), types[c])).alias("value")) for c in columns])
    held = df.select(F.lit(name).alias("from_table"), F.inline(cells)).where("value <> ''")
    return held.groupBy(*FIELD, "value").agg(F.count(F.lit(1)).alias("n"))


def reference_integrity(tables: list[tuple[str, DataFrame]], fields: list[tuple[str, str]]) -> Integrity:
    """Hold the reference ``fields`` (table, column) against the ``_id`` of every table, their own included.

    Values are counted first, so one that most rows hold is a single row when it meets
    the targets, and all targets are met in one join. A field that shares no value with
    any target has one row without a target.
    """
    spark = tables[0][1].sparkSession
    by_table = {name: [c for t, c in fields if t == name] for name, _ in tables}
    parts = [reference_counts(name, df, by_table[name]) for name, df in tables if by_table[name]]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    counts = stored(counts, "reference-values")
    ids = [df.select(F.lit(name).alias("to_table"), F.expr(scalar_text("`_id`", df.schema["_id"].dataType)).alias("value")).distinct() for name, df in tables if "_id" in df.columns]
    targets = ids[0]
    for part in ids[1:]:
        targets = targets.unionByName(part)
    matches = stored(counts.join(targets, "value"), "matched-values")

    every = spark.createDataFrame(fields, "from_table string, from_column string")
    whole = counts.groupBy(*FIELD).agg(F.sum("n").alias("refs"), F.count(F.lit(1)).alias("distinct"))
    met = matches.groupBy(*FIELD, "to_table").agg(F.sum("n").alias("matched"), F.count(F.lit(1)).alias("found"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    joined = every.join(whole, FIELD, "left").join(met, FIELD, "left").select(*FIELD, "to_table", *[zero(c).alias(c) for c in ("refs", "matched", "distinct", "found")])
    report = joined.select(
        *FIELD,
        "to_table",
        "refs",
        "matched",
        (F.col("refs") - F.col("matched")).alias("orphans"),
        (F.col("distinct") - F.col("found")).alias("orphan_values"),
        F.when(F.col("refs") > 0, 100.0 * F.col("matched") / F.col("refs")).alias("match_rate"),
    )
    sought = counts.join(F.broadcast(report.select(*FIELD, "to_table")), FIELD)
    known = matches.select(*[F.col(c).alias(f"k_{c}") for c in (*FIELD, "to_table", "value")])
    same = [F.col(c) == F.col(f"k_{c}") for c in (*FIELD, "to_table", "value")]
    return Integrity(report, sought.join(known, same, "left_anti").select(*FIELD, "to_table", "value", "n"))
