"""The formats in which text values are written, so that misfits stand out."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.functions.text import fresh, lit, quote


def text_paths(kind: T.DataType, value: str, path: str) -> Iterator[tuple[str, str]]:
    """(path, SQL of an array of its strings) for every string below ``value``, at any depth; ``[]`` stands for positions."""
    if isinstance(kind, T.StringType):
        yield path, f"array({value})"
    elif isinstance(kind, T.StructType):
        for f in kind.fields:
            yield from text_paths(f.dataType, f"{value}.{quote(f.name)}" if value else quote(f.name), f"{path}_{f.name}" if path else f.name)
    elif isinstance(kind, T.ArrayType):
        x = fresh("x")
        for inner, strings in text_paths(kind.elementType, x, f"{path}_[]"):
            yield inner, f"flatten(transform(coalesce({value}, array()), {x} -> {strings}))"


def format_of(text: Column) -> Column:
    """``objectid`` for 24 hex characters; else runs of upper-case letters are A, of other letters a, of digits 9."""
    upper = F.regexp_replace(text, r"[\p{Lu}\p{Lt}]+", "A")
    letters = F.regexp_replace(upper, r"[\p{L}&&[^\p{Lu}\p{Lt}]]+", "a")
    return F.when(text.rlike(r"^[0-9a-fA-F]{24}\z"), "objectid").otherwise(F.regexp_replace(letters, r"\p{Nd}+", "9"))


def value_formats(df: DataFrame, name: str) -> DataFrame:
    """Per path and format of a table's strings: how many, how many different ones, and the smallest.

    Equal values are counted first, so a format is worked out once per different value.
    """
    x = fresh("x")
    cells = [f"transform({strings}, {x} -> named_struct('path', {lit(path)}, 'value', {x}))" for path, strings in text_paths(df.schema, "", "")]
    if not cells:
        cells = ["CAST(array() AS ARRAY<STRUCT<path: STRING, value: STRING>>)"]
    values = df.select(F.inline(F.expr(f"concat({', '.join(cells)})"))).where("value IS NOT NULL").groupBy("path", "value").agg(F.count(F.lit(1)).alias("n"))
    grouped = values.groupBy(F.lit(name).alias("table_name"), "path", format_of(F.col("value")).alias("format"))
    return grouped.agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("example"))
