"""Types for all-string tables, inferred from every value and lossless.

A type fits a value if the value is exactly the text that the exporter writes for some
value of that type. So a value can be turned into the type and back, and a single misfit
makes its column a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docplane.functions import text as S
from docplane.operators.denormalize import blank_sql


#: What texts fit, as bits: an integer has at most 15 digits, which a double holds too.
BOOLEAN, INTEGER, LONG, DOUBLE, TIMESTAMP, STRING = (1 << i for i in range(6))
PLAIN_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.](?!000000)[0-9]{6})?\z"
#: With at most 15 digits these are the shortest text of a double.
PLAIN_DOUBLE = r"^-?(?!0[.]0000)(0|[1-9][0-9]*)[.](0|[0-9]*[1-9])\z"


def fit_sql(x: str) -> str:
    """The bit of what a text fits; 0 if it is blank."""
    number = f"try_cast({x} AS DOUBLE)"
    # only texts that begin with a digit, a sign or one of F, T, i and n can be more than strings
    return (
        f"CASE WHEN {blank_sql(x)} THEN 0 WHEN ascii({x}) > 57 AND ascii({x}) NOT IN (70, 84, 105, 110) THEN {STRING} "
        f"WHEN {x} IN ('True', 'False') THEN {BOOLEAN} "
        f"WHEN {x} RLIKE '^-?[0-9]+\\\\z' THEN CASE WHEN CAST(try_cast({x} AS BIGINT) AS STRING) = {x} THEN "
        f"CASE WHEN length(replace({x}, '-', '')) <= 15 THEN {INTEGER} ELSE {LONG} END ELSE {STRING} END "
        f"WHEN {x} RLIKE {S.lit(PLAIN_TIME)} THEN CASE WHEN try_cast({x} AS TIMESTAMP_NTZ) IS NOT NULL THEN {TIMESTAMP} ELSE {STRING} END "
        f"WHEN length({x}) <= 16 AND {x} RLIKE {S.lit(PLAIN_DOUBLE)} THEN {DOUBLE} "
        f"WHEN {x} RLIKE '^-?([0-9]+[.e]|inf\\\\z|nan\\\\z)' AND {S.let(number, S.python_double)} = {x} THEN {DOUBLE} ELSE {STRING} END"
    )


def infer_types(table: DataFrame) -> DataFrame:
    """Per column its type, and how many cells are filled and blank (NULL or white space).

    Each row becomes one small number per cell, and every task joins these into one row
    before anything is moved. The type is the first that fits all filled cells: boolean,
    bigint, double, timestamp, string; a column with none is a string.
    """
    x = S.fresh("x")
    fits = table.select(F.expr(f"transform(array({', '.join(S.quote(c) for c in table.columns)}), {x} -> {fit_sql(x)})").alias("fits"))
    cell = [F.get("fits", F.lit(i)) for i in range(len(table.columns))]
    sums = fits.agg(F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{n}{i}") for i, c in enumerate(cell) for n, f in (("seen", F.bit_or), ("filled", lambda c: F.count_if(c > 0)))])

    def kind(i: int) -> Column:
        seen = F.coalesce(F.col(f"seen{i}"), F.lit(0))
        within = lambda *bits: seen.bitwiseAND(F.lit(63 - sum(bits))) == 0
        return (
            F.when(seen == 0, "string").when(within(BOOLEAN), "boolean").when(within(INTEGER, LONG), "bigint")
            .when(within(INTEGER, DOUBLE), "double").when(within(TIMESTAMP), "timestamp").otherwise("string")
        )

    rows = [F.struct(F.lit(c).alias("column"), kind(i).alias("type"), F.col(f"filled{i}").alias("filled"), (F.col("rows") - F.col(f"filled{i}")).alias("blank")) for i, c in enumerate(table.columns)]
    return sums.select(F.inline(F.array(*rows)))


def typed(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """``table`` with its columns turned into ``types``; blank cells are NULL where the type isn't string."""

    def column(name: str) -> str:
        q, kind = S.quote(name), types[name]
        if kind == "string":
            return q
        value = f"{q} = 'True'" if kind == "boolean" else f"try_cast({q} AS {'TIMESTAMP_NTZ' if kind == 'timestamp' else kind})"
        return f"CASE WHEN NOT {blank_sql(q)} THEN {value} END AS {q}"

    return table.selectExpr(*map(column, table.columns))
