"""Removal of boilerplate: lines that many sites show on otherwise different documents.

Every line hash gets a HyperLogLog sketch of the sites it appears on; sketches
merge as partial aggregates do. Where the estimate reaches the threshold, or
nearly, the sites are counted exactly, and copies of one document only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docplane.sources.storage import stored

#: The sketch's estimate is within this share of the true count.
MARGIN = 0.15


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _draw(line: Column) -> Column:
    """A number fixed by the line; the longer a line, the likelier it has the smallest of a document."""
    uniform = (F.pmod(F.xxhash64(line, F.lit(1)), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    return -F.log(uniform) / F.octet_length(line)


def _split(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def boilerplate(lines: DataFrame, sites: int) -> DataFrame:
    """The hashes (line) of ``lines`` (line, site, document) that at least ``sites`` sites show.

    ``document`` is alike for copies of one document. They count once, at one of
    their sites: a line that many sites copied with its document is content.
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 10)).alias("sites")).where(F.col("sites") >= sites * (1 - MARGIN))
    spread = stored(spread.select("line"), "spread")
    # the site is drawn by hash, so that one that copies from all others does not stand for them
    drawn = F.min(F.struct(F.xxhash64("site", "document").alias("draw"), "site"))["site"]
    once = lines.where("site IS NOT NULL").join(spread, "line").groupBy("line", "document").agg(drawn.alias("site"))
    return once.select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= sites).select("line")


def remove_boilerplate(docs: DataFrame, sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` (doc_id, text and a site) without boilerplate lines, with ``n_lines`` and ``n_removed``.

    Lines are compared without the spaces around them; blank lines stay. Rows
    stay too, if with an empty text. A null text or id stays as it is, a null
    site counts for nothing, and rows with one id lose the same lines. Columns
    of ``docs`` named like the two counts are replaced.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    described = F.transform(F.filter(F.transform(_split("text"), F.trim), lambda x: x != ""), lambda x: F.struct(_draw(x).alias("draw"), _hash(x).alias("line")))

    def with_document(lines: Column) -> Column:
        """Each line and another that stands for the document: copies draw the same one, different documents mostly their own."""
        first, second = lines[0]["line"], F.get(lines, F.lit(1))["line"]
        return F.transform(lines, lambda x: F.struct(x["line"].alias("line"), F.when(x["line"] != first, first).otherwise(second).alias("document")))

    # as the only element of an array, the sorted lines are computed once
    described = F.flatten(F.transform(F.array(F.array_sort(F.array_distinct(described))), with_document))
    lines = known.select("doc_id", F.col(site).alias("site"), F.explode(described).alias("x")).select("doc_id", "site", "x.*")
    lines = stored(lines, "lines")
    marked = lines.join(boilerplate(lines, sites), "line").groupBy("doc_id").agg(F.collect_set("line").alias("_marked"))
    out = docs.drop("n_lines", "n_removed")
    kept = F.filter(_split("text"), lambda x: ~F.array_contains("_marked", _hash(x)))
    out = out.join(marked, "doc_id", "left").withColumn("_kept", F.when(F.col("_marked").isNotNull(), kept))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_split("text")))
    removed = F.when(F.col("_kept").isNull(), 0).otherwise(n_lines - F.size("_kept"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return out.select(*columns, n_lines.alias("n_lines"), removed.alias("n_removed"))
