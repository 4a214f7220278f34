"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docplane.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For each ``node`` in ``links`` (a, b), a ``root`` that is the same in all of its component and nowhere else.

    Each step merges every node with the neighbour (or itself) that comes first
    in an order drawn anew, so chains shrink by a constant share a step.
    """
    labels, step = None, 0
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while labels is None or not links.isEmpty():
        ends = links.union(links.select("b", "a")).groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(step)).alias("draw"), F.col("b").alias("to"))).alias("first"))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("draw"), F.col("a").alias("to"))
        merged = stored(ends.select(F.col("a").alias("node"), F.least("first", own)["to"].alias("root")), "merged")
        if labels is None:
            labels = merged
        else:
            labels = labels.join(merged.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        to_a, to_b = merged.toDF("a", "x"), merged.toDF("b", "y")
        links = stored(links.join(to_a, "a").join(to_b, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        step += 1
    return labels
