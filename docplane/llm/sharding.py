"""Rendezvous hashing: every record goes to the shard that wins its draw.

A record's key and each shard's number give that shard a draw, scaled by the
shard's weight; the largest draw wins. A new shard can only win records, so
growing by one shard moves records to the new one and nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _draws(key: Column, weights: Sequence[float]) -> Column:
    """One (draw, shard) per shard; a shard wins in proportion to its weight."""
    uniform = lambda shard: ((F.xxhash64(key, F.lit(shard), F.lit("shard")).bitwiseAND(F.lit((1 << 52) - 1))) + 0.5) / float(1 << 52)
    return F.array(*[F.struct((F.lit(float(w)) / -F.log(uniform(i))).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)])


def assign_shards(rows: DataFrame, weights: Sequence[float], key: str = "doc_id", new_weight: float = 1.0) -> DataFrame:
    """``rows`` with ``shard`` and ``grown_shard``, the shard after one more with ``new_weight`` joins.

    Only the key and the shards decide, so equal keys share a shard; null is a
    key like others. Columns of ``rows`` with these names are replaced.
    """
    out = rows.drop("shard", "grown_shard")
    won = F.array_max(_draws(F.col(key), weights))
    newest = F.element_at(_draws(F.col(key), [*weights, new_weight]), -1)
    grown = F.greatest(F.col("_won"), newest)
    return out.withColumn("_won", won).select(*out.columns, F.col("_won.shard").alias("shard"), grown["shard"].alias("grown_shard"))


def number_within(rows: DataFrame, group: str, order: Sequence[str], name: str = "slot", block_rows: int = 20_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, by blocks, so that no task sorts a whole group.

    Rows fall into blocks by a hash of ``order``; rows equal in ``order`` are
    numbered in any order.
    """
    blocks = max(1, rows.count() // block_rows)
    out = rows.drop(name)
    cut = out.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = cut.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    # a row for each group and block: few beside the table
    before = before.withColumn("_before", F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    numbered = cut.withColumn("_at", F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)))
    return numbered.join(before, [group, "_block"]).select(*out.columns, (F.col("_before") + F.col("_at") - 1).cast("long").alias(name))
