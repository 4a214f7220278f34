"""Per-key ordered history without sorting a whole key in one task.

For each row of a key, ordered by ``(time, tie)``: its 1-based position, the
previous row's time, the running sum of a value and the number of the key's
rows whose time lies in ``[time - window, time]``.

A window partitioned by the key puts all of a key's rows into one task; a key
holding a third of the table would then be sorted by a single core. Here the
rows are range-partitioned on ``(key, time, kind, tie)`` instead, so a large
key spreads over many partitions. Each partition computes running counts and
sums for its slice; one row per ``(key, partition)`` carries the totals of
earlier partitions forward; and two probe rows per row, placed at
``time - window`` (before equal times) and at ``time`` (after equal times),
turn the range count into a difference of two running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATA, BEFORE, AFTER = 1, 0, 2


def ordered_history(
    df: DataFrame, key: str, time: str, tie: str, value: str, window_days: int = 30, partitions: int | None = None
) -> DataFrame:
    """Rows with ``seq``, ``prev_time``, ``running_total`` and ``in_window`` per ``key``.

    Rows with a NULL key or time are left out. ``tie`` orders equal times;
    repeated rows are kept apart by their position in the scan.
    """
    spark = df.sparkSession
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # one scan: each row yields itself and its two probes; the row id comes
    # from the scan position, so every copy of a row carries the same id even
    # when the tie column repeats
    base = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, time, tie, value, F.monotonically_increasing_id().alias("__owner")
    )
    t = F.col(time)
    start = t - F.expr(f"INTERVAL {int(window_days)} DAYS")
    copies = F.array(
        F.struct(t.alias("__t"), F.lit(DATA).alias("__kind"), F.col(value).cast("double").alias("__v")),
        F.struct(start.alias("__t"), F.lit(BEFORE).alias("__kind"), F.lit(None).cast("double").alias("__v")),
        F.struct(t.alias("__t"), F.lit(AFTER).alias("__kind"), F.lit(None).cast("double").alias("__v")),
    )
    rows = base.select(key, F.col(tie).alias("__tie"), "__owner", F.inline(copies))
    ranged = rows.repartitionByRange(parts, key, "__t", "__kind", "__tie", "__owner").withColumn("__pid", F.spark_partition_id())
    is_data = F.col("__kind") == DATA
    order = [F.col("__t"), F.col("__kind"), F.col("__tie"), F.col("__owner")]
    upto = Window.partitionBy(key, "__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key, "__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        key, "__pid", "__kind", "__owner", "__tie", "__t",
        F.sum(F.when(is_data, 1).otherwise(0)).over(upto).alias("__cnt"),
        F.sum(F.when(is_data, F.col("__v"))).over(upto).alias("__sum"),
        F.last(F.when(is_data, F.col("__t")), ignorenulls=True).over(before).alias("__prev"),
    )
    blocks = ranged.groupBy(key, "__pid").agg(
        F.count_if(is_data).alias("__bcnt"),
        F.sum(F.when(is_data, F.col("__v"))).alias("__bsum"),
        F.max(F.when(is_data, F.col("__t"))).alias("__blast"),
    )
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        key, "__pid",
        F.coalesce(F.sum("__bcnt").over(earlier), F.lit(0)).alias("__ocnt"),
        F.sum("__bsum").over(earlier).alias("__osum"),
        F.last("__blast", ignorenulls=True).over(earlier).alias("__olast"),
    )
    full = local.join(offsets, [key, "__pid"], "left").select(
        key, "__kind", "__owner", "__tie",
        (F.col("__cnt") + F.coalesce(F.col("__ocnt"), F.lit(0))).alias("n"),
        F.when(F.col("__sum").isNull() & F.col("__osum").isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("__sum"), F.lit(0.0)) + F.coalesce(F.col("__osum"), F.lit(0.0)))
        .alias("s"),
        F.coalesce(F.col("__prev"), F.col("__olast")).alias("p"),
    )
    per_row = full.groupBy(key, "__owner", "__tie").agg(
        F.max(F.when(F.col("__kind") == DATA, F.col("n"))).alias("seq"),
        F.max(F.when(F.col("__kind") == DATA, F.col("p"))).alias("prev_time"),
        F.max(F.when(F.col("__kind") == DATA, F.col("s"))).alias("running_total"),
        (F.max(F.when(F.col("__kind") == AFTER, F.col("n"))) - F.max(F.when(F.col("__kind") == BEFORE, F.col("n")))).alias("in_window"),
    )
    return per_row.drop("__owner").withColumnRenamed("__tie", tie)
