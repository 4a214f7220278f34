"""Run-log analytics: tail, line classes, counts, completion and per-collection metrics.

Log lines look like ``yyyy-MM-dd HH:mm:ss,SSS - name - LEVEL - message``.
The export stage writes ``Starting Stage1 for collection: X``,
``Completed Stage1 for collection: X - N records processed - M MB``,
``Error in Stage1 for collection: X: text`` and a closing
``Stage1 processing complete: k/n collections successful``; these are parsed
back into a table. All work is filters, expression columns and partial
aggregates, so the same functions serve a batch table and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# message markers the log page looks for, in the order classes are tested
INFO, SUCCESS, COMPLETED, WARNING, ERROR, STARTING = "INFO", "SUCCESS", "Completed", "WARNING", "ERROR", "Starting"
COMPLETE_MARK = "Stage1 processing complete"

LINE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) - (.+?) - ([A-Z]+) - (.*)$"
START_PATTERN = r"^Starting Stage1 for collection: (.*)$"
DONE_PATTERN = r"^Completed Stage1 for collection: (.*) - ([0-9][0-9,]*) records processed - ([0-9]+(?:\.[0-9]+)?) MB$"
ERROR_PATTERN = r"^Error in Stage1 for collection: (.*?): (.*)$"
FOUND_PATTERN = r"^Found ([0-9]+) collections to process$"
REPORTED_PATTERN = r"^Stage1 processing complete: ([0-9]+)/[0-9]+ collections successful$"


def strip_text(c: Column) -> Column:
    """White space removed at both ends (Unicode-aware, like ``str.strip``)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def tail(lines: DataFrame, n: int = 1000, log_file: str | None = "logs/stage1.log") -> DataFrame:
    """The ``n`` rows of one log file with the largest ``line_no`` (a top-k, not a sort)."""
    picked = lines if log_file is None else lines.filter(F.col("log_file") == log_file)
    return picked.orderBy(F.col("line_no").desc()).limit(n)


def line_class(text: Column) -> Column:
    """First marker that the text contains: info, success, warning, error, start, else plain."""
    return (
        F.when(text.contains(INFO), F.lit("info"))
        .when(text.contains(SUCCESS) | text.contains(COMPLETED), F.lit("success"))
        .when(text.contains(WARNING), F.lit("warning"))
        .when(text.contains(ERROR), F.lit("error"))
        .when(text.contains(STARTING), F.lit("start"))
        .otherwise(F.lit("plain"))
    )


def classify(lines: DataFrame) -> DataFrame:
    """Trimmed non-blank lines with their class."""
    text = strip_text(F.col("line"))
    return lines.select("line_no", text.alias("text")).filter(F.col("text") != "").select(
        "line_no", line_class(F.col("text")).alias("class"), "text"
    )


def counts(lines: DataFrame) -> DataFrame:
    """Independent marker counts, so an INFO completion line counts as info and success."""
    line = F.col("line")
    return lines.agg(
        F.count_if(line.contains(INFO)).alias("info"),
        F.count_if(line.contains(SUCCESS) | line.contains(COMPLETED)).alias("success"),
        F.count_if(line.contains(WARNING)).alias("warning"),
        F.count_if(line.contains(ERROR)).alias("error"),
    )


def completion(lines: DataFrame) -> DataFrame:
    return lines.agg(F.coalesce(F.bool_or(F.col("line").contains(COMPLETE_MARK)), F.lit(False)).alias("complete"))


def monitor(lines: DataFrame) -> DataFrame:
    """Counts and completion flag in one aggregate."""
    line = F.col("line")
    return lines.agg(
        F.count_if(line.contains(INFO)).alias("info"),
        F.count_if(line.contains(SUCCESS) | line.contains(COMPLETED)).alias("success"),
        F.count_if(line.contains(WARNING)).alias("warning"),
        F.count_if(line.contains(ERROR)).alias("error"),
        F.coalesce(F.bool_or(line.contains(COMPLETE_MARK)), F.lit(False)).alias("complete"),
    )


def parse_messages(lines: DataFrame, *more: str) -> DataFrame:
    """Parsable lines: ``(collection, kind, ts, line_no, records, mb, error, msg)`` and the columns ``more``.

    ``kind`` is start, done or error, and NULL for messages about no collection.
    """
    text = strip_text(F.col("line"))
    msg = F.regexp_extract(text, LINE_PATTERN, 4)
    ts_text = F.regexp_extract(text, LINE_PATTERN, 1)
    parsed = lines.select(
        F.col("line_no"),
        *more,
        text.rlike(LINE_PATTERN).alias("ok"),
        F.translate(ts_text, ",", ".").try_cast("timestamp_ntz").alias("ts"),
        msg.alias("msg"),
    ).filter(F.col("ok"))
    m = F.col("msg")
    kind = (
        F.when(m.rlike(START_PATTERN), F.lit("start"))
        .when(m.rlike(DONE_PATTERN), F.lit("done"))
        .when(m.rlike(ERROR_PATTERN), F.lit("error"))
    )
    collection = (
        F.when(kind == "start", F.regexp_extract(m, START_PATTERN, 1))
        .when(kind == "done", F.regexp_extract(m, DONE_PATTERN, 1))
        .when(kind == "error", F.regexp_extract(m, ERROR_PATTERN, 1))
    )
    records = F.when(kind == "done", F.regexp_replace(F.regexp_extract(m, DONE_PATTERN, 2), ",", "").cast("long"))
    mb = F.when(kind == "done", F.regexp_extract(m, DONE_PATTERN, 3).cast("double"))
    err = F.when(kind == "error", F.regexp_extract(m, ERROR_PATTERN, 2))
    return parsed.select(
        collection.alias("collection"), kind.alias("kind"), "ts", "line_no", records.alias("records"), mb.alias("mb"), err.alias("error"), "msg", *more
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Stage events of parsable lines: ``(collection, kind, ts, line_no, records, mb, error)``."""
    return parse_messages(lines).filter(F.col("kind").isNotNull()).drop("msg")


def run_metrics(lines: DataFrame) -> DataFrame:
    """One row per collection: starts, completions, errors, latest times, last records, size and error.

    ``max_by`` over ``(ts, line_no)`` picks the latest line, ties to the larger
    line number; every aggregate here combines map-side, so a collection
    holding most lines does not pile up in one task.
    """
    ev = parse_events(lines)
    order = F.struct(F.col("ts"), F.col("line_no"))
    is_start, is_done, is_err = F.col("kind") == "start", F.col("kind") == "done", F.col("kind") == "error"
    return ev.groupBy("collection").agg(
        F.count_if(is_start).alias("starts"),
        F.count_if(is_done).alias("completions"),
        F.count_if(is_err).alias("errors"),
        F.max(F.when(is_start, F.col("ts"))).alias("last_started_at"),
        F.max(F.when(is_done, F.col("ts"))).alias("last_completed_at"),
        F.max_by(F.when(is_done, F.struct("records", "mb")), F.when(is_done, order)).alias("__done"),
        F.max_by(F.when(is_err, F.col("error")), F.when(is_err, order)).alias("last_error"),
    ).select(
        "collection",
        "starts",
        "completions",
        "errors",
        "last_started_at",
        "last_completed_at",
        F.col("__done.records").alias("last_records"),
        F.col("__done.mb").alias("last_mb"),
        "last_error",
    )


def run_history(lines: DataFrame, block: int = 1 << 20) -> DataFrame:
    """One row per export run: when it began and ended, what it exported, what failed and whether it finished.

    In each log file a run begins with ``Found N collections to process`` and holds
    all lines before the next such message; lines before the first belong to no run.
    Each line takes the last beginning before it (see :func:`carry_last`), and a
    run's lines are reduced within each task before they are moved.
    """
    msg, kind = F.col("msg"), F.col("kind")
    planned = F.regexp_extract(msg, FOUND_PATTERN, 1)
    begin = F.when(msg.rlike(FOUND_PATTERN), F.struct(F.col("line_no").alias("run_line_no"), F.col("ts").alias("started_at"), planned.try_cast("long").alias("planned")))
    carried = carry_last(parse_messages(lines, "log_file").withColumn("begin", begin), "log_file", "line_no", "begin", block)
    own = carried.withColumn("run", F.coalesce("begin", "prev")).filter(F.col("run").isNotNull())
    reported = F.when(msg.rlike(REPORTED_PATTERN), F.regexp_extract(msg, REPORTED_PATTERN, 1).try_cast("long"))
    runs = own.groupBy("run", "log_file").agg(
        F.max("ts").alias("ended_at"),
        *[F.count_if(kind == k).alias(name) for k, name in (("start", "started"), ("done", "completed"), ("error", "failed"))],
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.array_sort(F.collect_set(F.when(kind == "error", F.col("collection")))).alias("failed_collections"),
        F.max_by(reported, F.when(reported.isNotNull(), F.col("line_no"))).alias("reported"),
    )
    took = F.col("ended_at") - F.col("run.started_at")
    seconds = sum(F.extract(F.lit(unit), took) * n for unit, n in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return runs.select("run.run_line_no", "log_file", "run.started_at", "ended_at", seconds.cast("double").alias("seconds"), "run.planned", "started", "completed", "failed", "records", "failed_collections", "reported")


def asof_last_start(lines: DataFrame, block: int = 1 << 20) -> DataFrame:
    """For each error line, the latest earlier start line of the same log file.

    An as-of join done as a carried-forward value: error and start lines are
    unioned and each error takes the last start before it (see
    :func:`carry_last`), so no log file ever sorts in one task.
    """
    line = F.col("line")
    prefix = "Starting Stage1 for collection: "
    errors = lines.filter(line.contains(" - ERROR - ")).select(
        "line_no", "log_file", F.lit(None).cast("struct<start_no:bigint,started:string>").alias("start")
    )
    starts = lines.filter(line.contains(prefix)).select(
        "line_no",
        "log_file",
        F.struct(
            F.col("line_no").alias("start_no"),
            strip_text(F.substring(line, F.instr(line, prefix) + len(prefix), 1 << 30)).alias("started"),
        ).alias("start"),
    )
    both = errors.withColumn("is_error", F.lit(True)).unionByName(starts.withColumn("is_error", F.lit(False)))
    carried = carry_last(both, "log_file", "line_no", "start", block)
    out = carried.filter(F.col("is_error"))
    return out.select(
        "line_no", "log_file", F.col("prev.start_no").alias("start_line_no"), F.col("prev.started").alias("started_collection")
    )


def carry_last(df: DataFrame, key: str, order: str, value: str, block: int) -> DataFrame:
    """Add ``prev``: the last non-null ``value`` of a strictly smaller ``order`` within ``key``.

    ``order`` is an integer position. Rows are cut into blocks of ``block``
    positions: each block finds its own last value with a bounded window, a
    table with one row per block carries the value across blocks, and a join
    brings it back. No window ever spans more than one block, so a key holding
    most rows still spreads over many tasks.
    """
    from pyspark.sql import Window

    b = F.floor(F.col(order) / F.lit(block)).cast("long")
    with_block = df.withColumn("__block", b)
    within = Window.partitionBy(key, "__block").orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("__local", F.last(F.col(value), ignorenulls=True).over(within))
    per_block = with_block.filter(F.col(value).isNotNull()).groupBy(key, "__block").agg(
        F.max_by(F.col(value), F.col(order)).alias("__blast")
    )
    across = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = with_block.select(key, "__block").distinct().join(per_block, [key, "__block"], "left")
    starts = blocks.select(key, "__block", F.last("__blast", ignorenulls=True).over(across).alias("__before"))
    joined = local.join(starts, [key, "__block"], "left")
    return joined.withColumn("prev", F.coalesce(F.col("__local"), F.col("__before"))).drop("__block", "__local", "__before")
