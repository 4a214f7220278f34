"""The history of export runs against a walk over the log's lines."""

import re
from datetime import datetime

import pytest

from docplane.operators import logs as L
from docplane.plans import logs


def walked(rows):
    """Each run's row, by reading every log file from its first line to its last."""
    runs, current = {}, {}
    for row in sorted(rows, key=lambda r: r.line_no):
        parts = re.fullmatch(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - .+? - [A-Z]+ - (.*)", row.line.strip())
        if not parts:
            continue
        ts, message = datetime.strptime(parts[1], "%Y-%m-%d %H:%M:%S,%f"), parts[2]
        if found := re.fullmatch(r"Found (\d+) collections to process", message):
            current[row.log_file] = runs[row.line_no] = {"log_file": row.log_file, "started_at": ts, "ended_at": ts, "planned": int(found[1]), "started": 0, "completed": 0, "failed": 0, "records": 0, "failed_collections": set(), "reported": None}
        if not (run := current.get(row.log_file)):
            continue
        run["ended_at"] = max(run["ended_at"], ts)
        run["started"] += message.startswith("Starting Stage1 for collection: ")
        if done := re.fullmatch(r"Completed Stage1 for collection: .* - ([\d,]+) records processed - [\d.]+ MB", message):
            run["completed"] += 1
            run["records"] += int(done[1].replace(",", ""))
        if failed := re.fullmatch(r"Error in Stage1 for collection: (.*?): .*", message):
            run["failed"] += 1
            run["failed_collections"].add(failed[1])
        if closed := re.fullmatch(r"Stage1 processing complete: (\d+)/\d+ collections successful", message):
            run["reported"] = int(closed[1])
    for run in runs.values():
        run["failed_collections"] = sorted(run["failed_collections"])
        run["seconds"] = (run["ended_at"] - run["started_at"]).total_seconds()
    return runs


def compared(found):
    return {r.run_line_no: {k: v for k, v in r.asDict().items() if k != "run_line_no"} for r in found.collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_runs_equal_a_walk_over_the_lines(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{folder}/run_log_lines.parquet").collect()
    expected = walked([r for r in lines if r.line is not None])
    assert expected and compared(logs.run_history(spark, folder)) == expected


def test_runs_over_blocks_and_files(spark):
    # a made-up log: two files in turn, lines before any run, a run without an end, a clock hour that some zones skip
    texts = [
        ("a", "Starting Stage1 for collection: early"),
        ("a", "Found 2 collections to process"),
        ("b", "Found 1 collections to process"),
        ("a", "Error in Stage1 for collection: x: bad: 7"),
        ("b", "Completed Stage1 for collection: y - 1,200 records processed - 0.25 MB"),
        ("a", "Stage1 processing complete: 1/2 collections successful"),
        ("a", "Found 0 collections to process"),
    ]
    rows = [(i * 7, f, f"2024-03-10 02:30:{i:02d},250 - stage1 - INFO - {text}") for i, (f, text) in enumerate(texts)]
    lines = spark.createDataFrame([*rows, (99, "a", "Traceback"), (100, "c", "")], "line_no long, log_file string, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = compared(L.run_history(lines, block=10))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == walked(lines.collect()) and len(found) == 3
    assert L.run_history(lines.limit(0)).count() == 0
