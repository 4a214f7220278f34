"""Run-log jobs over the export job's log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docplane.operators import logs as L
from docplane.sources.storage import read_table

MAIN_LOG = "logs/stage1.log"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log_lines")


def log_tail(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    return L.tail(_lines(spark, folder), n, MAIN_LOG).select("line_no", "line")


def log_classify(spark: SparkSession, folder: str) -> DataFrame:
    return L.classify(_lines(spark, folder))


def log_counts(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    return L.counts(L.tail(_lines(spark, folder), n, MAIN_LOG))


def log_completion(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    return L.completion(L.tail(_lines(spark, folder), n, MAIN_LOG))


def log_monitor(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The log page: tail, classes (available through :func:`log_classify`), counts and completion."""
    return L.monitor(L.tail(_lines(spark, folder), n, MAIN_LOG))


def log_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_metrics(_lines(spark, folder))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of export runs, rebuilt from all log files."""
    return L.run_history(_lines(spark, folder))
