"""Sinks round-trip, and the export plans have the shape they should at scale."""

import csv
import glob
import io

from pyspark.sql import functions as F

from docplane.operators.normalize import denormalize_typed
from docplane.plans import sql
from docplane.sources import tables as S


def test_csv_quotes_like_a_spreadsheet(spark, scratch_dir):
    # made-up values with commas, quotes, line breaks and padding
    rows = [("1", 'say "hi"', " padded ", None), ("2", "a,b", "", "line\nbreak")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    S.write_csv(df.coalesce(1), f"{scratch_dir}/out.csv")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch_dir}/out.csv/*.csv"))
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["a", "b", "c", "d"])
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    assert text == buf.getvalue()
    lines = [r.line for r in S.csv_records(df).collect()]
    expect = []
    for r in rows:
        one = io.StringIO()
        csv.writer(one, lineterminator="\n").writerow(["" if v is None else v for v in r])
        expect.append(one.getvalue()[:-1])
    assert lines == expect


def test_parquet_keeps_types(spark, scratch_dir, small):
    df = sql.sql_inner_join(spark, small)
    S.write_parquet(df, f"{scratch_dir}/p")
    back = spark.read.parquet(f"{scratch_dir}/p")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_denormalize_plan_has_no_shuffle_and_no_python(spark, small):
    docs = spark.read.parquet(f"{small}/order_docs.parquet")
    plan = denormalize_typed(docs, sizes={"items": 1, "payments": 1})._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Generate" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    plan = sql.sql_count(spark, small).select(F.col("n"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan or "HashAggregate" in plan
    pushed = spark.read.parquet(f"{small}/raw_docs.parquet").filter(F.col("collection") == "reviews").select("line_id")
    text = pushed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(collection), EqualTo(collection,reviews)]" in text
    assert "ReadSchema: struct<line_id:bigint,collection:string>" in text
