"""Exports of one collection by several jobs at once leave every reader a whole table."""

from concurrent.futures import ThreadPoolExecutor

from docplane.plans.export import export_documents, typed_export
from docplane.sources.storage import export_dir


def test_exports_of_one_table_at_once(spark):
    def exported(size: int):
        docs = spark.range(size).selectExpr("CAST(id AS STRING) AS _id", "array(named_struct('n', id)) AS parts")
        return export_documents(spark, docs, "shared")

    sizes = [3, 5, 7, 11, 13, 17]
    with ThreadPoolExecutor(len(sizes)) as pool:
        tables = list(pool.map(exported, sizes))
    assert [t.count() for t in tables] == sizes
    assert spark.read.parquet(f"{export_dir(spark)}/shared.parquet").count() in sizes


def test_typed_exports_at_once(spark, small):
    with ThreadPoolExecutor(3) as pool:
        found = list(pool.map(lambda _: sorted(typed_export(spark, small).collect()), range(3)))
    assert found[0] and found[0] == found[1] == found[2]
    table = spark.read.parquet(f"{export_dir(spark)}/orders_typed.parquet")
    # times are written without a zone
    assert {n: t.removesuffix("_ntz") for n, t in table.dtypes} == {r["column"]: r["type"] for r in found[0]}
    assert table.count() == found[0][0]["filled"] + found[0][0]["blank"]
