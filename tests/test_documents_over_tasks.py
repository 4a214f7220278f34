"""Work on documents is dealt over tasks, and values that nobody asked for are not rendered."""

from docplane.operators.normalize import normalize_typed


def test_many_documents_of_one_file_take_many_tasks(spark):
    docs = spark.range(0, 20000, 1, 1).selectExpr("CAST(id AS STRING) AS _id", "array(named_struct('n', id)) AS parts")
    table, _ = normalize_typed(docs)
    assert table.rdd.getNumPartitions() > 1
    assert table.count() == 20000
