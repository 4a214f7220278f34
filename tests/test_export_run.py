"""A multi-collection export run: one result per catalog collection, failures isolated."""

import pyarrow.parquet as pq

from docplane.plans.export import normalize_many, summarize_run


def test_every_catalog_collection_is_reported(spark, small):
    catalog = [r["collection_name"] for r in pq.read_table(f"{small}/source_collections.parquet").to_pylist()]
    results = normalize_many(spark, small)
    rows = {r.collection: r for r in results.collect()}
    assert sorted(rows) == sorted(catalog)
    for r in rows.values():
        assert (r.error is None) == r.ok
        assert (r.rows is None) == (not r.ok)
    summary = summarize_run(results).first()
    failed = sorted(name for name, r in rows.items() if not r.ok)
    assert summary.total == len(catalog) and summary.failed == len(failed)
    assert summary.failed_names == failed
    assert abs(summary.success_rate - 100.0 * (len(catalog) - len(failed)) / len(catalog)) < 1e-9
