"""Export jobs against plain-Python statements of their rules, on the small and the odd tables."""

import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from docplane.operators import documents as D


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _docs(folder):
    out = []
    for r in _read(folder, "raw_docs"):
        try:
            d = json.loads(r["doc"].strip(" \t\r\n"))
        except (ValueError, AttributeError):
            continue
        if isinstance(d, dict):
            out.append((r, d))
    return out


def same(got, expect):
    g = collections.Counter(tuple(map(str, x)) for x in got)
    e = collections.Counter(tuple(map(str, x)) for x in expect)
    assert g == e, (list((g - e).elements())[:3], list((e - g).elements())[:3])


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quarantine_keeps_every_bad_line(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_docs.parquet")
    docs = D.documents(raw).count()
    bad = D.quarantine(raw).count()
    assert docs + bad == raw.count()
    assert docs == len(_docs(folder))
    assert D.quarantine(raw).filter(F.col("reason").isNull()).count() == 0
