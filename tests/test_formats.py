"""Formats of text values against a plain-Python version by Unicode category."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from docplane.plans import profiling


def plain_format(text):
    if re.fullmatch("[0-9a-fA-F]{24}", text):
        return "objectid"
    out, last = "", None
    for c in text:
        kind = unicodedata.category(c)
        mark = "A" if kind in ("Lu", "Lt") else "a" if kind[0] == "L" else "9" if kind == "Nd" else None
        out += c if mark is None else "" if last == mark else mark
        last = mark
    return out


def strings(value, path):
    if isinstance(value, str):
        yield path, value
    elif isinstance(value, dict):
        for k, v in value.items():
            yield from strings(v, f"{path}_{k}" if path else k)
    elif isinstance(value, list):
        for v in value:
            yield from strings(v, f"{path}_[]")


@pytest.mark.parametrize("table", ["small", "odd"])
def test_formats(spark, request, table):
    folder, expected = request.getfixturevalue(table), defaultdict(Counter)
    for name in ("order_docs", "customer_docs", "product_docs"):
        for row in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            for path, value in strings(row.asDict(recursive=True), ""):
                expected[name, path, plain_format(value)][value] += 1
    found = profiling.value_formats(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (v.total(), len(v), min(v)) for k, v in expected.items()}
    assert len(found) == len(expected)
