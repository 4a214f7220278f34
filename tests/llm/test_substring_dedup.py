"""Removal of repeated byte strings against a search of every string. All texts are made up for the tests."""

import random

import pytest

from docplane.llm import substring_dedup


def _expected(rows, length=50):
    """Kept bytes, removed bytes and removed runs of each (doc_id, text) row."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            first[data[i : i + length]] = min(doc_id, first.get(data[i : i + length], doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first[data[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((doc_id, bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), runs))
    return out


def _rows(rng):
    text = lambda n, letters="abcdé \0": "".join(rng.choices(letters, k=n))
    passages = [text(n) for n in (49, 50, 51, 70, 200)] + ["ab" * 60, "z" * 90]
    rows = [(i, "".join(rng.choice([text(rng.randrange(60)), rng.choice(passages)]) for _ in range(rng.randrange(7)))) for i in range(120)]
    copy = text(300)
    rows += [(i, copy) for i in (300, 200, 201)] + [(202, copy[:150] + copy[:150])]
    return [*rows, (400, None), (401, ""), (None, copy), (None, None), (5, copy), (5, copy), (402, "z" * 3000), (403, "z" * 2000 + copy)]


@pytest.mark.parametrize("batch", [10000, 7])
def test_removed_bytes_equal_a_full_search(spark, documents, batch):
    """Also where the rows of one anchor fall into many blocks."""
    rows = _rows(random.Random(3))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = substring_dedup.remove_repeated_strings(documents(rows, kept=["x"] * len(rows))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    assert sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found), key=key) == sorted(_expected(rows), key=key)


def test_no_documents(documents):
    assert substring_dedup.remove_repeated_strings(documents([])).collect() == []


def test_suffixes_are_in_order():
    rng = random.Random(5)
    for letters in (b"ab", b"\0\xff", bytes(range(256))):
        data = bytes(rng.choices(letters, k=500))
        order = substring_dedup.suffix_order(data, 50).tolist()
        assert sorted(order) == list(range(500))
        inner = [data[i : i + 50] for i in order if i <= 450]
        assert inner == sorted(inner)


def test_pieces_of_long_texts_hold_every_string_once(monkeypatch):
    data = bytes(random.Random(6).choices(b"abc", k=1000))
    whole = [(h, a) for hashes, starts, stops in substring_dedup.stretches(data, 50) for h, s, e in zip(hashes, starts, stops, strict=True) for a in range(s, e - 49)]
    monkeypatch.setattr(substring_dedup, "PIECE", 37)
    pieces = [(h, a) for hashes, starts, stops in substring_dedup.stretches(data, 50) for h, s, e in zip(hashes, starts, stops, strict=True) for a in range(s, e - 49)]
    assert whole == pieces and [a for _, a in whole] == list(range(951))
