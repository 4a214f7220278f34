"""Token alignment against a plain count of overlapping byte ranges."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docplane.llm.token_alignment import align_tokens, diagonals, overlaps, two_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

TEXTS = [
    "The unbelievable truth, said 3.14159 doctors.",
    "two  spaces\n\n and\ttabs \n here ",
    " leading space",
    "naïve façade 東京タワー 🙂 é",
    "<|endoftext|> is text here, <s> too",
    "a ▁ mark that reads back as a space",
    "",
    None,
    " ",
    "word " * 3000,
    "x" * 5000,
    "The unbelievable truth, said 3.14159 doctors.",
]


def plain(texts):
    """Whole texts encoded at once, every A token held against every B token."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    both = two_tokenizers(*FILES)
    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = f" {text}".encode() if text else b""
        if b"".join(both.bytes_a[i] for i in a) != whole or b"".join(both.bytes_b[i] for i in b) != whole:
            a, b = [], []
        ends_a, ends_b = np.cumsum([0] + [len(both.bytes_a[i]) for i in a]), np.cumsum([0] + [len(both.bytes_b[i]) for i in b])
        links, start = [], 0
        for i in range(len(a)):
            while start < len(b) and ends_b[start + 1] <= ends_a[i]:
                start += 1
            j = start
            while j < len(b) and ends_b[j] < ends_a[i + 1]:
                links.append((a[i], b[j]))
                j += 1
        groups, last, common = [], (0, 0), set(ends_b[1:].tolist())
        for i, end in enumerate(ends_a[1:].tolist(), 1):
            if end in common:
                j = int(np.flatnonzero(ends_b == end)[0])
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[last[0] : i], b[last[1] : j])))
                last = i, j
        counts.update(links)
        found.append((len(a), len(b), links, groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for n_a, n_b, links, groups in found
    ]


@pytest.mark.parametrize("slice_pairs", [4_000_000, 60])
def test_equals_every_token_held_against_every_other(spark, documents, slice_pairs):
    rows = align_tokens(documents(TEXTS), slice_pairs=slice_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain(TEXTS)


def test_texts_of_the_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").select("doc_id", "text")
    texts = [r["text"] for r in docs.collect()]
    assert [tuple(r)[1:] for r in align_tokens(docs).orderBy("doc_id").collect()] == plain(texts)


def test_odd_rows(spark, documents):
    assert align_tokens(documents([]).limit(0)).count() == 0
    rows = documents([(None, "one"), (2**60 + 1, "one"), (2**60 + 1, "one")], text_a=["x", "y", "z"])
    found = align_tokens(rows).collect()
    assert sorted(str(r["doc_id"]) for r in found) == [str(2**60 + 1)] * 2 + ["None"]
    assert {r["count_sum"] for r in found} == {3}


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 100])
def test_pieces_of_any_size_find_the_same_overlaps(steps):
    a, b = np.array([2, 3, 7, 8, 12, 20]), np.array([3, 4, 5, 12, 13, 20])
    whole = sorted(zip(*(np.concatenate(x).tolist() for x in zip(*overlaps(a, b, 1000)))))
    assert sorted(zip(*(np.concatenate(x).tolist() for x in zip(*overlaps(a, b, steps))))) == whole
    at_a, at_b = diagonals(a, b, steps)
    assert (np.diff(at_a + at_b)[:-1] == steps).all()
