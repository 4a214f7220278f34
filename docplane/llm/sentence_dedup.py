"""Removal of repeated passages, found as spans of several consecutive sentences.

From every sentence on, a span takes as many sentences as it needs to be worth
comparing. Spans are joined by hash over all documents, and each sentence that
lies in a repeated span goes, except where that span comes first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docplane.sources.storage import stored

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n|$)\s*")


CLAUSE = re.compile(r"[^,;:]*(?:[,;:]+\s*|$)")
#: Sentences with so many spaces are cut into clauses, as a passage may begin or end inside them.
LONG_SENTENCE = 20


def sentences(text: str | None) -> list[str]:
    """The sentences of a text, long ones in clauses, with the white space after them; together they are the text."""
    found = SENTENCE.findall(text or "")
    return [x for sentence in found for x in ([sentence] if sentence.count(" ") < LONG_SENTENCE else CLAUSE.findall(sentence)) if x]


def spans(text: str | None, least: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and number of sentences of each span: at least ``least`` sentences and ``words`` words."""
    found = [x.lower().split() for x in sentences(text)]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    own = np.flatnonzero(counts)
    total = np.concatenate(([0], np.cumsum(counts[own])))
    starts = np.arange(len(own))
    ends = np.maximum(np.searchsorted(total, total[:-1] + words), starts + least)
    starts, ends = starts[ends <= len(own)], ends[ends <= len(own)]
    each = [" ".join(found[i]) for i in own]
    hashes = [xxhash.xxh3_64_intdigest("\n".join(each[a:b])) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return np.array(hashes, np.uint64).view(np.int64), own[starts], own[ends - 1] - own[starts] + 1


def remove_repeated_spans(docs: DataFrame, least: int = 2, words: int = 25) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages, with ``n_sentences`` and ``n_removed``.

    A span's first place is the smallest doc_id and there the first sentence.
    Case and white space do not matter, and sentences without a word belong to no
    span. Texts too short for a span, null texts and texts without an id stay as
    they are; rows with one id count as one document. Columns of ``docs`` named
    like the two counts are replaced.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [spans(x, least, words) for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "span": [x[0] for x in found], "start": [x[1] for x in found], "size": [x[2] for x in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    arrays = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInPandas(listed, f"doc_id {kind}, span array<long>, start array<int>, size array<int>")
    rows = stored(arrays.select("doc_id", F.explode(F.arrays_zip("span", "start", "size")).alias("x")).select("doc_id", "x.*"), "spans")
    first = rows.groupBy("span").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").select("span", "first")
    first = stored(first, "first-spans")  # apart from the join, so that Spark can split a span that very many documents hold
    again = rows.join(first, "span").where(F.struct("doc_id", "start") != F.col("first"))
    covered = again.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("_covered"))

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def cut(texts: pd.Series, covers: pd.Series) -> pd.DataFrame:
        out = []
        for text, cover in zip(texts, covers, strict=True):
            own = sentences(text)
            gone = np.zeros(len(own), bool)
            for x in () if cover is None else cover:
                gone[x["start"] : x["start"] + x["size"]] = True
            out.append((text if not gone.any() else "".join([x for x, g in zip(own, gone, strict=True) if not g]), len(own), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_sentences", "n_removed"])

    columns = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    out = docs.join(covered, "doc_id", "left").withColumn("_cut", cut("text", "_covered"))
    return out.select(*[F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in columns], "_cut.n_sentences", "_cut.n_removed")
