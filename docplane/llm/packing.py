"""Packing documents into training sequences, similar documents side by side.

The documents are sorted by MinHashes of their tokens, rare ones first, and this
order is cut into shards of bounded size, each with its own inverted index. So
similar documents of the whole table mostly share a shard, and a large group of
them is split. A sequence starts with a seed document; the index returns the unused
documents that match its whole text best (BM25), and these fill the sequence
in that order. The one that no longer fits is cut, and its rest is the seed of
the next sequence. So only a shard's end can be short, and that is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.llm.tokens import default_vocabulary, word_tokens
from docplane.sources.storage import stored

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class ShardIndex:
    """An inverted index of token lists with each posting's BM25 weight."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75) -> None:
        self.docs = docs
        lengths = np.array([len(x) for x in docs])
        ids = np.concatenate(docs)
        shift = len(docs).bit_length()
        kind = np.uint32 if int(ids.max()).bit_length() + shift <= 32 else np.uint64
        # one number for each token and its document, so that sorting groups the postings by token
        keys = (ids.astype(kind) << kind(shift)) | np.repeat(np.arange(len(docs), dtype=kind), lengths)
        keys.sort()
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts, keys = np.diff(np.append(begins, len(keys))), keys[begins]
        tokens, self.owner = keys >> kind(shift), (keys & kind((1 << shift) - 1)).astype(np.int64)
        self.first = np.searchsorted(tokens, np.arange(int(tokens[-1]) + 2, dtype=kind))
        spread = np.diff(self.first)
        idf = np.log(1 + (len(docs) - spread + 0.5) / (spread + 0.5))
        self.weight = idf[tokens] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * lengths[self.owner] / lengths.mean()))

        # tokens of many documents have a row with a weight for each document, which is faster to add up
        frequent = np.flatnonzero(spread * 8 > len(docs))
        self.row = np.full(len(spread), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(docs)), np.float32)
        for row, start, end in zip(self.rows, self.first[frequent], self.first[frequent + 1], strict=True):
            row[self.owner[start:end]] = self.weight[start:end]

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """The ``unused`` documents that share any token of ``doc``, best match for its whole text first."""
        query = np.unique(self.docs[doc])
        rows = self.row[query]
        scores = self.rows[rows[rows >= 0]].sum(0)
        query = query[rows < 0]
        for start, end in zip(self.first[query].tolist(), self.first[query + 1].tolist(), strict=True):
            scores[self.owner[start:end]] += self.weight[start:end]
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def neighbour_order(docs: list[np.ndarray], window: int) -> list[int]:
    """The order in which documents fill windows: each seed, then its unused neighbours."""
    index = ShardIndex(docs)
    unused, order, free = np.ones(len(docs), bool), [], 0

    def take(doc: int) -> None:
        nonlocal free
        unused[doc] = False
        order.append(doc)
        free -= len(docs[doc])

    for doc in range(len(docs)):
        if not unused[doc]:
            continue
        take(doc)
        while True:
            # the document at the end of the order has begun a window, or fills part of one
            free %= window
            if not free:
                break
            for other in index.neighbours(order[-1], unused):
                take(int(other))
                if free <= 0:
                    break
            else:
                break
    return order


def cut_into_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents laid end to end: for each piece its document, start there, length, sequence and offset there."""
    total = int(lengths.sum())
    rest = total % window
    tail = [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    sequences = np.cumsum([0, *[window] * (total // window), *tail])
    ends = np.cumsum(lengths)
    begins = ends - lengths
    cuts = np.unique(np.concatenate((begins, sequences)))
    starts, sizes = cuts[:-1], np.diff(cuts)
    doc = np.searchsorted(ends, starts, "right")
    sequence = np.searchsorted(sequences, starts, "right") - 1
    return doc, starts - begins[doc], sizes, sequence, starts - sequences[sequence]


def parts_of(batch: pa.RecordBatch, column: str, size: int = 12_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts: after a part's first value in ``column``, the others have less than ``size`` bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(ends)]):
        yield batch.slice(start, stop - start)


def token_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each token the number of documents (ids) that hold it, and the number of all tokens."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(0, np.int64), 0
        for batch in batches:
            for raw in batch["ids"]:
                ids = np.frombuffer(raw, "<u4")
                if (last := int(ids.max())) >= len(seen):
                    seen = np.append(seen, np.zeros(last + 1, np.int64))
                seen[ids] += 1  # once for an id that is repeated
                total += len(raw) // 4
        held = np.flatnonzero(seen)
        yield pd.DataFrame({"token": np.append(held, -1), "n": np.append(seen[held], total)})

    found = dict(docs.select("ids").mapInPandas(counted, "token long, n long").groupBy("token").agg(F.sum("n")).collect())
    total = found.pop(-1, 0)
    spread = np.zeros(max(found, default=0) + 1)
    spread[list(found)] = list(found.values())
    return spread, total


def draws(spread: np.ndarray, hashes: int = 4) -> np.ndarray:
    """For each hash and token a number; a document's MinHash is its token with the smallest.

    Rare tokens mostly have smaller ones. Tokens of a single document join nothing and come last.
    """
    rarity = np.log((spread.max() + 1) / np.maximum(spread, 1)) ** 2
    numbers = np.random.default_rng(0).exponential(size=(len(spread), hashes)).T / (rarity + 1e-9)
    return np.where(spread > 1, numbers, np.inf)


def pack(docs: DataFrame, vocabulary: str | None = None, window: int = 4096, end: int = 2, shard_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents (doc_id, text), packed into sequences of ``window`` tokens.

    Each document is its token ids and then ``end``; a null text has no ids of
    its own. Every id lies in exactly one piece: ``length`` ids from ``start`` on
    lie in sequence ``sequence_id`` from ``offset`` on. Repeated documents are
    packed as often as they come. Shards have about ``shard_tokens`` at most.
    """
    path = vocabulary or default_vocabulary()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        for batch in batches:
            for part in parts_of(batch, "text"):
                ids = tokens.lists(part["text"], end)
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids.cast(pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType
    tokens = stored(docs.select("doc_id", "text").mapInArrow(tokenized, T.StructType().add("doc_id", kind).add("ids", "binary")), "tokens")
    spread, total = token_counts(tokens)
    numbers = draws(spread)

    @F.pandas_udf("binary")
    def min_hashes(texts: pd.Series) -> pd.Series:
        out = []
        for raw in texts:
            ids = np.frombuffer(raw, "<u4")
            out.append(ids[numbers[:, ids].argmin(1)].astype(">u4").tobytes())
        return pd.Series(out, dtype=object)

    # equal MinHashes are told apart by a hash, so that a large group spreads over several partitions
    keyed = tokens.select("doc_id", "ids", min_hashes("ids").alias("like"), F.xxhash64("doc_id", "ids").alias("tie"))
    # a quarter more partitions than full shards: most partitions then are one shard
    dealt = keyed.repartitionByRange(max(1, -(-total * 5 // (4 * shard_tokens))), "like", "tie").sortWithinPartitions("like", "tie")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # all texts have their ids by now, and what is remembered of words would take the index's memory
        word_tokens.cache_clear()
        number = TaskContext.get().partitionId() << 33
        ids, own, size = [], [], 0

        def shard() -> pd.DataFrame:
            nonlocal number
            order = neighbour_order(own, window)
            doc, start, length, sequence, offset = cut_into_windows(np.array([len(own[i]) for i in order]), window)
            doc = np.array(order)[doc]
            crc = [zlib.crc32(own[d][s : s + n].tobytes()) for d, s, n in zip(doc, start, length, strict=True)]
            out = pd.DataFrame({"doc_id": pd.Series(ids, dtype=object).iloc[doc].to_numpy(), "start": start, "length": length, "ids_crc32": crc, "doc_tokens": [len(own[d]) for d in doc], "sequence_id": sequence + number, "offset": offset})
            number += int(sequence[-1]) + 1
            return out

        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].astype(object), batch["ids"], strict=True):
                ids.append(None if pd.isna(doc_id) else doc_id)
                own.append(np.frombuffer(raw, "<u4"))
                size += len(own[-1])
                if size >= shard_tokens:
                    yield shard()
                    ids, own, size = [], [], 0
        if own:
            yield shard()

    schema = T.StructType([T.StructField("doc_id", kind), *T.StructType.fromDDL(PIECES)])
    return dealt.select("doc_id", "ids").mapInPandas(packed, schema)
