"""Finding benchmark items in documents, also where they were rephrased.

Passages are compared in a latent space: a randomised singular value
decomposition of the TF-IDF matrix of passages. Passages whose cosine with a
part of an item is high are candidates; the longest common subsequence of words
and the item's answer then decide. A space of fixed rank tells only so many items
apart, so a large benchmark is cut into blocks with a space each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docplane.sources.storage import stored

#: Words in half a passage; passages overlap by half.
HALF = 16


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def places_of(words: list[bytes]) -> dict[bytes, int]:
    """For each word the bits of its places."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence of ``words`` and the ``length`` words that ``places`` describes."""
    full = row = (1 << length) - 1
    for hit in filter(None, map(places.get, words)):
        shared = row & hit
        row = ((row + shared) | (row - shared)) & full
    return length - row.bit_count()


def passages(vectors: np.ndarray) -> np.ndarray:
    """Sums of word vectors over passages of two halves each; a short text is one passage."""
    halves = np.add.reduceat(vectors, np.arange(0, len(vectors), HALF)) if len(vectors) else vectors[:1]
    return halves if len(halves) < 2 else halves[:-1] + halves[1:]


def _rows(texts: list[list[bytes]], vocabulary: dict[bytes, int]) -> list[np.ndarray]:
    """The word numbers of each passage."""
    out = []
    for words in texts:
        numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        for start in range(0, max(1, len(words) - HALF), HALF):
            part = numbers[start : start + 2 * HALF]
            out.append(part[part >= 0])
    return out


@dataclass
class LatentBlock:
    """Word loadings in the latent space of some items, and their passages there; ``places`` has each word's row, or -1."""

    places: np.ndarray
    loadings: np.ndarray
    norms: np.ndarray
    queries: np.ndarray
    owners: np.ndarray

    def candidates(self, words: np.ndarray, closest: float) -> list[tuple[int, int]]:
        """(item, passage) pairs of a document, given as word numbers, whose cosine is high enough."""
        numbers = self.places[words]
        known = np.flatnonzero(numbers >= 0)
        if not len(known):
            return []
        half, begins = np.unique(known // HALF, return_index=True)
        sums = np.zeros((half[-1] + 2, self.loadings.shape[1] + 1), np.float32)
        sums[half, :-1] = np.add.reduceat(self.loadings[numbers[known]], begins)
        sums[half, -1] = np.add.reduceat(self.norms[numbers[known]], begins)
        both = sums[:-1] + sums[1:]
        # no cosine is larger than the part of a passage that lies in the latent space
        norms = closest**2 * both[:, -1] + 1e-9
        within = np.flatnonzero(np.einsum("ij,ij->i", both[:, :-1], both[:, :-1]) >= norms)
        at, query = np.nonzero(both[within, :-1] @ self.queries.T >= np.sqrt(norms[within])[:, None])
        return sorted({(int(self.owners[q]), int(within[a])) for a, q in zip(at, query, strict=True)})


@dataclass
class LatentIndex:
    """The benchmark's words and items, and its latent spaces."""

    ids: list
    texts: list[tuple[tuple[dict[bytes, int], int], ...]]
    vocabulary: dict[bytes, int]
    blocks: list[LatentBlock]
    closest: float
    alike: float

    def candidates(self, words: list[bytes]) -> list[tuple[int, int]]:
        """(item, passage) pairs of a document whose cosine is high enough."""
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        return [x for block in self.blocks for x in block.candidates(numbers, self.closest)]

    def matches(self, text: str | None) -> list[tuple]:
        """(item_id, similarity) of the items that the text holds."""
        words, best = words_of(text), {}
        for item, at in self.candidates(words):
            (own, length), (answer, least) = self.texts[item]
            near = words[max(0, at * HALF - length) : (at + 2) * HALF + length]
            share = common_subsequence(own, length, near) / length
            if share >= self.alike and common_subsequence(answer, least, near) * 2 >= least:
                best[item] = max(share, best.get(item, 0))
        return [(self.ids[i], s) for i, s in best.items()]


def number_kind(size: int) -> type:
    """The smallest type for the numbers of ``size`` words."""
    return np.uint16 if size < 1 << 16 else np.uint32


def different_passages(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """All different passages of the documents, stored with the numbers of their known words."""
    kind = number_kind(len(vocabulary))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, held = [], []
            for words in filter(None, map(words_of, batch["text"])):
                numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                known = np.flatnonzero(numbers >= 0)
                starts = np.arange(0, max(1, len(words) - HALF), HALF)
                own, width = numbers[known].astype(kind).tobytes(), np.dtype(kind).itemsize
                ends = np.searchsorted(known, starts + 2 * HALF) * width
                held += [own[a:b] for a, b in zip((np.searchsorted(known, starts) * width).tolist(), ends.tolist(), strict=True)]
                hashes += [xxhash.xxh3_64_intdigest(b" ".join(words[i : i + 2 * HALF])) for i in starts.tolist()]
            yield pd.DataFrame({"passage": np.array(hashes, np.uint64).view(np.int64), "words": held})

    return stored(docs.select("text").mapInPandas(listed, "passage long, words binary").distinct(), "passages")


def passage_counts(different: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The number of different passages, and for each of ``size`` words how many of them hold it."""
    kind = number_kind(size)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            rows = [np.frombuffer(x, kind) for x in batch["words"]]
            if rows and size:
                pairs = np.repeat(np.arange(len(rows)), list(map(len, rows))) * size + np.concatenate(rows)
                seen[:-1] += np.bincount(np.unique(pairs) % size, minlength=size)
            seen[-1] += len(rows)
        yield pd.DataFrame({"word": np.flatnonzero(seen), "n": seen[seen > 0]})

    counts = np.zeros(size + 1)
    for word, n in different.mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return int(counts[-1]), counts[:-1]


def products(words: np.ndarray, sizes: np.ndarray, basis: np.ndarray, at_once: int = 20_000) -> np.ndarray:
    """Transposed matrix times matrix times ``basis``, for the matrix of word counts of passages.

    ``words`` holds the rows in ``basis`` of all passages' words, one passage after the
    other, and ``sizes`` how many each has. About ``at_once`` words take memory at a time.
    """
    out, sizes = np.zeros(basis.shape), sizes[sizes > 0]
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + at_once, "right")))
        own, lengths = words[begin : ends[last - 1]], sizes[first:last]
        sums = np.add.reduceat(basis[own], np.cumsum(lengths) - lengths)
        order = np.argsort(own, kind="stable")
        held, starts = np.unique(own[order], return_index=True)
        out[held] += np.add.reduceat(sums[np.repeat(np.arange(len(lengths)), lengths)[order]], starts)
        first = last
    return out


def fit_latent(docs: DataFrame, benchmark: DataFrame, rank: int = 256, closest: float = 0.3, alike: float = 0.6, seed: int = 0, block: int = 200) -> LatentIndex:
    """Learn a latent space for each ``block`` items from these and all documents.

    Word frequencies and spaces come from every passage, equal ones counted once. The
    decompositions are computed from random projections: Spark multiplies the
    passages' TF-IDF matrix with them, part by part, and only sums of a
    fixed size come back. ``benchmark`` (item_id, text and, if there is one, an
    ``answer``) is a stated set of queries and is held in memory; without an
    answer, an item's last words stand for it. Items without words match nothing.
    """
    items = benchmark.select("item_id", "text", *[c for c in ["answer"] if c in benchmark.columns]).toPandas()
    items["words"] = [words_of(x) for x in items["text"]]
    items = items[items["words"].map(len) > 0].reset_index(drop=True)
    answers = items["answer"] if "answer" in items else pd.Series([None] * len(items), dtype=object)
    items["answer_words"] = [words_of(a) or w[-max(4, len(w) // 4) :] for a, w in zip(answers, items["words"], strict=True)]
    vocabulary = {w: i for i, w in enumerate(sorted({w for x in items["words"] for w in x}))}
    size = len(vocabulary)
    different = different_passages(docs, vocabulary)
    n_passages, spread = passage_counts(different, size)
    # never near zero: an item may consist of words that most passages hold
    idf = np.log(1 + (n_passages + 1) / (spread + 1))

    texts = [items["words"].tolist()[i : i + block] for i in range(0, len(items), block)]
    own = [_rows(x, vocabulary) for x in texts]
    held = [np.unique(np.concatenate(x)) for x in own]
    places = [np.full(size + 1, -1) for _ in held]
    for place, words in zip(places, held, strict=True):
        place[words] = np.arange(len(words))

    kind = number_kind(size)

    def multiplied(rows: list[np.ndarray], number: int, weighted: np.ndarray) -> np.ndarray:
        """The products of the passages in ``rows`` with the ``weighted`` basis of a block, over the block's words."""
        if not rows:
            return np.zeros(weighted.shape)
        words = places[number][np.concatenate(rows)]
        known = words >= 0
        owner = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        return products(words[known], np.bincount(owner[known], minlength=len(rows)), weighted)

    random = np.random.default_rng(seed)
    bases = [np.linalg.qr(random.normal(size=(len(x), min(rank, len(x)))))[0] for x in held]
    for _ in range(2 if size else 0):
        bases = [(idf[x][:, None] * basis).astype(np.float32) for x, basis in zip(held, bases, strict=True)]

        def projected(batches: Iterator[pd.DataFrame], bases: list[np.ndarray] = bases) -> Iterator[pd.DataFrame]:
            totals = [np.zeros(x.shape) for x in bases]
            for batch in batches:
                rows = [np.frombuffer(x, kind) for x in batch["words"]]
                for i, basis in enumerate(bases):
                    totals[i] += multiplied(rows, i, basis)
            for i, total in enumerate(totals):
                if len(rows := np.flatnonzero(total.any(1))):
                    yield pd.DataFrame({"block": i, "word": rows, "row": list(total[rows])})

        rows = different.mapInPandas(projected, "block long, word long, row array<double>").select("block", "word", array_to_vector("row").alias("row"))
        rows = rows.groupBy("block", "word").agg(vector_to_array(Summarizer.sum(F.col("row"))).alias("row")).toPandas()
        # every item weighs about as much as all passages, so that the space can tell the items apart
        totals = [multiplied(x, i, bases[i]) * max(1, n_passages) for i, x in enumerate(own)]
        for i, found in rows.groupby("block"):
            totals[i][found["word"].to_numpy(int)] += np.stack(found["row"])
        bases = [np.linalg.qr(idf[x][:, None] * total)[0] for x, total in zip(held, totals, strict=True)]
    blocks = []
    for i, (words, basis) in enumerate(zip(held, bases, strict=True)):
        loadings = (idf[words][:, None] * basis).astype(np.float32)
        parts = [passages(loadings[places[i][[vocabulary[w] for w in x]]]) for x in texts[i]]
        queries = np.concatenate(parts)
        queries = queries / (np.linalg.norm(queries, axis=1, keepdims=True) + 1e-9)
        owners = i * block + np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        blocks.append(LatentBlock(places[i], loadings, (idf[words] ** 2).astype(np.float32), queries, owners))
    described = [tuple((places_of(x), len(x)) for x in both) for both in zip(items["words"], items["answer_words"], strict=True)]
    return LatentIndex(items["item_id"].tolist(), described, vocabulary, blocks, closest, alike)


def find_leaks(docs: DataFrame, index: LatentIndex) -> DataFrame:
    """Each benchmark item that a document holds: doc_id, item_id and the share of its words found in order.

    Every document's whole text is compared. Null and empty texts hold nothing,
    and a repeated row reports its items again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, i, s) for d, x in zip(batch["doc_id"].astype(object), batch["text"], strict=True) for i, s in shared.value.matches(x)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity"])

    kind, item = docs.schema["doc_id"].dataType.simpleString(), "long" if all(isinstance(i, int) for i in index.ids) else "string"
    return docs.select("doc_id", "text").mapInPandas(found, f"doc_id {kind}, item_id {item}, similarity double")


def without_leaks(docs: DataFrame, index: LatentIndex) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all others stay, columns too."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("boolean")
    def leaks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: bool(shared.value.matches(x))).astype(bool)

    return docs.where(~leaks("text"))
