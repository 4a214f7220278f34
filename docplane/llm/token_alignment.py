"""Which tokens of two tokenizers cover the same bytes, over all texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentence-piece model that puts a
space before a text; A therefore reads the text after a space too. A *link* is a
pair of an A and a B token whose bytes overlap. Bytes where tokens of both end cut
the tokens into *groups*.

The token ends of both are merged by merge path: binary searches along diagonals
cut the merge into pieces of equal work, wherever documents begin or end. Each
piece finds its overlaps alone, and a group that lies in two pieces is stitched
from the marks where groups close. So a very long text needs no more memory than
many short ones.

How often an id pair is linked in the whole corpus decides which B token fits an A
token best. There are as many pairs as the two vocabularies allow, however large
the corpus; tasks get them in slices of bounded size, one pass for each slice.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docplane.llm.text import Memo
from docplane.llm.tokens import byte_letters
from docplane.sources.storage import stored

#: Spaces at which a text must not be cut: both tokenizers can join white space around them.
JOINED = re.compile(r"\s \s|  | \Z")
#: Marks that may follow a word. An apostrophe may begin a word's ending, so it is none.
MARKS = string.punctuation.replace("'", "")
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class TwoTokenizers:
    """Ids of both tokenizers for a text, found once per distinct space-separated chunk."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_file)
        byte = {letter: i for i, letter in enumerate(byte_letters())}
        special = {i: token.content.encode() for i, token in self.a.get_added_tokens_decoder().items()}
        entries = {i: x for x, i in self.a.get_vocab().items()}
        self.bytes_a = [special.get(i) or bytes(byte[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        self.bytes_b = [self._piece(x) for x in map(self.b.id_to_piece, range(self.b.get_piece_size()))]
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        self.kind = np.dtype("u2" if max(len(self.bytes_a), len(self.bytes_b)) <= 1 << 16 else "u4")
        self.model = self.a.model
        self.letters = byte_letters()
        self.marks = Memo(lambda marks: self.a.encode(marks, add_special_tokens=False).ids)
        # two tables of bytes rather than one of pairs, which Python's garbage collector would look through
        self.known_a: dict[str, bytes | None] = {}
        self.known_b: dict[str, bytes | None] = {}
        #: Each id as text, with the mark that follows it: within a group, or at the end of its part.
        self.words = [f"{i}{mark}" for sizes, marks in ((self.sizes_a, ",|"), (self.sizes_b, ",;")) for i in range(len(sizes)) for mark in marks]

    @staticmethod
    def _piece(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def _ids_a(self, chunk: str) -> list[int]:
        """Ids of a space and ``chunk``. Words of letters, by far the most frequent, skip the tokenizer's splitter."""
        word = chunk.rstrip(MARKS)
        if not word.isalpha():
            return self.a.encode(f" {chunk}", add_special_tokens=False).ids
        ids = [x.id for x in self.model.tokenize("".join([self.letters[x] for x in f" {word}".encode()]))]
        return ids if len(word) == len(chunk) else ids + self.marks[chunk[len(word) :]]

    def _learn(self, chunks: list[str]) -> None:
        """Remember both ids of each chunk; none where the tokens don't give it back."""
        code = self.kind.char
        for chunk, b in zip(chunks, self.b.encode(chunks, num_threads=1), strict=True):
            a, whole = self._ids_a(chunk), f" {chunk}".encode()
            same = b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b])
            self.known_a[chunk], self.known_b[chunk] = (array(code, a).tobytes(), array(code, b).tobytes()) if same else (None, None)

    def ids(self, texts: list[str | None], limit: int = 250_000) -> tuple[list[bytes], list[bytes]]:
        """Both ids of each text; none for a text without tokens or with tokens that don't give it back."""
        cut = [[] if not x else [x] if JOINED.search(f" {x}") else x.split(" ") for x in texts]
        if len(self.known_a) > limit:
            self.known_a.clear()
            self.known_b.clear()
        self._learn([*set().union(*cut).difference(self.known_a)])
        found = [[[known[x] for x in chunks] for chunks in cut] for known in (self.known_a, self.known_b)]
        return tuple([b"" if None in x else b"".join(x) for x in side] for side in found)


@cache
def two_tokenizers(byte_file: str, piece_file: str) -> TwoTokenizers:
    """One pair of tokenizers per process."""
    return TwoTokenizers(byte_file, piece_file)


def diagonals(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of each sorted array a merge has taken after 0, ``steps``, 2 * ``steps`` ... and all steps; equal values come from ``a`` first."""
    total = len(a) + len(b)
    taken = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(0, taken - len(b)), np.minimum(taken, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        further = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(taken - middle - 1, 0, len(b) - 1)])
        low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
    return low, taken - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The overlapping tokens of two rows of token ends, piece by piece.

    Each link is found where its overlap ends. Gives the places in ``a``, those in
    ``b`` and whether both tokens end there.
    """
    at_a, at_b = diagonals(a, b, steps)
    for a0, a1, b0, b1 in zip(at_a, at_a[1:], at_b, at_b[1:], strict=False):
        over = b0 + np.searchsorted(b[b0 : b1 + 1], a[a0:a1])
        before = max(a0 - 1, 0)  # the piece before may have taken an equal end
        under = before + np.searchsorted(a[before : a1 + 1], b[b0:b1])
        own = np.flatnonzero(a[under] != b[b0:b1])
        ends = b[over] == a[a0:a1]
        yield np.append(np.arange(a0, a1), under[own]), np.append(over, b0 + own), np.append(ends, np.zeros(len(own), bool))


class Aligned:
    """The links and groups of some documents laid end to end."""

    def __init__(self, tokenizers: TwoTokenizers, a: list[bytes], b: list[bytes]) -> None:
        kind = tokenizers.kind
        self.a, self.b = (np.frombuffer(b"".join(x), kind).astype(np.int64) for x in (a, b))
        self.until_a, self.until_b = (np.cumsum([0, *(len(x) // kind.itemsize for x in y)]) for y in (a, b))
        self.ends_a, self.ends_b = np.cumsum(tokenizers.sizes_a[self.a]), np.cumsum(tokenizers.sizes_b[self.b])
        self.tokenizers = tokenizers

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each piece: the links' id pairs as one number, their A and B tokens' places, and which end a group."""
        for at_a, at_b, ends in overlaps(self.ends_a, self.ends_b):
            yield self.a[at_a] * len(self.tokenizers.sizes_b) + self.b[at_b], at_a, at_b, ends

    def groups(self, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
        """Each document's groups as text; ``ends_a`` and ``ends_b`` are 1 for the tokens that close one."""
        words = self.tokenizers.words
        group_a, group_b = (np.cumsum(x) - x for x in (ends_a, ends_b))
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + np.searchsorted(group_b, group_a)] = self.a * 2 + ends_a
        codes[np.arange(len(self.b)) + np.searchsorted(group_a, group_b, "right")] = (self.b + len(self.tokenizers.sizes_a)) * 2 + ends_b
        until = (self.until_a + self.until_b).tolist()
        return ["".join([words[x] for x in codes[i:j].tolist()])[:-1] for i, j in zip(until, until[1:], strict=False)]


def in_parts(batches: Iterator[pa.RecordBatch], column: str, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut so that ``column`` has about ``size`` bytes in each, or one row."""
    for batch in batches:
        until = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(until, (until[begin - 1] if begin else 0) + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def pair_scores(aligned: Aligned, keys: np.ndarray, counts: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each document its links, those of a pair that is ``best`` for its B id and the sum of the ``counts``; and the marks that close groups.

    ``keys`` are the sorted id pairs known here; links of others add nothing.
    """
    sums = np.zeros((3, len(aligned.until_a) - 1), np.int64)
    ends_a, ends_b = np.zeros(len(aligned.a), np.int64), np.zeros(len(aligned.b), np.int64)
    for pairs, at_a, at_b, ends in aligned.links():
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        known = keys[at] == pairs
        doc = np.searchsorted(aligned.until_a, at_a, "right") - 1
        for row, values in zip(sums, (np.ones(len(at)), best[at] & known, counts[at] * known), strict=True):
            row += np.bincount(doc, values, len(row)).astype(np.int64)
        ends_a[at_a[ends]] = ends_b[at_b[ends]] = 1
    return sums, ends_a, ends_b


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, slice_pairs: int = 4_000_000) -> DataFrame:
    """Align both tokenizers' tokens over all documents (doc_id, text).

    Returns per document its numbers of A tokens, B tokens, groups and links;
    ``n_best``, the links whose pair is linked as often as any pair of its B id, over
    all documents; ``count_sum``, the sum over its links of how often their pair is
    linked; and ``groups``: ids of A, ``|``, ids of B, with ``;`` between groups.

    Texts that are null, empty, or that the tokens of either don't give back have no
    tokens: zeros and empty groups. Repeated documents count as often as they come.
    The files are by default those of the folder that ``TOKENIZER_DIR`` names.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    files = byte_file or os.path.join(folder, "byte_bpe_50k.json"), piece_file or os.path.join(folder, "piece_bpe_32k.model")

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, "text"):
            a, b = two_tokenizers(*files).ids(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "a", "b"])

    def aligned_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
        for part in in_parts(batches, "a"):
            yield part, Aligned(two_tokenizers(*files), part["a"].to_pylist(), part["b"].to_pylist())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, aligned in aligned_parts(batches):
            for pairs, *_ in aligned.links():
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(pairs, return_counts=True))], ["pair", "n"])

    zero = F.lit(0).cast("long")
    ids = docs.select("doc_id", "text").mapInArrow(tokenized, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("a binary, b binary")]))
    tokens = stored(ids.withColumns({"n_best": zero, "count_sum": zero}), "token-ids")
    counts = tokens.select("a", "b").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    one_b = Window.partitionBy(F.col("pair") % len(two_tokenizers(*files).sizes_b))
    counts = stored(counts.select("pair", "n", (F.col("n") == F.max("n").over(one_b)).alias("best")), "pair-counts")
    slices = max(1, -(-counts.count() // slice_pairs))
    for i in range(slices):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).orderBy("pair").toArrow()
        # a pair that no text has, so that there is always one to look up
        known = spark.sparkContext.broadcast([np.append(own[c].to_numpy(), np.array([x], t)) for c, x, t in (("pair", 2**62, np.int64), ("n", 0, np.int64), ("best", 0, bool))])

        def added(batches: Iterator[pa.RecordBatch], known=known, last=i == slices - 1) -> Iterator[pa.RecordBatch]:
            for part, aligned in aligned_parts(batches):
                (links, *more), ends_a, ends_b = pair_scores(aligned, *known.value)
                totals = [pa.array(part[c].to_numpy() + x) for c, x in zip(("n_best", "count_sum"), more, strict=True)]
                if not last:
                    yield pa.RecordBatch.from_arrays([part["doc_id"], part["a"], part["b"], *totals], part.schema.names)
                    continue
                closed = np.append(0, np.cumsum(ends_a))[aligned.until_a]
                figures = [*map(np.diff, (aligned.until_a, aligned.until_b, closed)), links]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, figures), *totals, pa.array(aligned.groups(ends_a, ends_b), pa.string())], ["doc_id", *FIGURES, "groups"])

        if i < slices - 1:
            tokens = stored(tokens.mapInArrow(added, tokens.schema), "token-ids")
    figures = T.StructType([T.StructField(x, T.LongType()) for x in FIGURES])
    return tokens.mapInArrow(added, T.StructType([tokens.schema["doc_id"], *figures, T.StructField("groups", T.StringType())]))
