"""Small helpers that the text operators share: memoised words, hashed words and the training split."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


class Memo(dict):
    """``memo[key]`` computes a value once; it starts afresh when it holds ``limit`` values."""

    def __init__(self, compute: Callable, limit: int = 500_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


#: 64-bit hashes of words, as 8 bytes; one memo per Python worker.
WORD_HASHES = Memo(lambda word: xxhash.xxh3_64_intdigest(word).to_bytes(8, "little"))


def hashed_words(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words lie between ASCII white space, and A-Z counts as a-z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.frombuffer(b"".join(map(WORD_HASHES.__getitem__, words)), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (one-to-one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values; none if there are fewer."""
    count = len(values) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = mixed(total + values[i : i + count])
    return total


def pieces(text: str, size: int, overlap: int = 0) -> Iterator[str]:
    """The whole text in pieces of ``size`` characters, each repeating the last ``overlap`` of the one before."""
    for start in range(0, max(1, len(text) - overlap), size):
        yield text[start : start + size + overlap]


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def for_training(doc_id: str = "doc_id") -> Column:
    """True for documents that models may learn from."""
    return F.col(doc_id).isNotNull() & ~held_out(doc_id)
