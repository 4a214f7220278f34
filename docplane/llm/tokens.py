"""Token ids of whole texts, computed once per distinct word."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docplane.llm.text import Memo

#: Marks that may follow a word. An apostrophe may begin a word's ending, so it is none.
MARKS = string.punctuation.replace("'", "").encode()


def default_vocabulary() -> str:
    """The vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordTokens:
    """``ids(text)`` equals ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    For vocabularies that lower-case, drop white space and never join words:
    each white-space separated chunk then has ids of its own. Texts are taken
    together, so that each distinct chunk is looked up once for all of them. Words
    are remembered without the marks after them; those of letters only, by far the
    most frequent ones, skip the tokenizer's normaliser and splitter.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words = Memo(self._word)
        self.others = Memo(self._whole, 100_000)

    def _whole(self, chunk: bytes) -> bytes:
        return array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()

    def _word(self, word: bytes) -> bytes | None:
        """The ids of a word of letters, which marks after it do not change; None for others."""
        if word.isalpha() or not word:
            letters = word.decode()
        elif (text := word.decode()).isalpha() and text == text.lower() and is_normalized("NFC", text):
            letters = "".join([self.letters[b] for b in word])
        else:
            return None
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _chunks(self, chunks: Iterable[bytes]) -> list[bytes]:
        """The ids of each chunk."""
        out, known, others = [], self.words, self.others
        for chunk in chunks:
            word = chunk.rstrip(MARKS)
            ids = known[word]
            if ids is None:
                ids = others[chunk]
            elif len(word) < len(chunk):
                ids += others[chunk[len(word) :]]
            out.append(ids)
        return out

    def lists(self, texts: pa.Array, end: int | None = None, at_once: int = 100_000) -> pa.Array:
        """The ids of each text as little-endian 32-bit numbers, followed by ``end`` if given; a null text has none of its own.

        The ids of about ``at_once`` chunks take memory beside the result at a time.
        """
        texts = pc.fill_null(texts, "")
        # special tokens are matched before lower-casing, so texts that may hold some are taken whole
        special = pc.match_substring(texts, "<|")
        whole = [self._whole(x.encode()) for x in texts.filter(special).to_pylist()]
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(special, "", texts)))
        bounds, chunks = split.offsets.to_numpy().copy(), split.flatten().dictionary_encode()
        del split
        found = self._chunks(chunks.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False))
        number = chunks.indices.to_numpy().copy()
        del chunks
        # a text that was taken whole has left one empty chunk
        number[bounds[:-1][special.to_numpy(zero_copy_only=False)]] = len(found) + np.arange(len(whole))
        found += [*whole, b"" if end is None else np.uint32(end).tobytes()]
        number = np.insert(number, bounds[1:], len(found) - 1)

        known, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int32, len(found)) // 4
        bounds = np.append(0, np.cumsum(sizes[number], dtype=np.int64))[bounds + np.arange(len(bounds))] * 4
        starts, ids = np.cumsum(sizes) - sizes, []
        for i in range(0, len(number), at_once):
            own = number[i : i + at_once]
            places = np.repeat(starts[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])
            ids.append(known[places + np.arange(len(places))])
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(ids))])

    def ids(self, text: str | None) -> np.ndarray:
        raw = (text or "").encode("utf-8", "replace")
        return np.frombuffer(self.lists(pa.array([raw.decode()]))[0].as_py(), "<u4")


@cache
def word_tokens(path: str) -> WordTokens:
    """One tokenizer per process and file."""
    return WordTokens(path)
