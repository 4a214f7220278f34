"""Language identification with one Bloom filter whose slices are languages.

Each language's frequent letter n-grams are inserted into a table of bitmasks,
one bit per language. Looking up an n-gram combines the masks at its positions
and so returns every language that has it, in one step. A text's hits are
counted per language, corrected for the filter's false positives, and the
language with the most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docplane.llm.text import for_training, mixed, pieces

UNKNOWN = "und"
SIZES = (2, 3, 4)
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the letter n-grams of a text, in parts of bounded size; anything else counts as one gap.

    Nothing for a text without letters.
    """
    for piece in pieces((text or "").lower(), PIECE, max(SIZES)):
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        codes = np.concatenate(([0], np.where(letter, codes, 0)[kept], [0])).astype(np.uint64)
        for n in SIZES:
            grams = np.full(max(0, len(codes) - n + 1), n, np.uint64)
            for i in range(n):
                grams = (grams << np.uint64(21)) ^ (grams >> np.uint64(43)) ^ codes[i : i + len(grams)]
            yield mixed(grams)


@dataclass
class LanguageFilter:
    """``table[w]`` holds languages 64w to 64w+63 as bits; ``false_positive`` is each language's rate."""

    languages: list[str]
    table: np.ndarray
    false_positive: np.ndarray

    @staticmethod
    def positions(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(size - 1)
        return grams & mask, (grams >> np.uint64(32)) & mask

    @classmethod
    def of(cls, grams: pd.DataFrame) -> LanguageFilter:
        """Build the filter from rows of (lang, gram)."""
        languages = sorted(grams["lang"].unique())
        largest = int(grams["lang"].value_counts().max()) if len(grams) else 1
        size = 1 << max(10, (16 * largest).bit_length())
        table = np.zeros(((len(languages) + 63) // 64, size), np.uint64)
        rates = np.zeros(len(languages))
        for i, (_, own) in enumerate(grams.groupby("lang", sort=True)):
            bit = np.uint64(1 << i % 64)
            for at in cls.positions(own["gram"].to_numpy().astype(np.int64).view(np.uint64), size):
                table[i // 64, at] |= bit
            rates[i] = np.count_nonzero(table[i // 64] & bit) / size
        return cls(languages, table, rates**2)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and its share of all languages' corrected hits."""
        total, hits = 0, np.zeros(len(self.languages))
        for grams in letter_grams(text):
            first, second = self.positions(grams, self.table.shape[1])
            total += len(grams)
            for w, masks in enumerate(self.table):
                found = masks[first] & masks[second]
                for i in range(64 * w, min(64 * w + 64, len(hits))):
                    hits[i] += np.count_nonzero(found & np.uint64(1 << i % 64))
        if not total or not len(hits):
            return UNKNOWN, 0.0
        true = np.maximum(0, (hits - total * self.false_positive) / (1 - self.false_positive))
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / true.sum()) if true.any() else 0.0

    def column(self, text: str = "text") -> Column:
        """The prediction as a column of (lang_pred, score)."""
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score"])

        return predicted(F.col(text))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for grams in letter_grams(text):
                gram, count = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": count})


def fit_languages(docs: DataFrame, per_language: int = 1000, least_share: float = 5e-5) -> LanguageFilter:
    """Learn the filter from ``docs`` (doc_id, text, lang).

    It learns from about ``per_language`` documents of each language, drawn by a
    hash of their ids among those not held out. A language's filter holds the
    n-grams that make up at least ``least_share`` of its text, so the model's
    size does not depend on the number of documents.
    """
    labelled = docs.select("doc_id", "lang", "text").where(for_training() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    drawn = (F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1))) * F.col("rows") < F.lit(per_language * (1 << 31))
    # one row for each language, as the model itself has: small enough to send to every executor
    grams = labelled.join(F.broadcast(counts), "lang").where(drawn).select("lang", "text").mapInPandas(_counted, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    return LanguageFilter.of(grams.join(totals, "lang").where(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas())


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when nothing was learned; of equal languages the first by name wins.
    Columns of ``docs`` with these names are replaced.
    """
    out = docs.drop("lang_pred", "score")
    return out.withColumn("_found", model.column()).select(*out.columns, "_found.*")
