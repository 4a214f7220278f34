"""Quality rules as a cascade: a document is rejected by the first rule that it breaks.

Rules differ in what they cost and in how much they reject. Both are estimated on a
sample, and the rules then run in the order of rejections per second, each judged
on the documents that the rules before it let through. The order saves time only: a
document is kept if it breaks no rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.llm.text import WORD_HASHES, run_hashes

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a run that counts as repeated when it comes again.
WINDOW = 8


class Measures:
    """Counts of one whole text, each made when first asked for. Words lie between ASCII white space."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "replace").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines with a word."""
        return [x for x in self.text.split("\n") if x.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in runs of eight words that the text has twice or more, the first time included."""
        runs = run_hashes(np.frombuffer(b"".join(map(WORD_HASHES.__getitem__, self.words)), np.uint64), WINDOW)
        _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        change = np.zeros(self.n_words + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
        return int((np.cumsum(change) > 0).sum())

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))


@dataclass(frozen=True)
class Rule:
    """A text breaks the rule if ``broken`` says so of its measures."""

    name: str
    broken: Callable[[Measures], bool]


#: A text that breaks one of these fails whatever else is asked of it.
BASE = (
    Rule("few words", lambda m: m.n_words < 20),
    Rule("repeated runs", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
)
RULES = (
    Rule("word length", lambda m: not 3 * m.n_words <= m.word_chars <= 12 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("few letters", lambda m: 10 * m.n_letters < 7 * m.word_chars),
    Rule("capitals", lambda m: 10 * m.n_capitals > 4 * m.n_letters),
    Rule("few different words", lambda m: 10 * len(set(m.words)) < m.n_words),
    Rule("stutter", lambda m: 5 * sum(map(eq, m.words, m.words[1:])) > m.n_words),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def try_rules(sample: DataFrame, rules: Sequence[Rule]) -> tuple[np.ndarray, np.ndarray]:
    """Which documents of a small ``sample`` (text) break which rule, and the seconds that each rule takes."""

    @F.pandas_udf("broken array<boolean>, seconds array<double>")
    def tried(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            broken, seconds = [], []
            for rule in rules:
                began = time.perf_counter()
                broken.append(rule.broken(Measures(text)))  # measures anew, so that no rule pays for another
                seconds.append(time.perf_counter() - began)
            rows.append((broken, seconds))
        return pd.DataFrame(rows, columns=["broken", "seconds"])

    rows = sample.select(tried("text").alias("t")).select("t.*").collect()
    shape = len(rows), len(rules)
    return np.array([r["broken"] for r in rows], bool).reshape(shape), np.array([r["seconds"] for r in rows], float).reshape(shape).sum(0)


def cascade_order(broken: np.ndarray, seconds: np.ndarray) -> list[int]:
    """The rules' places in the order of rejections per second, each time among the documents still there."""
    left, order = np.ones(len(broken), bool), []
    while len(order) < broken.shape[1]:
        rate = broken[left].sum(0) / np.maximum(seconds, 1e-12)
        # rules that reject nothing more come last, the cheapest first
        best = min(set(range(broken.shape[1])) - set(order), key=lambda i: (-rate[i], seconds[i], i))
        order.append(best)
        left &= ~broken[:, best]
    return order


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE, counts: Sequence[str] = COUNTS, sample: int = 2000) -> DataFrame:
    """``docs`` with the asked ``counts`` of each text, ``base_failed`` and ``kept``.

    ``base_failed``: the text breaks a rule of ``base``. ``kept``: it breaks none of
    ``base`` and none of ``rules``. Only documents that pass the base meet the rules, and
    they meet them in the order that about ``sample`` documents suggest; the order never
    changes a result. A null text counts as empty. Columns that ``docs`` has already under
    one of these names are replaced.
    """
    share = min(1.0, 2 * sample / max(1, docs.count()))
    broken, seconds = try_rules(docs.select("text").sample(share, seed=0).limit(sample), [*base, *rules])
    passed = ~broken[:, : len(base)].any(1)
    ordered = [rules[i] for i in cascade_order(broken[passed, len(base) :], seconds[len(base) :])]
    result = T.StructType([*(T.StructField(x, T.LongType()) for x in counts), T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    @F.pandas_udf(result)
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            of = Measures(text)
            failed = any(rule.broken(of) for rule in base)
            kept = not failed and not any(rule.broken(of) for rule in ordered)
            rows.append((*(getattr(of, x) for x in counts), failed, kept))
        return pd.DataFrame(rows, columns=result.names)

    new = {x.lower() for x in result.names}
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]).alias("doc"), judged("text").alias("found"))
    return found.select("doc.*", "found.*")
