"""A quality classifier learned from preferences: the Bradley-Terry model.

Every pair of a good and a bad document says that the first is preferred. The
model gives each document a score from features of its text, so that the
logistic loss on the score differences of all pairs is smallest. A quantile of
the scores then divides good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docplane.llm.text import for_training

#: A document is good from this score on.
GOOD = 0.3
PUNCTUATION = [i for i in range(33, 127) if not chr(i).isalnum()]


def features(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text: its characters, words, lines and repetition."""
    raw = (text or "").encode("utf-8", "replace")
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n_chars, n_words, n_lines = max(1, len(raw)), max(1, len(words)), chars[10] + 1
    upper, lower, high = chars[65:91].sum(), chars[97:123].sum(), chars[128:].sum()
    marks = chars[PUNCTUATION] / n_words
    return np.concatenate((
        [
            np.log1p(len(raw)),
            np.log1p(n_chars / n_words),
            np.log1p(n_words / n_lines),
            len(set(words)) / n_words,
            np.log1p(len(set(words))),
            sum(map(eq, words, words[1:])) / n_words,
            upper / max(1, upper + lower),
            (upper + lower + high) / n_chars,
            high / n_chars,
            chars[48:58].sum() / n_chars,
            marks.sum(),
        ],
        np.sqrt(marks),
    ))


def fit_preferences(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Weights that minimise the logistic loss on ``better - worse``, by Newton's method."""
    differences = better - worse
    weights = np.zeros(differences.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        gradient = differences.T @ (p - 1) / len(p) + penalty * weights
        curvature = (differences * (p * (1 - p))[:, None]).T @ differences / len(p) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class QualityModel:
    """Scores texts from 0 to 1; ``GOOD`` and more is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    @classmethod
    def of(cls, rows: np.ndarray, good: np.ndarray, pairs_each: int = 20) -> QualityModel:
        """Learn from labelled feature rows, each paired with up to ``pairs_each`` rows of the other label.

        The cut is the quantile of the scores at the share of bad rows. With one
        label only there are no pairs: all texts then get that label.
        """
        width = rows.shape[1]
        if not len(rows) or good.all() or not good.any():
            return cls(np.zeros(width), np.ones(width), np.zeros(width), 8.0 if len(rows) and not good.any() else -8.0)
        model = cls(rows.mean(0), rows.std(0) + 1e-3, np.zeros(width), 0.0)
        scaled = np.clip((rows - model.mean) / model.scale, -8, 8)
        rng = np.random.default_rng(0)
        best, worst = np.flatnonzero(good), np.flatnonzero(~good)
        size = pairs_each * min(len(best), len(worst)) + max(len(best), len(worst))
        model.weights = fit_preferences(scaled[rng.permutation(np.resize(best, size))], scaled[rng.permutation(np.resize(worst, size))])
        scores = np.sort(model.raw(rows))
        model.cut = float(scores[len(worst) - 1 : len(worst) + 1].mean())
        return model

    def score(self, texts: pd.Series) -> np.ndarray:
        rows = np.stack([features(x) for x in texts]) if len(texts) else np.empty((0, len(self.weights)))
        return 1 / (1 + np.exp(np.clip(self.cut - self.raw(rows), -30, 30) - np.log(GOOD / (1 - GOOD))))

    def column(self, text: str = "text") -> Column:
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(model.score(texts))

        return scored(F.col(text))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Learn from the texts of ``docs`` and ``labels`` (doc_id, quality 0 or 1).

    It learns from at most ``most`` labels, drawn by a hash of the id among
    documents that are not held out; null labels and ids teach nothing.
    """
    drawn = labels.where(for_training() & F.col("quality").isNotNull()).select("doc_id", "quality")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    # at most `most` rows of two numbers: small enough to send to every executor
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select((F.col("quality") > 0).alias("good"), described("text").alias("x")).toPandas()
    return QualityModel.of(np.stack(rows["x"]) if len(rows) else np.empty((0, len(features("")))), rows["good"].to_numpy(bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1: good).

    Null texts score as empty ones; equal texts score alike. Columns of
    ``docs`` with these names are replaced.
    """
    return docs.drop("score", "predicted").withColumn("score", model.column()).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
