"""Document quality from text statistics, by regularised quadratic discriminants.

Each text becomes a short vector of transformed statistics. Both classes get a
normal density whose covariance is shrunk towards the pooled one and towards a
multiple of the identity. The score is the difference of the two log-densities,
whose Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.common import fit_logistic, labelled_sample, sigmoid

UPPER = string.ascii_uppercase.encode()
LOWER = string.ascii_lowercase.encode()
DIGITS = string.digits.encode()
SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@/"
STOPS = b".,;:"
SHOUTS = b"!?"


def statistics(text: str | None) -> list[float]:
    """Length, word shape, character mix and repetition of a text; shares are on a square-root scale."""
    raw = (text or "").encode()
    words = raw.split()
    size, n = max(len(raw), 1), max(len(words), 1)
    lines = [line for line in raw.split(b"\n") if line]

    def share(chars: bytes) -> float:
        return ((len(raw) - len(raw.translate(None, chars))) / size) ** 0.5

    letters = share(UPPER + LOWER)
    return [
        np.log1p(len(words)),
        np.log1p(len(raw) / n),
        share(UPPER) / max(letters, 0.05),
        share(DIGITS),
        share(SYMBOLS),
        share(STOPS),
        share(SHOUTS),
        (len(set(words)) / n) ** 0.5 - 0.1 * np.log1p(n) ** 0.5,
        (1 - len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1)) ** 0.5 if n > 2 else 0.0,
        (1 - len(set(lines)) / max(len(lines), 1)) ** 0.5,
    ]


@dataclass
class QuadraticModel:
    """Two normal densities on standardised statistics and the mapping of their difference."""

    centre: np.ndarray
    spread: np.ndarray
    means: list[np.ndarray] = field(default_factory=list)
    factors: list[np.ndarray] = field(default_factory=list)   # inverse Cholesky factors
    offsets: list[float] = field(default_factory=list)        # log-determinants
    weights: tuple[float, float] = (1.0, 0.0)

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0."""
        z = (x - self.centre) / self.spread
        logs = [-0.5 * (((z - m) @ f.T) ** 2).sum(axis=1) - o
                for m, f, o in zip(self.means, self.factors, self.offsets)]
        return logs[1] - logs[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        if len(self.means) < 2:
            return np.full(len(x), sigmoid(np.array(self.weights[1])))
        d = self.difference(x)
        return sigmoid(self.weights[0] * np.sign(d) * np.log1p(np.abs(d)) + self.weights[1])


def fit_quadratic(x: np.ndarray, label: np.ndarray, to_pooled: float = 0.3, to_identity: float = 0.05) -> QuadraticModel:
    """Fit both densities; with one class only, every score is that class's share."""
    if not len(x):
        return QuadraticModel(np.zeros(1), np.ones(1))
    model = QuadraticModel(x.mean(axis=0), x.std(axis=0) + 1e-6)
    z = (x - model.centre) / model.spread
    groups = [z[label == c] for c in (0, 1)]
    if min(map(len, groups)) < 2:
        rate = (label.sum() + 1) / (len(label) + 2)
        model.weights = (0.0, float(np.log(rate / (1 - rate))))
        return model
    within = [np.cov(g, rowvar=False) for g in groups]
    pooled = sum(c * len(g) for c, g in zip(within, groups)) / len(z)
    for group, own in zip(groups, within):
        weight = to_pooled if len(group) > 10 * z.shape[1] else 0.9
        cov = (1 - weight) * own + weight * pooled
        cov = (1 - to_identity) * cov + to_identity * np.trace(cov) / len(cov) * np.eye(len(cov)) + 1e-6 * np.eye(len(cov))
        lower = np.linalg.cholesky(cov)
        model.means.append(group.mean(axis=0))
        model.factors.append(np.linalg.inv(lower))
        model.offsets.append(float(np.log(np.diag(lower)).sum()))
    d = model.difference(x)
    model.weights = tuple(fit_logistic((np.sign(d) * np.log1p(np.abs(d)))[:, None], label.astype(float)))
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, usable=None, sample_size: int = 20000) -> QuadraticModel:
    """Learn from at most ``sample_size`` documents with a ``quality`` label."""

    @F.pandas_udf("array<double>")
    def text_statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    sample = labelled_sample(documents.select("doc_id", "text"), labels, "quality", sample_size, usable)
    rows = sample.select("label", text_statistics("text").alias("x")).collect()
    return fit_quadratic(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))


def with_quality(documents: DataFrame, model: QuadraticModel, text_col: str = "text",
                 output: str = "quality_score") -> DataFrame:
    """Append the probability of good quality; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(model.score(x) if len(texts) else [], dtype="float64")

    return documents.withColumn(output, judge(text_col))
