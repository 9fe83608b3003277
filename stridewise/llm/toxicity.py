"""Toxic passages, found as the highest-scoring segments of a text.

Fit: words and word beginnings are counted in toxic and in other documents. The
log-odds of each term, with a Dirichlet prior in proportion to its overall
frequency, become its score; terms that don't lean clearly towards toxic text,
and words never seen, cost a constant.

Scan: one pass finds all maximal scoring segments. Scores of segments in clean
text follow an extreme-value law, P(some segment reaches s in n words) =
1 - exp(-K n exp(-lambda s)), whose lambda comes from the clean score
distribution and whose K comes from the clean segments. Segments too unlikely
under it are toxic passages; the least likely sum of a document's best segments
gives its score, mapped to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.common import fit_logistic, labelled_sample, sigmoid

WORD = re.compile(r"\w+")
BEGINNINGS = (6, 4)
MAX_SCORE = 8.0
LEAST_ODDS = 1.5
KNOWN_WORDS = 500_000


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, most specific first."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Term scores and the extreme-value law of clean text."""

    scores: dict[str, float]
    step: float = -1.0       # score of any other word
    scale: float = 1.0       # lambda
    volume: float = 0.1      # K
    weights: tuple[float, ...] = (1.0, 0.0)


class WordScores(dict):
    """Scores by word, filled in as words are met."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        scores = self.model.scores
        value = next((scores[t] for t in terms_of(word) if t in scores), self.model.step)
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value
        return value


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a score sequence, left to right.

    Each is a run whose score no extension or part exceeds, and they don't
    overlap. Open segments may still grow; each knows the nearest open one before
    it that starts from a lower sum, the only kind it can join. Where there is
    none, no later word can join the open ones either, and they are done. So time
    grows with the number of words, whatever their scores.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    up = np.flatnonzero(scores > 0)
    done: list[tuple[int, int, float]] = []
    open_: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, nearest lower
    for at, before, after in zip(up.tolist(), total[up].tolist(), total[up + 1].tolist()):
        start, lower = at, len(open_) - 1
        while lower >= 0 and open_[lower][2] >= before:
            lower = open_[lower][4]
        while lower >= 0 and open_[lower][3] < after:
            start, _, before, _, further = open_[lower]
            del open_[lower:]
            lower = further
        if lower < 0:
            done += [(a, b, high - low) for a, b, low, high, _ in open_]
            open_.clear()
        open_.append((start, at + 1, before, after, lower))
    return done + [(a, b, high - low) for a, b, low, high, _ in open_]


def surprise(segments: list[float], words: int, model: ToxicityModel) -> float:
    """-log of the smallest probability that clean text has segments summing this high.

    Sums run over the highest segments, down to the last that clean text of this
    length is expected to reach less than once.
    """
    space = log(max(model.volume * max(words, 1), 1e-9))
    excess = sorted((x for x in (model.scale * score - space for score in segments) if x > 0), reverse=True)
    best, total = 0.0, 0.0
    for r, more in enumerate(excess, 1):
        total += more
        # tail of the sum of the r best normalised scores
        best = max(best, total - (r - 1) * log(total) + lgamma(r + 1) + lgamma(r))
    return best


def passages(text: str, known: WordScores) -> tuple[list[tuple[int, int, float]], int]:
    """Maximal segments in words, and the number of words. Repeating a word at once adds nothing."""
    words = WORD.findall(text.lower())
    scores = np.fromiter(map(known.__getitem__, words), float, len(words))
    for at in np.flatnonzero(scores > 0).tolist():
        if at and words[at] == words[at - 1]:
            scores[at] = known.model.step
    return maximal_segments(scores), len(words)


def term_scores(sample: DataFrame, text_col: str, prior: float, least_z: float, max_terms: int) -> dict[str, float]:
    """Log-odds of the terms that lean towards toxic documents by ``least_z`` standard errors or more.

    A term counts once a document, and copies of a passage count once too: a
    toxic count is held to the number of different words seen before the term,
    estimated from which of 64 hash places they fill. ``prior`` is the number of
    imagined documents that share out the terms' overall rates, on top of half a
    document for every term and class.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic, clean, before = Counter(), Counter(), Counter()
            for text, label in zip(rows["text"], rows["label"]):
                words = WORD.findall((text or "").lower())
                if not label:
                    clean.update({t for w in set(words) for t in terms_of(w)})
                    continue
                places = Counter()
                for previous, word in zip(["", *words], words):
                    place = 1 << (crc32(previous.encode()) & 63)
                    for t in terms_of(word):
                        places[t] |= place
                toxic.update(places.keys())
                for t, place in places.items():
                    before[t] |= place
            terms = list(toxic | clean)
            yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms],
                                "before": np.array([before[t] for t in terms], np.uint64).view(np.int64)})

    free = 1 - F.bit_count(F.bit_or("before")) / 64
    counts = (sample.select(F.col(text_col).alias("text"), "label")
                    .mapInPandas(count, "term string, toxic long, clean long, before long")
                    .groupBy("term").agg(F.sum("toxic").alias("documents"), F.sum("clean").alias("clean"),
                                         F.when(free > 0, -64 * F.log(free)).alias("contexts"))
                    .withColumn("toxic", F.least("documents", "contexts")))
    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not n.get(1) or not n.get(0):
        return {}
    expected = (F.col("toxic") + F.col("clean")) * F.lit(prior / (n[0] + n[1])) + 0.5
    a, b = F.col("toxic") + expected, F.col("clean") + expected
    odds = F.log(a / F.lit(n[1] + prior + 1)) - F.log(b / F.lit(n[0] + prior + 1))
    chosen = (counts.where("toxic >= 2").select("term", odds.alias("odds"), F.sqrt(1 / a + 1 / b).alias("error"))
                    .where((F.col("odds") > least_z * F.col("error")) & (F.col("odds") > LEAST_ODDS))
                    .orderBy(F.desc(F.col("odds") / F.col("error")), "term").limit(max_terms))
    return {r["term"]: min(r["odds"], MAX_SCORE) for r in chosen.collect()}


def clean_law(clean: list[tuple[list[float], int]], model: ToxicityModel) -> tuple[float, float]:
    """lambda and K of clean documents, each given as its segment scores and word count."""
    words = sum(n for _, n in clean) or 1
    found = np.array([s for scores, _ in clean for s in scores])
    if len(found) < 10:
        return 1.0, 1.0 / words
    # lambda makes the mean of exp(lambda * score) over clean words one
    rest = max(words - len(found), 1)
    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (np.exp(np.minimum(middle * found, 600)).sum() + rest * exp(middle * model.step)) / words
        low, high = (middle, high) if mean < 1 else (low, middle)
    middle = float(np.median(found))
    return low, float((found >= middle).sum() / words * exp(low * middle))


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable=None, sample_size: int = 20000,
                 max_terms: int = 20000, prior: float = 10.0, least_z: float = 3.0) -> ToxicityModel:
    """Learn the term scores, the clean law and the final mapping.

    Uses at most ``sample_size`` labelled documents (column toxic of ``labels``)
    and keeps at most ``max_terms`` terms. Without both classes no document is
    called toxic.
    """
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", sample_size, usable)
    model = ToxicityModel(term_scores(sample, "text", prior, least_z, max_terms))
    if not model.scores:
        model.weights = (0.0, -10.0)
        return model

    @F.pandas_udf("scores array<double>, words long")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model)
        for texts in batches:
            found = [passages(t or "", known) for t in texts]
            yield pd.DataFrame({"scores": [[s for _, _, s in segments] for segments, _ in found],
                                "words": [n for _, n in found]})

    rows = sample.select("label", scan("text").alias("r")).select("label", "r.*").collect()
    model.scale, model.volume = clean_law([(r["scores"], r["words"]) for r in rows if r["label"] == 0], model)
    evidence = np.array([[np.log1p(surprise(r["scores"], r["words"], model))] for r in rows])
    model.weights = tuple(fit_logistic(evidence, np.array([r["label"] for r in rows], float), ridge=0.1))
    return model


def with_toxicity(documents: DataFrame, model: ToxicityModel, significance: float = 0.01,
                  text_col: str = "text", output: str = "toxicity") -> DataFrame:
    """Append a struct: ``score`` (0 to 1) and ``passages`` (first word, end, score) of each text.

    A passage is listed when clean text of the document's length has one as high
    with a probability below ``significance``. NULL and empty texts have none
    and get the lowest score.
    """

    @F.pandas_udf("score double, passages array<struct<first: int, end: int, score: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model)
        for texts in batches:
            evidence, listed = [], []
            for text in texts:
                segments, words = passages(text or "", known)
                evidence.append(surprise([s for _, _, s in segments], words, model))
                listed.append([{"first": a, "end": b, "score": s} for a, b, s in segments
                               if model.volume * words * exp(-model.scale * s) < significance])
            weight, base = model.weights
            yield pd.DataFrame({"score": sigmoid(weight * np.log1p(np.array(evidence)) + base), "passages": listed})

    return documents.withColumn(output, judge(text_col))
