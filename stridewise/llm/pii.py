"""Personal data in text: fixed patterns, and a model for what they miss.

Patterns find e-mail and IP addresses, payment cards and phone numbers. A
semi-Markov conditional random field then reads the places where numbers or "@"
stand. It scores whole candidate spans of up to ``LONGEST`` words by features
such as digit count, checksum, separators and the words around, and dynamic
programming picks the boundaries and types that are jointly best. Spans it is
sure of, and that no pattern has found, are added.

The model learns from the patterns' own finds in a bounded sample, shown again
without their leading mark, so that it can know them in other forms. The sample
holds so many pieces of text of each kind, however rare personal data is.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.secret_scan import joined_spans

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# possessive runs and the look-behind keep long digit runs linear; the matches are the same
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
MARKED = re.compile(r"[0-9@]")
LONGEST = 5
CONTEXT = 2
# Words whose features are held at once; a table of numbers is one long region
TOGETHER = 512
SURE = 4.0
# Pieces of text to learn from: for each kind that the patterns find in them, and without any
PIECES_PER_KIND = 120
PLAIN_PIECES = 240

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a number passes the payment cards' checksum."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their "@" so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        else:
            free = max(free, start)
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start, then kind."""
    spans = [(a, b, "email") for a, b in emails(text)] if "@" in text else []
    spans += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        number = digits_of(m[0]) if len(m[0]) < 40 else ""
        if 14 <= len(number) <= 19 and luhn(number):
            spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring words with a digit or "@", and ``CONTEXT`` words around them, as (start, end)."""
    recent: list[tuple[int, int]] = []
    current: list[tuple[int, int]] = []
    after = 0
    for m in WORD.finditer(text):
        if MARKED.search(m[0]):
            if not current:
                current = recent[-CONTEXT:]
            current.append(m.span())
            after = CONTEXT
        elif current:
            current.append(m.span())
            after -= 1
            if not after:
                yield current
                recent, current = current[-CONTEXT:], []
                continue
        recent = [*recent[-CONTEXT + 1:], m.span()]
    if current:
        yield current


def span_features(text: str, words: list[tuple[int, int]], first: int, last: int) -> list[float]:
    """Features of the whole span from word ``first`` to ``last``."""
    span = text[words[first][0]:words[last][1]].strip(".,;:!?\"'()[]<>|#$%&*")
    digits = digits_of(span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    edge = text[words[first][0]:words[first][1]], text[words[last][0]:words[last][1]]
    before = text[words[first - 1][0]:words[first - 1][1]].lower() if first else ""
    return [
        1.0, float(last > first), float(last - first), float(letters > 0), float(n == 0),
        float("@" in span), float("@" in span and "." in span.split("@")[-1]), float(span.count("@") > 1),
        float(span.count(".") == 3 and not letters), float(span.startswith("+")),
        float("(" in span or ")" in span), float("-" in span), float(n < 7), float(7 <= n < 10), float(10 <= n <= 13),
        float(14 <= n <= 19), float(n > 19), float(14 <= n <= 19 and not letters and luhn(digits)),
        float(not MARKED.search(edge[0]) or not MARKED.search(edge[1])),
        float(any(w in before for w in ("tel", "phone", "call", "fax"))),
        float(any(w in before for w in ("card", "visa", "mail", "ip"))), float(len(span) > 60),
    ]


def lattice(text: str, words: list[tuple[int, int]], first: int = 0, end: int | None = None) -> np.ndarray:
    """Features of the spans that start at words ``first`` to ``end``: starts x LONGEST x features."""
    starts = range(first, len(words) if end is None else min(end, len(words)))
    width = len(span_features(text, words, 0, 0))
    out = np.zeros((len(starts), LONGEST, width))
    for k, a in enumerate(starts):
        for d in range(min(LONGEST, len(words) - a)):
            out[k, d] = span_features(text, words, a, a + d)
    return out


@dataclass
class SpanModel:
    """Weights (features x labels; label 0 is ordinary text) and label transitions."""

    weights: np.ndarray
    follows: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        s = features @ self.weights
        s[:, 1:, 0] = -np.inf  # ordinary text comes word by word
        return s


def logsum(x: np.ndarray, axis: int) -> np.ndarray:
    high = np.max(x, axis=axis, keepdims=True)
    high = np.where(np.isfinite(high), high, 0.0)
    with np.errstate(divide="ignore"):
        return np.squeeze(high, axis) + np.log(np.exp(x - high).sum(axis=axis))


def expectations(model: SpanModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each (start, length, label), and of each label following another."""
    s, n = model.scores(features), len(features)
    labels = model.follows.shape[0]
    forward = np.full((n + 1, labels), -np.inf)   # best label of a span that ends here
    forward[0, 0] = 0.0
    into = np.full((n + 1, labels), -np.inf)      # paths up to here, by the label to come
    for at in range(n + 1):
        if at:
            ends = np.array([into[at - d - 1] + s[at - d - 1, d] for d in range(min(LONGEST, at))])
            forward[at] = logsum(ends, 0)
        into[at] = logsum(forward[at][:, None] + model.follows, 0)
    out_of = np.full((n + 1, labels), -np.inf)    # paths from here on, by the label before
    out_of[n] = 0.0
    starts = np.full((n, labels), -np.inf)
    for at in range(n - 1, -1, -1):
        nexts = np.array([s[at, d] + out_of[at + d + 1] for d in range(min(LONGEST, n - at))])
        starts[at] = logsum(nexts, 0)
        out_of[at] = logsum(model.follows + starts[at][None, :], 1)
    total = logsum(forward[n], 0)
    spans = np.zeros_like(s)
    for d in range(min(LONGEST, n)):
        a = np.arange(n - d)
        spans[a, d] = np.exp(into[a] + s[a, d] + out_of[a + d + 1] - total)
    steps = sum(np.exp(forward[at][:, None] + model.follows + starts[at][None, :] - total) for at in range(n))
    return spans, steps


def best_spans(model: SpanModel, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, float]]:
    """Best joint choice of spans: (first word, last word, label, lead over ordinary text).

    Only the last ``LONGEST`` places a span can start from are kept, each with the
    spans chosen up to there as a linked list, whose older part the choices share.
    """
    labels = model.follows.shape[0]
    best, chosen = np.full(labels, -np.inf), [None] * labels
    best[0] = 0.0
    recent: deque = deque(maxlen=LONGEST)
    for at in range(len(words)):
        if at % TOGETHER == 0:
            scores = model.scores(lattice(text, words, at, at + TOGETHER))
        paths = best[:, None] + model.follows
        recent.appendleft((paths.max(axis=0), paths.argmax(axis=0).tolist(), chosen, scores[at % TOGETHER]))
        best, chosen, plain = np.full(labels, -np.inf), [None] * labels, 0.0
        for d, (into, before, earlier, own) in enumerate(recent):
            values = into + own[d]
            plain += own[0, 0]
            for label in np.flatnonzero(values > best).tolist():
                best[label] = values[label]
                chosen[label] = earlier[before[label]]
                if label:
                    chosen[label] = (at - d, at, label, float(own[d, label] - plain)), chosen[label]
    found, link = [], chosen[int(best.argmax())]
    while link:
        span, link = link
        found.append(span)
    return found[::-1]


def labelled_words(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The patterns' spans as (first word, length, label) over all ``words``."""
    spans, out, at = pattern_spans(text), [], 0
    while at < len(words):
        hit = next((x for x in spans if x[0] < words[at][1] and x[1] > words[at][0]), None)
        last = at
        while hit and last + 1 < len(words) and words[last + 1][0] < hit[1]:
            last += 1
        if hit and last - at < LONGEST:
            out.append((at, last - at, 1 + KINDS.index(hit[2])))
        else:
            out += [(k, 0, 0) for k in range(at, last + 1)]
        at = last + 1
    return out


def fit_spans(examples: list[str], rounds: int = 12, rate: float = 0.3, penalty: float = 1e-4) -> SpanModel:
    """Maximise the conditional likelihood of the patterns' spans in short pieces of text."""
    data = []
    for text in examples:
        words = [m.span() for m in WORD.finditer(text)]
        if not words:
            continue
        gold = labelled_words(text, words)
        data.append((lattice(text, words), gold))
        if "+" in text:  # the same number without its mark is still a phone number
            bare = text.replace("+", " ")
            spots = [m.span() for m in WORD.finditer(bare)]
            if len(spots) == len(words):
                data.append((lattice(bare, spots), gold))
    width = len(span_features("a", [(0, 1)], 0, 0))
    model = SpanModel(np.zeros((width, 1 + len(KINDS))), np.zeros((1 + len(KINDS), 1 + len(KINDS))))
    sums = np.full(model.weights.shape, 1e-6), np.full(model.follows.shape, 1e-6)
    for _ in range(rounds):
        for k in range(0, len(data), 50):
            slope, turn = -penalty * model.weights, -penalty * model.follows
            for features, gold in data[k:k + 50]:
                spans, steps = expectations(model, features)
                slope = slope - np.einsum("adf,adl->fl", features, spans)
                turn = turn - steps
                before = 0
                for a, d, label in gold:
                    slope[:, label] += features[a, d]
                    turn[before, label] += 1
                    before = label
            for value, gradient, total in ((model.weights, slope, sums[0]), (model.follows, turn, sums[1])):
                total += gradient ** 2
                value += rate * gradient / np.sqrt(total)
    return model


def short_pieces(text: str) -> list[str]:
    """The regions of a text that are short enough to learn from."""
    if not MARKED.search(text):
        return []
    pieces = [text[words[0][0]:words[-1][1]] for words in regions(text) if len(words) <= 12]
    return [piece for piece in pieces if len(piece) < 400]


def fit_pii(documents: DataFrame, text_col: str = "text", per_kind: int = PIECES_PER_KIND,
            plain: int = PLAIN_PIECES) -> SpanModel:
    """Learn from short pieces of text around numbers and "@".

    At most ``per_kind`` pieces are drawn for each kind of personal data, and
    ``plain`` pieces without any.
    """

    @F.pandas_udf("array<struct<piece: string, kind: string>>")
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"piece": piece, "kind": kind} for piece in short_pieces(t)
                           for kind in sorted({k for _, _, k in pattern_spans(piece)}) or ["plain"]]
                          for t in texts], dtype=object)

    found = documents.select(F.inline(pieces(F.coalesce(F.col(text_col), F.lit(""))))).distinct()
    # the rank is cut before the shuffle too, so a common kind does not land in one task
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("piece"), "piece"))
    drawn = (found.withColumn("_rank", rank).where(F.col("_rank") <= max(per_kind, plain))
                  .where(F.col("_rank") <= F.when(F.col("kind") == "plain", plain).otherwise(per_kind)))
    texts = {r["piece"] for r in drawn.select("piece").collect()}
    return fit_spans(sorted(texts, key=lambda t: (zlib.crc32(t.encode()), t)))


def find_personal_data(text: str | None, model: SpanModel | None = None) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the model's additions; ends are exclusive."""
    if not text or not MARKED.search(text):
        return [], []
    base = pattern_spans(text)
    if model is None:
        return base, base
    added, (starts, ends) = [], joined_spans(base)
    for words in regions(text):
        for a, b, label, lead in best_spans(model, text, words):
            start, end = words[a][0], words[b][1]
            raw = text[start:end]
            start += len(raw) - len(raw.lstrip(".,;:!?\"'[]<>|#$%&*"))
            end -= len(raw) - len(raw.rstrip(".,;:!?\"'[]<>|#$%&*"))
            before_end = bisect_left(starts, end)
            if lead >= SURE and start < end and not (before_end and ends[before_end - 1] > start):
                added.append((start, end, KINDS[label - 1]))
    return base, sorted([*base, *added], key=lambda s: (s[0], KINDS.index(s[2])))


def with_personal_data(documents: DataFrame, model: SpanModel | None, text_col: str = "text",
                       output: str = "personal_data") -> DataFrame:
    """Append a struct: count per pattern, ``pattern_spans`` and ``spans`` as kind:start:end lists.

    Offsets are code points. NULL and empty texts have no spans.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, pattern_spans string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, found = find_personal_data(text, model)
                kinds = [kind for _, _, kind in base]
                rows.append((*(kinds.count(k) for k in KINDS), *(",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
                                                                 for spans in (base, found))))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "pattern_spans", "spans"])

    return documents.withColumn(output, scan(text_col))
