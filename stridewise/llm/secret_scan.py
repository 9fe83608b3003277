"""Credentials in text: known patterns, and strings too random to be words.

Patterns find assignments ("token = ..."), access key ids and long hex runs. A
window then slides over every other long string; its Shannon entropy is kept up
to date as one character enters and one leaves. Strings whose highest entropy
reaches the limit of their character class are secrets too, unless they match an
allow-list (identifiers, placeholders). Of an address, only the host and path parts
made of plain words are allowed; its user-info, query and other path parts are
searched one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Lowest entropy, in bits per character of a 20-character window, that counts as random
LIMITS = {"hex": 3.0, "alphanumeric": 3.7, "base64": 3.8}
ALLOWED = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"       # UUID
    r"|(?=.*(example|sample|placeholder|changeme|dummy|your[_-])).*"
    r"|[a-z]+([-_/][a-z]+)+[0-9]{0,4}"                 # slugs and paths
    r"|(?-i:[A-Z]?[a-z]{2,}([A-Z][a-z]{2,}|By|Of|To|Is|In|On|Id|At|As|Or)+[0-9]{0,4})"  # camel-case names
    r"|[0-9+/_=-]+",                                   # numbers, rules, separators
    re.IGNORECASE)
LONG_RUN = re.compile(rf"\S{{{WINDOW},}}")
ADDRESS_MARK = re.compile(r"://|www\.|@")
QUERY_START = re.compile(r"[?#]")
PATH_PART = re.compile(r"[^/=]{20,}=*")
QUERY_VALUE = re.compile(r"(?:(?<==)|\A)[^=]{20,}=*")
PLAIN_PART = re.compile(r"([A-Z]?[a-z]+|[0-9]+)([-_+]([A-Z]?[a-z]+|[0-9]+))*=*")
STEP = np.arange(WINDOW + 1)
# n * log2(n) for each count a window can hold
N_LOG_N = (STEP * np.log2(np.maximum(STEP, 1))).tolist()


def character_class(string: str) -> str | None:
    """Class whose entropy limit applies; None for strings that random keys don't look like."""
    lower = any("a" <= c <= "z" for c in string)
    upper = any("A" <= c <= "Z" for c in string)
    digits = sum("0" <= c <= "9" for c in string)
    if not (lower or upper) or (digits < 2 and not (lower and upper)):
        return None
    if not set(string.lower()) - set("0123456789abcdef"):
        return "hex"
    if not (lower and upper) and digits * 8 < len(string):
        return None
    return "alphanumeric" if string.isalnum() else "base64"


def highest_entropy(string: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy of any ``window`` neighbouring characters."""
    width = min(window, len(string))
    if not width:
        return 0.0
    counts: dict[str, int] = {}
    load = 0.0  # sum of n log n over the characters inside
    lowest = float("inf")
    for at, char in enumerate(string):
        n = counts.get(char, 0)
        load += N_LOG_N[n + 1] - N_LOG_N[n]
        counts[char] = n + 1
        if at >= width:
            gone = string[at - width]
            n = counts[gone]
            load += N_LOG_N[n - 1] - N_LOG_N[n]
            counts[gone] = n - 1
        if at >= width - 1:
            lowest = min(lowest, load)
    return N_LOG_N[width] / width - lowest / width if width == window else np.log2(width) - lowest / width


class Address:
    """Where the parts of an address lie in a run of text without white space."""

    def __init__(self, text: str, mark: re.Match, end: int) -> None:
        self.scheme, self.start = mark[0] == "://", mark.end()
        self.query = next((m.start() for m in QUERY_START.finditer(text, self.start, end)), end)
        self.path = text.find("/", self.start, end)
        self.path = end if self.path < 0 else self.path
        self.user_end = text.rfind("@", self.start, min(self.query, self.path)) if self.scheme else -1


def searched_parts(text: str, address: Address | None, start: int, end: int) -> list[tuple[int, int]]:
    """The parts of a long string that may be keys: all of it, or inside an address all but host and plain words."""
    if address is None or address.start > start + 2:
        return [] if text[end:end + 1] == "@" else [(start, end)]
    if address.query < start + 2:
        parts = QUERY_VALUE.finditer(text[start:end])
    else:
        host_end = start
        if address.path >= start + 2 and address.user_end < end:
            host_end = text.find("/", start + 2 * text.startswith("//", start), end)
            if host_end < 0:
                return []
        parts = PATH_PART.finditer(text[start:end], host_end - start)
    return [(start + m.start(), start + m.end()) for m in parts if not PLAIN_PART.fullmatch(m[0])]


def joined_spans(spans: list[tuple]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover together."""
    starts, ends = [], []
    for start, end, *_ in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start, then kind; ends are exclusive.

    Entropy spans don't overlap pattern spans.
    """
    if not text:
        return []
    spans = []
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if max(map(len, text.split()), default=0) >= WINDOW:
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
        starts, ends = joined_spans(spans)
        for run in LONG_RUN.finditer(text):
            mark = ADDRESS_MARK.search(text, *run.span())
            address = Address(text, mark, run.end()) if mark else None
            for m in CANDIDATE.finditer(text, *run.span()):
                for a, b in searched_parts(text, address, *m.span()):
                    before_end = bisect_left(starts, b)
                    part = text[a:b]
                    kind = character_class(part)
                    if (kind and not (before_end and ends[before_end - 1] > a) and not ALLOWED.fullmatch(part)
                            and highest_entropy(part) >= LIMITS[kind]):
                        spans.append((a, b, "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """``text`` with each secret replaced by a mark that names its kind."""
    if not spans:
        return text
    pieces, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            pieces += [text[at:start], f"[{kind} secret removed]"]
        elif end > at:
            pass  # overlaps the one before: its tail goes too
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def with_secrets(documents: DataFrame, text_col: str = "text", output: str = "secrets") -> DataFrame:
    """Append a struct: count per pattern, ``pattern_spans`` and ``spans`` as kind:start:end lists, ``clean_text``.

    Offsets are code points. A NULL text has no secrets and stays NULL in
    clean_text.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_entropy long, pattern_spans string, "
                  "spans string, clean_text string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = find_secrets(text)
                kinds = [kind for _, _, kind in found]
                listed = [f"{kind}:{a}:{b}" for a, b, kind in found]
                rows.append((*(kinds.count(k) for k in KINDS),
                             ",".join(x for x in listed if not x.startswith("entropy")), ",".join(listed),
                             redact(text, found)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_entropy", "pattern_spans",
                                              "spans", "clean_text"])

    return documents.withColumn(output, scan(text_col))
