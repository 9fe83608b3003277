"""Benchmark items that leaked into training documents.

An item's distinct five-word shingles make a set; it has leaked when a document
holds at least ``containment`` of them. A long document dwarfs a short item, so
their sets look nothing alike. Items are therefore partitioned by size, and for
each size documents are taken in overlapping windows of twice that size: the
window around a leaked passage resembles the item enough for one of the MinHash
values to agree almost surely. Agreeing pairs are then checked on the shingles
themselves.

An item under five words has no shingle. It is looked up as a whole word sequence
and reported as a phrase; as it may be a common one, it drops no document.

Items are searched in blocks of bounded size; each block's index travels to the
tasks, the documents stay where they are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.common import checkpointed

SHINGLE = 5
CONTAINMENT = 0.8
HASHES = 48
# Classes below SHORT, for items of a few shingles, are searched by slices of a document: their many windows take memory
SHORT = 4
SLICE = 1 << 14
BLOCK_ITEMS = 50_000
FILTER_BITS = 18
SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
ODD = np.random.default_rng(7).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode().translate(SPACED).split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per run of ``SHINGLE`` words."""
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = one[:n].copy()
    for k in range(1, SHINGLE):
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ (mixed >> np.uint64(29)) ^ one[k:n + k]
    return mixed


def size_class(positions: int) -> int:
    """Class c holds items of up to 2**c shingles and over half as many."""
    return max(positions - 1, 0).bit_length()


def block_minima(hashes: np.ndarray, length: int) -> np.ndarray:
    """MinHash values (blocks x HASHES) of consecutive blocks of ``length`` shingles."""
    at = np.arange(0, len(hashes), length)
    out = np.empty((len(at), HASHES), np.uint64)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(hashes * ODD[k], at)
    return out


class BenchmarkIndex:
    """MinHash values of items, partitioned by size, and their shingles."""

    def __init__(self, items: list[tuple[object, str | None]], containment: float) -> None:
        self.containment = containment
        self.items, values = [], {}
        self.phrases: dict[int, dict[tuple[bytes, ...], list]] = {}
        for item_id, text in items:
            words = words_of(text)
            hashes = shingle_hashes(words)
            if not len(hashes):
                if words:
                    self.phrases.setdefault(len(words), {}).setdefault(tuple(words), []).append(item_id)
                continue
            size = size_class(len(hashes))
            own = (np.min(hashes * ODD[:, None], axis=1))
            values.setdefault(size, []).extend((v, len(self.items)) for v in own.tolist())
            self.items.append((item_id, {tuple(words[i:i + SHINGLE]) for i in range(len(hashes))}))
        self.classes = {}
        for size, pairs in sorted(values.items()):
            pairs.sort()
            keys = np.array([v for v, _ in pairs], np.uint64)
            shift = np.uint64(64 - max(FILTER_BITS, (4 * len(keys)).bit_length()))
            some = np.zeros(1 << (64 - int(shift)), bool)
            some[keys >> shift] = True
            self.classes[size] = keys, np.array([k for _, k in pairs]), some, shift

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a MinHash value with some window of the document."""
        found = self.search(hashes, [c for c in self.classes if c >= SHORT])
        short = [c for c in self.classes if c < SHORT]
        for at in range(0, len(hashes) if short else 0, SLICE):
            found |= self.search(hashes[at:at + SLICE + (1 << SHORT)], short)
        return found

    def search(self, hashes: np.ndarray, classes: list[int]) -> set[int]:
        """Candidates of some size classes, given in ascending order."""
        found: set[int] = set()
        minima, size = None, 0
        for wanted in classes:
            keys, owner, some, shift = self.classes[wanted]
            if minima is None:
                minima, size = block_minima(hashes, 1 << wanted), wanted
            while size < wanted:
                if len(minima) % 2:
                    minima = np.vstack([minima, minima[-1:]])
                minima, size = np.minimum(minima[::2], minima[1::2]), size + 1
            windows = np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima
            values = windows[some[windows >> shift]]
            at = np.searchsorted(keys, values)
            for v, k in zip(values.tolist(), at.tolist()):
                while k < len(keys) and int(keys[k]) == v:
                    found.add(int(owner[k]))
                    k += 1
        return found

    def leaks(self, text: str | None) -> list[tuple[object, float]]:
        """(item, containment) of every item the text holds, by item position."""
        words = words_of(text)
        hashes = shingle_hashes(words)
        if not len(hashes) or not self.classes:
            return []
        near = self.candidates(hashes)
        if not near:
            return []
        own = {tuple(words[i:i + SHINGLE]) for i in range(len(hashes))}
        shares = [(k, len(self.items[k][1] & own) / len(self.items[k][1])) for k in sorted(near)]
        return [(self.items[k][0], share) for k, share in shares if share >= self.containment]

    def short_items(self, text: str | None) -> list[object]:
        """The items under ``SHINGLE`` words that stand in the text, by length and first place."""
        found: dict[tuple[bytes, ...], list] = {}
        words = words_of(text) if self.phrases else []
        for length, known in sorted(self.phrases.items()):
            found |= {run: known[run] for run in zip(*(words[k:] for k in range(length))) if run in known}
        return [item for items in found.values() for item in items]


def benchmark_blocks(benchmark: DataFrame, containment: float, block_items: int) -> Iterator[BenchmarkIndex]:
    """Indexes of at most about ``block_items`` items each; items without a text are left out."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-items.count() // block_items)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], containment)


def with_leaks(documents: DataFrame, index: BenchmarkIndex, text_col: str = "text",
               output: str = "leaks") -> DataFrame:
    """Append the items of one block found in each document: array of (item_id, containment, is_phrase)."""

    @F.pandas_udf("array<struct<item_id: long, containment: double, is_phrase: boolean>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c, "is_phrase": False} for i, c in index.leaks(t)]
                             + [{"item_id": i, "containment": 1.0, "is_phrase": True} for i in index.short_items(t)]
                             for t in texts], dtype=object)

    return documents.withColumn(output, search(text_col))


def find_leaks(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per document row and leaked item: doc_id, item_id, containment, is_phrase.

    ``is_phrase`` marks items under five words, found as whole word sequences. NULL
    texts count as empty; an item without words never matches.
    """
    found = documents.sparkSession.createDataFrame([], documents.select("doc_id").schema) \
        .selectExpr("doc_id", "0L as item_id", "0D as containment", "false as is_phrase")
    for index in benchmark_blocks(benchmark, containment, block_items):
        leaks = with_leaks(documents.select("doc_id", "text"), index)
        found = found.union(leaks.select("doc_id", F.inline("leaks")))
    return found


def drop_leaked(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
                block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents that hold no benchmark item of five words or more; columns are unchanged."""
    columns = documents.columns
    for k, index in enumerate(benchmark_blocks(benchmark, containment, block_items)):
        documents = checkpointed(documents) if k else documents
        documents = with_leaks(documents, index, output="_leaks").where(F.forall("_leaks", lambda leak: leak.is_phrase)).select(*columns)
    return documents
