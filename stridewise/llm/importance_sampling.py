"""Draw the documents that look most like a target corpus.

Every run of up to ``LONGEST_RUN`` words is a feature and falls into one of ``BUCKETS``
buckets. A bucket's gain is the log ratio of its share in the target and in the
documents; a document's weight is the mean gain of its features. Gumbel noise, fixed
by the document's id, turns the highest scores into a weighted draw without
replacement.

A task takes its texts in pieces of about a megabyte. The features of a piece are
interned in an open-addressed table: xxhash64 gives the place, the bytes themselves
settle whether two features are the same. Bucket and count are found once for each
distinct feature; its occurrences only look up their slot.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.common import checkpointed

LONGEST_RUN = 2  # two at least, as a cut text goes on with the words before the cut
BUCKETS = 10_000
PIECE = 1 << 20  # bytes of text taken at once
BAND = 1_000

# Small letters, digits and all bytes beyond ASCII make words; anything else parts them
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

WORD = re.compile(rb"[^ ]+")


class Piece:
    """The features of some texts: their ``names``, where they stand in ``data``, and the text each belongs to."""

    def __init__(self, parts: list[tuple[int, bytes, int]]) -> None:
        """``parts`` has (text number, plain bytes, how many leading words an earlier piece has counted)."""
        joined = np.frombuffer(b" ".join(part for _, part, _ in parts) + b" ", np.uint8)
        in_word = joined != 32
        edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word])))
        starts, ends = edges[::2], edges[1::2]
        origin = np.cumsum([0] + [len(part) + 1 for _, part, _ in parts[:-1]])
        part_of = np.searchsorted(origin, starts, "right") - 1
        # one space after each word, so that a run of words is a stretch of bytes
        self.data = joined[in_word | np.concatenate([[False], in_word[:-1]])].tobytes()
        word_ends = np.cumsum(ends - starts + 1) - 1
        word_starts = word_ends - (ends - starts)
        place = np.arange(len(starts)) - np.searchsorted(part_of, part_of, "left")
        counted = np.array([n for _, _, n in parts], np.int64)[part_of]
        text = np.array([n for n, _, _ in parts], np.int64)[part_of]
        self.words = text[place >= counted]
        names = self.data.split()
        found, self.names = [], []
        for run in range(1, LONGEST_RUN + 1):
            first = np.arange(max(len(starts) - run + 1, 0))
            last = first + run - 1
            taken = (part_of[first] == part_of[last]) & (place[first] + run > counted[first])
            runs = names if run == 1 else map(b" ".join, zip(*(names[k:] for k in range(run))))
            self.names += compress(runs, taken.tolist())
            first, last = first[taken], last[taken]
            found.append((word_starts[first], word_ends[last] - word_starts[first], text[first]))
        self.starts, self.lengths, self.texts = (np.concatenate(columns) for columns in zip(*found))


def pieces(texts: Iterable[str | None]) -> Iterator[Piece]:
    """Cut texts into pieces; a long text is cut between words and goes on with its last words."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace").translate(PLAIN)
        at, end, counted = 0, -1, 0
        while at < len(data):
            end = data.find(b" ", max(at + PIECE, end + 1))
            end = len(data) if end < 0 else end
            parts.append((number, data[at:end], counted))
            size += end - at
            if size >= PIECE:
                yield Piece(parts)
                parts, size = [], 0
            if end == len(data):
                break
            last_words = [word.start() for word in WORD.finditer(data, at, end)][1 - LONGEST_RUN:]
            at, counted = (last_words[0], len(last_words)) if last_words else (end, 0)
    if parts:
        yield Piece(parts)


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` bytes from ``a`` equal those from ``b``, eight at a time.

    ``data`` has the eight bytes that begin at each place.
    """
    same = np.ones(len(a), bool)
    left = np.flatnonzero((a != b) & (length > 0))
    done = 0
    while len(left):
        unlike = data[a[left] + done] ^ data[b[left] + done]
        spare = np.clip(8 - (length[left] - done), 0, 7).astype(np.uint64) * np.uint64(8)
        equal = (unlike << spare) == 0
        same[left[~equal]] = False
        done += 8
        left = left[equal & (length[left] > done)]
    return same


def intern(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Put the features of a piece in an open-addressed table.

    Returns the slot of each occurrence and, for each slot, the bucket of its feature.
    """
    starts, length = piece.starts, piece.lengths
    keys = np.fromiter(map(xxhash.xxh64_intdigest, piece.names), np.uint64, len(starts))
    padded = piece.data + bytes(8)
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    size = 1 << max(4, (2 * len(starts)).bit_length())
    holder = np.full(size, -1, np.int64)  # the occurrence that took the slot
    slots = np.empty(len(starts), np.int64)
    waiting = np.arange(len(starts))
    at = (keys & np.uint64(size - 1)).astype(np.int64)
    while len(waiting):
        free = holder[at] < 0
        holder[at[free]] = waiting[free]  # of several takers one stays, the others compare with it
        held = holder[at]
        same = (keys[held] == keys[waiting]) & (length[held] == length[waiting])
        same[same] = same_bytes(eights, starts[held[same]], starts[waiting[same]], length[waiting[same]])
        slots[waiting[same]] = at[same]
        waiting, at = waiting[~same], (at[~same] + 1) & (size - 1)
    buckets = np.zeros(size, np.int64)
    taken = np.flatnonzero(holder >= 0)
    distinct = map(piece.names.__getitem__, holder[taken].tolist())
    buckets[taken] = np.fromiter(map(zlib.crc32, distinct), np.int64, len(taken)) % BUCKETS
    return slots, buckets


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features in each bucket over all texts. Each task sends at most one row per bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for piece in pieces(rows["text"]):
                slots, buckets = intern(piece)
                np.add.at(total, buckets, np.bincount(slots, minlength=len(buckets)))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    counted = (texts.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(count, "bucket long, n long")
                    .groupBy("bucket").agg(F.sum("n").alias("n")))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target and in the documents, rounded down."""
    in_documents, in_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_documents / ((s + 1) * in_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(texts: Iterable[str | None], gains: np.ndarray) -> pd.DataFrame:
    """n_words, n_features and weight (mean gain, rounded down; 0 without features) of each text."""
    texts = list(texts)
    words, features, total = (np.zeros(len(texts), np.int64) for _ in range(3))
    for piece in pieces(texts):
        slots, buckets = intern(piece)
        words += np.bincount(piece.words, minlength=len(texts))
        features += np.bincount(piece.texts, minlength=len(texts))
        np.add.at(total, piece.texts, gains[buckets[slots]])
    return pd.DataFrame({"n_words": words, "n_features": features, "weight": total // np.maximum(features, 1)})


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise, rounded down, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def draw(scored: DataFrame, percent: int, fit: Column) -> DataFrame:
    """Append ``rank``: 1, 2, 3, ... for the best ``percent`` of the rows that are ``fit``, else NULL.

    Ties go to the smaller doc_id. The rows above each score are counted first (there
    are only as many scores as their range allows), so no task has to order all rows.
    """
    band = F.floor(F.col("score") / BAND)
    per_score = scored.where(fit).groupBy("score").agg(F.count("*").alias("_n")).withColumn("_band", band)
    in_band = F.sum("_n").over(Window.partitionBy("_band").orderBy(F.desc("score"))) - F.col("_n")
    per_band = per_score.groupBy("_band").agg(F.sum("_n").alias("_in_band"))
    higher = F.sum("_in_band").over(Window.orderBy(F.desc("_band"))) - F.col("_in_band")
    per_band = per_band.select("_band", higher.alias("_higher"), F.sum("_in_band").over(Window.partitionBy(F.lit(0))).alias("_all"))
    places = (per_score.withColumn("_before", in_band).join(F.broadcast(per_band), "_band")
                       .select(F.col("score").alias("_score"), (F.col("_before") + F.col("_higher")).alias("_before"), "_all"))
    place = F.row_number().over(Window.partitionBy("score", "_fit").orderBy("doc_id")) + F.col("_before")
    drawn = F.col("_fit") & (place <= F.floor(F.col("_all") * percent / 100))
    return (scored.withColumn("_fit", fit).join(F.broadcast(places), F.col("score") == F.col("_score"), "left")
                  .withColumn("rank", F.when(drawn, place).cast("long")).drop("_fit", "_score", "_before", "_all"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank (NULL if not drawn).

    ``percent`` of the documents with at least ``least_words`` words are drawn. NULL and
    empty texts have weight 0 and are never drawn; repeated rows count each.
    """
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, text_col))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield weigh(texts, gains)

    weighed = documents.select(F.col(id_col).alias("doc_id"), weights(F.coalesce(text_col, F.lit(""))).alias("_w"))
    scored = checkpointed(weighed.select("doc_id", "_w.*")
                                 .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    return draw(scored, percent, F.col("n_words") >= least_words)
