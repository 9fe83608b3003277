"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits; groups are the connected sets of linked documents.

Search: fingerprints that lie within h bits agree on at least ``blocks - h`` of
``blocks`` bit blocks, so each distinct fingerprint is sent to one group per
choice of blocks. Within a group they are sorted by Gray rank, which puts
fingerprints with shared bit patterns next to each other, and put under a tree
whose nodes keep the bits all members share. Two nodes whose shared bits differ
in more than h places are dropped with everything below them. Groups that hold
too many fingerprints are dealt to several tasks in pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.common import checkpointed, join_groups
from stridewise.llm.components import connected_components

BITS = 64
FANOUT = 8
PAIRS_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the ASCII-lower-cased words of ``text``; 0 when it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1:].tolist())],
                      np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def with_fingerprint(documents: DataFrame, shingle_words: int, text_col: str = "text",
                     output: str = "fingerprint") -> DataFrame:
    """Append the 64-bit fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn(output, of(F.coalesce(F.col(text_col), F.lit(""))))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_sets(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct value, the index of its set's first member.

    Values within ``max_bits`` bits are in one set, and so are chains of them.
    """
    order = np.argsort(gray_rank(values), kind="stable")
    v = values[order]
    levels = [(v, v)]  # per node: bits set in all members, bits set in any
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        at = np.arange(0, len(every), FANOUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))

    # neighbours in Gray order are linked first, which settles most of a dense cluster
    near = np.bitwise_count(v[1:] ^ v[:-1]) <= max_bits
    runs = np.concatenate([[0], np.cumsum(~near)]) if len(v) else np.zeros(0, np.int64)
    parent = np.flatnonzero(np.concatenate([[True], ~near]))[runs] if len(v) else runs

    def join(a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = parent[a], parent[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := parent[parent], parent):
                parent[:] = up

    child = np.arange(FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            join(i, j)
            continue
        if len(i) > PAIRS_AT_ONCE:
            stack.append((level, i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:]))
            i, j = i[:PAIRS_AT_ONCE], j[:PAIRS_AT_ONCE]
        every, some = levels[level - 1]
        shape = (len(i), FANOUT, FANOUT)
        a = np.broadcast_to((i[:, None] * FANOUT + child)[:, :, None], shape).ravel()
        b = np.broadcast_to((j[:, None] * FANOUT + child)[:, None, :], shape).ravel()
        there = (b < len(every)) & ((a < b) if level == 1 else (a <= b))
        a, b = a[there], b[there]
        # a child's shared bits include its parent's, so this count only grows on the way down
        open_bits = (every[a] ^ some[a]) | (every[b] ^ some[b])
        close = np.bitwise_count((every[a] ^ every[b]) & ~open_bits) <= max_bits
        stack.append((level - 1, a[close], b[close]))
    out = np.empty(len(v), np.int64)
    out[order] = order[parent]
    return out


def block_choices(count: int, max_bits: int, group_size: int) -> list[int]:
    """Bit masks, one per choice of blocks that close fingerprints may share.

    More blocks give longer shared patterns and more copies of each
    fingerprint; the fewest blocks that keep groups near ``group_size`` are
    taken. Masks are shortened to the bits needed for that.
    """
    wanted = max(1, round(log2(max(2, count / group_size))))
    for blocks in range(max_bits + 1, max_bits + 5):
        shared = blocks - max_bits
        if shared * (BITS // blocks) >= wanted or blocks == max_bits + 4:
            break
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), shared):
        bits = [b for k in chosen for b in range(edges[k], edges[k + 1])][:wanted]
        masks.append(sum(1 << b for b in bits))
    assert len(masks) == comb(blocks, shared)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(fingerprints: DataFrame, max_bits: int, group_size: int = 2000,
                      largest_group: int = 20000) -> DataFrame:
    """Connected sets of distinct fingerprints: rows (node, component).

    ``fingerprints`` has one column of distinct signed longs. Fingerprints
    without a partner don't appear. Every pair within ``max_bits`` bits is
    found: the groups are exact, and oversized ones are split into parts whose
    pairs are all compared.
    """
    fingerprints = fingerprints.toDF("node")
    masks = block_choices(fingerprints.count(), max_bits, group_size)
    keyed = (fingerprints
             .select("node", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "_mask"))
             .select("node", "choice", F.col("node").bitwiseAND(F.col("_mask")).alias("pattern")))
    large = (keyed.groupBy("choice", "pattern").agg(F.count("*").alias("_n"))
                  .where(F.col("_n") > largest_group)
                  .withColumn("parts", F.ceil(2 * F.col("_n") / largest_group).cast("int")).drop("_n"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (keyed.join(large, ["choice", "pattern"], "left")
                  .withColumn("parts", F.coalesce("parts", F.lit(1)))
                  .withColumn("_part", part)
                  .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("node", "choice", "pattern", F.least("_part", "_other").alias("low"),
                          F.greatest("_part", "_other").alias("high")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        first = linked_sets(nodes.view(np.uint64), max_bits)
        linked = first != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[first[linked]]})

    links = dealt.groupBy("choice", "pattern", "low", "high").applyInPandas(search, "a long, b long")
    return connected_components(links.distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``digest`` of its text, ``fingerprint``, ``component_id``.

    component_id is the smallest id in the document's group; ids that are NULL
    are passed over, and a group with no other id has a NULL one. Documents
    without words share fingerprint 0 and link like any other.
    """
    marked = checkpointed(
        with_fingerprint(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), shingle_words)
        .select("doc_id", F.xxhash64("text").alias("digest"), "fingerprint"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    sets = link_fingerprints(distinct.select("fingerprint"), max_bits)
    placed = checkpointed(distinct.join(sets, distinct["fingerprint"] == sets["node"], "left")
                          .select("fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("component")))
    smallest = checkpointed(placed.groupBy("component").agg(F.min("first_id").alias("component_id"),
                                                            F.count("*").alias("group_size")))
    named = (join_groups(placed, smallest, "component", F.col("fingerprint"))
             .select("fingerprint", "component_id", "component", F.col("copies").alias("group_size")))
    return join_groups(marked, checkpointed(named), "fingerprint", F.col("doc_id"))


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: each group keeps the row with the smallest doc_id.

    Rows that repeat a document count as copies of it. Columns are unchanged.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    kept = (groups.groupBy("component")
                  .agg(F.min(F.struct(F.col("doc_id").isNull().alias("_none"), F.coalesce("doc_id", F.lit(0)).alias("_id"),
                                      F.col("digest").alias("_digest"))).alias("_kept"))
                  .select("_kept.*"))
    # the join and the removal of repeated rows use the same columns, so texts are dealt out once
    keys = ["_none", "_id", "_digest"]
    rows = documents.withColumns({"_none": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)),
                                  "_digest": F.xxhash64("text")})
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select(*documents.columns)
