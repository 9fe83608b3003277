"""Importance sampling against a plain restatement of its rules, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stridewise.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def buckets(texts):
    return Counter(zlib.crc32(f.encode()) % sampling.BUCKETS for text in texts for f in features(text)[0])


def plain_result(documents, target, percent, least_words):
    s, t = buckets(text for _, text in documents), buckets(target)
    held, wanted = sum(s.values()) + sampling.BUCKETS, sum(t.values()) + sampling.BUCKETS
    rows = []
    for doc_id, text in documents:
        found, words = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * held / ((s[b] + 1) * wanted)))
                 for b in (zlib.crc32(f.encode()) % sampling.BUCKETS for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[5] = place
    return sorted(map(tuple, rows))


def test_draw_equals_the_plain_rules(spark, monkeypatch):
    rng = random.Random(5)
    words = ["The", "of", "café", "x1", "ÉA", "a" * 40, "a" * 39 + "b", "中文", "it's", "\x00", "end.", "\t", "7"]
    documents = [(k, " ".join(rng.choices(words, k=rng.randrange(60)))) for k in range(400)]
    documents += [(400, None), (401, ""), (402, " . "), (403, "word " * 70_000), (404, "ab" * 50_000)]
    target = [" ".join(rng.choices(words[:5], k=50)) for _ in range(20)] + [None]
    tables = [spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank").repartition(3),
              spark.createDataFrame([(t,) for t in target], "text string")]
    got = sorted(map(tuple, sampling.resample(*tables).collect()))
    assert got == plain_result(documents, target, 25, 20)
    assert sampling.resample(tables[0].where("false"), tables[1]).count() == 0


@pytest.mark.parametrize("size", [1, 7, 64, 1 << 20])
def test_cut_texts_lose_no_feature(monkeypatch, size):
    monkeypatch.setattr(sampling, "PIECE", size)
    rng = random.Random(size)
    texts = [" ".join(rng.choices(["a", "bb", "c" * 30, "--", "d\n"], k=rng.randrange(30))) for _ in range(50)] + [None]
    found, words = Counter(), np.zeros(len(texts), int)
    for piece in sampling.pieces(texts):
        slots, _ = sampling.intern(piece)
        names = [piece.data[a:a + n] for a, n in zip(piece.starts, piece.lengths)]
        assert names == piece.names
        assert len(set(zip(slots.tolist(), names))) == len(set(names)) == len(set(slots.tolist()))
        found.update(zip(piece.texts.tolist(), names))
        words += np.bincount(piece.words, minlength=len(texts))
    assert found == Counter((k, f.encode()) for k, text in enumerate(texts) for f in features(text)[0])
    assert words.tolist() == [features(text)[1] for text in texts]
