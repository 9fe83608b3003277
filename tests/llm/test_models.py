"""Learned operators: held-out accuracy, and odd or empty input."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from stridewise.llm import bpe_codec, jobs, quality_model, secret_scan, toxicity


def accuracy(scored, labels, label):
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    rows = scored.where("held_out").join(known, "doc_id").select("predicted", "y").collect()
    return sum(r.predicted == r.y for r in rows) / len(rows)


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert accuracy(jobs.quality_scores(spark, folder), labels, "quality") > 0.97
    assert accuracy(jobs.toxicity_scores(spark, folder), labels, "toxic") > 0.95


def test_segments_are_the_best_runs():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.integers(-3, 4, 14).astype(float)
        segments = toxicity.maximal_segments(scores)
        best = max((scores[a:b].sum() for a, b in itertools.combinations(range(15), 2)), default=0)
        assert max((s for _, _, s in segments), default=0) == max(best, 0)
        assert all(scores[a:b].sum() == s > 0 for a, b, s in segments)
        assert all(x[1] <= y[0] for x, y in zip(segments, segments[1:]))


def test_segments_equal_repeated_joining():
    def split(scores, first, end):
        """The best segment, then those left and right of it: the definition of maximal segments."""
        best = max(((scores[a:b].sum(), a - b, -a) for a in range(first, end) for b in range(a + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        start = -best[2]
        stop = start - best[1]
        return [*split(scores, first, start), (start, stop), *split(scores, stop, end)]

    rng = np.random.default_rng(2)
    for _ in range(300):
        scores = rng.normal(-0.2, 1, 16)  # no ties
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == split(scores, 0, 16)


def test_segment_scan_time_grows_with_the_text():
    import time

    def seconds(words):
        scores = np.where(np.arange(words) % 2, -1.0, 0.9)  # every segment starts lower than all before
        rising = np.where(np.arange(words) % 2, -1.0, 1.1)[::-1].copy()
        began = time.perf_counter()
        for some in (scores, rising, np.concatenate([rising, scores])):
            toxicity.maximal_segments(some)
        return time.perf_counter() - began

    assert seconds(400_000) < 12 * max(seconds(100_000), 0.05)


def test_every_segment_counts_towards_the_score():
    model = toxicity.ToxicityModel({}, scale=1.0, volume=0.001)
    found = [toxicity.surprise([9.0] * n, 10_000, model) for n in (1, 20, 21, 60)]
    assert found == sorted(set(found))
    assert toxicity.surprise([9.0] * 5 + [0.1] * 500, 10_000, model) == toxicity.surprise([9.0] * 5, 10_000, model)


def test_models_without_labels_and_on_odd_rows(spark, odd_texts):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    toxic = toxicity.with_toxicity(odd_texts, toxicity.fit_toxicity(odd_texts, none))
    good = quality_model.with_quality(odd_texts, quality_model.fit_quality(odd_texts, none))
    assert all(0 <= r.toxicity.score < 0.3 for r in toxic.collect())
    assert all(0 <= r.quality_score <= 1 for r in good.collect())
    empty = odd_texts.where("false")
    assert secret_scan.with_secrets(empty).count() == bpe_codec.with_tokens(empty, jobs.tokenizer_path()).count() == 0


def test_pipeline_on_odd_tables(spark, odd_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, odd_dir)
    assert 600 < out.count() < 1000 and {"doc_id", "ids", "n_tokens"} <= set(out.columns)
