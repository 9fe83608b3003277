"""Vector codes against plain k-means over all entries, on small made-up vectors."""

import math

import numpy as np
import pytest

from stridewise.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of whole vectors (sorted by id), without any bounds."""
    points = np.floor(np.array(vectors) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((points[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if last:
            return codes, apart.min(axis=2).sum(axis=1), books
        for p in range(parts):
            for k in range(len(books[p])):
                if (mine := points[codes[:, p] == k, p]).size:
                    books[p, k] = mine.sum(axis=0) // len(mine)


@pytest.mark.parametrize("count,width,entries,rounds", [(700, 8, 64, 2), (700, 4, 20, 6), (5, 8, 64, 2), (1, 8, 64, 2), (300, 8, 64, 0)])
def test_codes_equal_plain_search(spark, count, width, entries, rounds):
    rng = np.random.default_rng(count)
    vectors = np.round(rng.normal(0, 0.3, (count, width)), 1)  # rounded, so that many distances tie
    vectors[rng.random(count) < 0.3] = vectors[0]
    rows = [(k, v.tolist(), k % 3 or None) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [1.0, None] * (width // 2), 1), (-4, [math.nan] * width, 1), (-5, [math.inf] * width, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS codes").repartition(3)
    coded, books = vector_codes.compress(table, parts=4, entries=entries, rounds=rounds)
    codes, errors, plain_books = plain_codes(vectors, 4, entries, rounds)
    got = sorted(coded.collect(), key=lambda r: r.vec_id)
    assert np.array_equal(books, plain_books)
    assert [list(r.codes) for r in got] == codes.tolist()
    assert [r.error for r in got] == errors.tolist()
    assert all(r.label_error == sum(errors[j] for j in range(count) if j % 3 == r.vec_id % 3) for r in got)


def test_no_usable_vector_and_unequal_parts(spark):
    table = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 6, 1)], table.schema), parts=4)


def test_bounds_spare_searches():
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-100, 100, (2000, 4)), rng.integers(-100, 100, (64, 4))
    near, bounds = vector_codes.search(points, entries, 4)
    shift = rng.integers(-2, 3, entries.shape)
    moved = np.sqrt((shift ** 2).sum(axis=1))
    codes, _, _, depths = vector_codes.reassign(points, near[:, 0], near, bounds, entries + shift, moved)
    assert np.array_equal(codes, ((points[:, None] - entries - shift) ** 2).sum(axis=2).argmin(axis=1))
    assert depths[-1] < 400 and depths.sum() == 2000
