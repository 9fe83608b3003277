"""Compress vectors to short codes: one byte for each part of a vector.

Vectors are scaled to integers and cut into equal parts. Each part position has a
codebook, learned in a few rounds of k-means; a code lists the nearest entry of each
part. All distances are integers, so results don't depend on how rows are spread.

After the first round most parts stay with their entry. Each part therefore keeps its
closest entries in order with a lower bound on the distance to each, and one outer
bound for all other entries. When entries move, the bounds shrink by as much. A part
whose own entry is surely closer than every bound needs no search; one whose closest
entries surely beat the outer bound looks only at those; the rest is searched in full.
Wherever bounds leave a doubt, integer distances decide. The number of entries kept
adapts to how far down the lists the nearest ones were found.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.common import join_groups
from stridewise.session import fresh_workspace

SCALE = 256
LARGEST = 1 << 26  # scaled components beyond are cut to this, so that an error fits a long
ROWS_AT_ONCE = 4096
SLACK = 0.999  # bounds are stored in half precision and rounded down by at least as much
STATE = "vec_id long, label string, vector binary, codes binary, near binary, bounds binary, depths array<long>"


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes of two integer arrays."""
    apart = points - entries
    return np.einsum("...d,...d->...", apart, apart)


def lower_bounds(squared: np.ndarray) -> np.ndarray:
    return np.minimum(np.sqrt(squared) * SLACK, 60000.0).astype(np.float16)


def search(points: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries of each point, nearest first, and bounds: one for each and the outer one."""
    squared = distances(points[:, None, :], entries[None, :, :])
    order = np.argsort(squared, axis=1, kind="stable")[:, :keep + 1]  # on equal distance the lower index is first
    bounds = lower_bounds(np.take_along_axis(squared, order, 1))
    if order.shape[1] <= keep:  # nothing lies outside the list
        bounds = np.column_stack([bounds, np.full(len(points), np.inf, np.float16)])
    return order[:, :keep].astype(np.uint8), bounds


def reassign(points: np.ndarray, codes: np.ndarray, near: np.ndarray, bounds: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries after the entries have moved by the distances ``moved``.

    Returns codes, the renewed lists and bounds, and how often the nearest entry
    stood at each place of its list (last: outside).
    """
    keep = near.shape[1]
    bounds = bounds.astype(np.float64)
    bounds[:, :keep] -= moved[near]
    bounds[:, keep] -= moved.max()
    own = distances(points, entries[codes])
    rivals = np.where(near == codes[:, None], np.inf, bounds[:, :keep])
    depths = np.zeros(keep + 1, np.int64)
    unsure = np.flatnonzero(np.sqrt(own) >= np.minimum(rivals.min(axis=1), bounds[:, keep]))
    depths[0] = len(points) - len(unsure)
    codes, near = codes.copy(), near.copy()
    if len(unsure):
        listed = near[unsure].astype(np.int64)
        squared = distances(points[unsure, None, :], entries[listed])
        order = np.lexsort((listed, squared), axis=1)
        listed, squared = np.take_along_axis(listed, order, 1), np.take_along_axis(squared, order, 1)
        settled = np.sqrt(squared[:, 0]) < bounds[unsure, keep]
        rows = unsure[settled]
        codes[rows], near[rows] = listed[settled, 0], listed[settled]
        bounds[rows, :keep] = np.sqrt(squared[settled])
        depths[:keep] += np.bincount(order[settled, 0], minlength=keep)
        rows = unsure[~settled]
        if len(rows):
            near[rows], found = search(points[rows], entries, keep)
            codes[rows], bounds[rows] = near[rows, 0], found
            depths[keep] += len(rows)
    return codes, near, np.clip(bounds * SLACK, 0, 60000.0).astype(np.float16), depths


def shortened(near: np.ndarray, bounds: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists cut to ``keep`` entries; the bounds of those cut off join the outer bound."""
    return near[..., :keep], np.concatenate([bounds[..., :keep], bounds[..., keep:].min(axis=-1, keepdims=True)], axis=-1)


def _scaled(vectors: pa.Array, width: int) -> np.ndarray:
    values = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int32)


def _binary(rows: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(rows).reshape(len(rows), -1)
    return pa.array([row.tobytes() for row in flat], pa.binary())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _array(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def first_assignment(vectors: DataFrame, books: np.ndarray, keep: int) -> DataFrame:
    """Search all entries for every part; ``books`` has axes part, entry and position."""
    parts, _, size = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            points = _scaled(batch.column("vector"), parts * size)
            cut = points.reshape(-1, parts, size).astype(np.int64)
            found = [search(cut[:, p], books[p], keep) for p in range(parts)]
            near, bounds = (np.stack(columns, axis=1) for columns in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), _binary(points), _binary(near[:, :, 0]), _binary(near),
                 _binary(bounds), pa.nulls(len(points), pa.list_(pa.int64()))],
                names=["vec_id", "label", "vector", "codes", "near", "bounds", "depths"])

    return vectors.mapInArrow(assign, STATE)


def next_assignment(state: DataFrame, books: np.ndarray, before: np.ndarray, held: int, keep: int) -> DataFrame:
    """Assign the parts of ``state`` to moved entries; lists shrink from ``held`` to ``keep`` entries."""
    parts, _, size = books.shape
    moved = np.sqrt(distances(books, before)) * (1 + 1e-9)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            cut = _array(batch.column("vector"), np.int32, parts, size).astype(np.int64)
            codes = _array(batch.column("codes"), np.uint8, parts)
            near, bounds = shortened(_array(batch.column("near"), np.uint8, parts, held),
                                     _array(batch.column("bounds"), np.float16, parts, held + 1), keep)
            found = [reassign(cut[:, p], codes[:, p], near[:, p], bounds[:, p], books[p], moved[p]) for p in range(parts)]
            codes, near, bounds = (np.stack(columns, axis=1) for columns in list(zip(*found))[:3])
            depths = [None] * (len(cut) - 1) + [sum(f[3] for f in found).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _binary(codes), _binary(near),
                 _binary(bounds), pa.array(depths, pa.list_(pa.int64()))],
                names=["vec_id", "label", "vector", "codes", "near", "bounds", "depths"])

    return state.mapInArrow(assign, STATE)


def updated_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry becomes the mean of its parts, rounded down; unused entries stay.

    Each task adds up its own rows, so at most one row per part and entry leaves it.
    """
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in _blocks(batches):
            cut = _array(batch.column("vector"), np.int32, parts, size)
            at = _array(batch.column("codes"), np.uint8, parts) + np.arange(parts) * entries
            np.add.at(sums, at, cut)
            counts += np.bincount(at.ravel(), minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         names=["entry", "n", "sums"])

    added = state.select("vector", "codes").mapInArrow(add, "entry long, n long, sums array<long>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(size)]).alias("sums"))
    new = books.reshape(-1, size).copy()
    for row in added.collect():
        new[row["entry"]] = [total // row["n"] for total in row["sums"]]
    return new.reshape(books.shape)


def adapted(state: DataFrame, keep: int) -> int:
    """How many entries to keep: as many as cover 99 of 100 places where nearest entries were found, two at least."""
    depths = state.where("depths IS NOT NULL").select(F.posexplode("depths").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
    counts = Counter({row["place"]: row["n"] for row in depths.collect()})
    listed = sum(counts[k] for k in range(keep))
    place = next((k for k in range(keep) if sum(counts[j] for j in range(k + 1)) >= 0.99 * listed), keep - 1)
    return min(keep, max(2, place + 1))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """vec_id, vector and label of the rows whose vector is whole: not NULL or empty, every component finite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
                   .select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector")))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label", keep: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors, and the codebooks (axes part, entry and position).

    The rows are vec_id, label (as text), codes (one byte per part), error (squared
    distance to the coded vector) and label_error (error summed over the label; NULL
    labels together). Vectors that are NULL or hold NULL or non-finite components are
    left out, as are those of another length than the first vector's. Codebooks start
    from the ``entries`` (256 at most) smallest ids, or fewer if there are fewer vectors.
    Every round is stored in the shared folder, so a lost executor costs one round.
    """
    spark = vectors.sparkSession
    kept = usable_vectors(vectors, id_col, vector_col, label_col)
    seeds = [row["vector"] for row in kept.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    width = len(seeds[0]) if seeds else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == width)
    first = np.array([seed for seed in seeds if len(seed) == width] or [[0.0] * width])
    books = np.clip(np.floor(first * SCALE), -LARGEST, LARGEST).astype(np.int64)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    folder, keep = fresh_workspace(spark, "vector-codes"), min(keep, len(first))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    assigned = state = stored(first_assignment(kept, books, keep), "round-0")
    held = keep
    for k in range(1, rounds + 1):
        before, books = books, updated_books(state, books)
        assigned = next_assignment(state, books, before, held, keep)
        held = keep
        if k < rounds:
            state = stored(assigned, f"round-{k}")
            keep = adapted(state, keep)
    coded = stored(with_error(assigned, books), "codes")
    per_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("group_size")), "labels")
    return join_groups(coded, per_label, "label", F.col("vec_id")), (books if seeds else books[:, :0])


def with_error(state: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, codes and the squared distance between each vector and its code's entries."""
    parts, _, size = books.shape

    @F.pandas_udf("long")
    def error(vector: pd.Series, codes: pd.Series) -> pd.Series:
        points = np.frombuffer(b"".join(vector), np.int32).reshape(-1, parts, size).astype(np.int64)
        at = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, parts)
        return pd.Series(distances(points, books[np.arange(parts), at]).sum(axis=1))

    return state.select("vec_id", "label", "codes", error("vector", "codes").alias("error"))


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entry components in decimal by part, entry and position, parted by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
