"""Helpers shared by the text operators: table access, labelled samples, small fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def split_remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, the same on every run."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def known_labels(labels: DataFrame, label: str, usable: Column | None = None) -> DataFrame:
    """One row (doc_id, label) per document with a 0/1 ``label``.

    Labels that are NULL or contradict each other are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.where(usable)
    return (known.groupBy("doc_id").agg(F.min(label).alias("_low"), F.max(label).alias("_high"))
                 .where("_low = _high").select("doc_id", F.col("_low").cast("int").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int,
                    usable: Column | None = None) -> DataFrame:
    """Documents with a known 0/1 ``label``, at most ``size`` label rows of them.

    The sample is the same on every run (smallest hashes of doc_id), so the
    joined side is bounded and can be broadcast. Keeps the documents' columns and
    adds ``label``.
    """
    known = known_labels(labels, label, usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return documents.drop("label").join(F.broadcast(known), "doc_id")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Lost executors then cost a read of those files, not a recomputation.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: Column, most_broadcast: int = 100_000) -> DataFrame:
    """``rows`` with the columns of their group; rows without a group keep NULLs.

    ``groups`` has one row per ``key`` (NULL is a key like any other) and ``group_size``,
    the number of rows with it; it is read several times, so it should be stored.
    At most ``most_broadcast`` groups are broadcast: all of them, or else those that
    hold over a thousandth of the rows. The other groups are joined by a shuffle, in
    which the rows that already have their group are dealt out by ``spread``.
    """
    added = [c for c in groups.columns if c not in (key, "group_size")]
    held = groups.agg(F.count("*").alias("groups"), F.sum("group_size").alias("rows")).first()
    small = F.lit(held["groups"] <= most_broadcast)
    large = small | (F.col("group_size") * 1000 > (held["rows"] or 0))

    def named(part: DataFrame, mark: str) -> DataFrame:
        return part.select(F.col(key).alias(f"_key{mark}"), F.lit(True).alias(f"_found{mark}"),
                           *[F.col(c).alias(f"{c}{mark}") for c in added])

    first = named(groups.where(large), "_1")
    out = rows.join(F.broadcast(first), F.col(key).eqNullSafe(F.col("_key_1")), "left")
    if held["groups"] <= most_broadcast:
        return out.select(*rows.columns, *[F.col(f"{c}_1").alias(c) for c in added])
    second = named(groups.where(~large), "_2").withColumn("_part_2", F.lit(0))
    part = F.when(F.col("_found_1"), F.pmod(F.xxhash64(spread), F.lit(4096)).cast("int") + 1).otherwise(0)
    out = out.withColumn("_part", part)
    out = out.join(second, out[key].eqNullSafe(second["_key_2"]) & (out["_part"] == second["_part_2"]), "left")
    return out.select(*rows.columns, *[F.coalesce(f"{c}_1", f"{c}_2").alias(c) for c in added])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, intercept last (Newton steps)."""
    x = np.column_stack([features, np.ones(len(label))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(50):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - label) + penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian + 1e-9 * np.eye(len(w)), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
