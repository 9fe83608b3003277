"""Upsert of keyed rows where the newest capture wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], version: str | Sequence[str],
                 stamp: str = "LastUpdated") -> DataFrame:
    """Merge ``batch`` into ``target``: update matched keys, insert new ones, delete nothing.

    Where both hold a key the row with the newer ``version`` wins (of several version
    columns the first that differs decides, NULL being oldest), and the batch row on a tie, so an old capture landing late never
    undoes a newer one. Every key present in the batch takes the batch's
    ``stamp``; other target rows stay unchanged. Applying the same batch twice
    changes nothing.

    Both sides hold each key at most once. The merge is one full outer join on
    the keys: a target stored bucketed on them is read without a shuffle, and a
    batch already partitioned on them (by its own deduplication) is not
    shuffled again.
    """
    t, b = target.alias("_t"), batch.alias("_b")
    cond = None
    for k in keys:
        c = F.col(f"_t.{k}") == F.col(f"_b.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(b, cond, "full_outer")
    in_batch = F.lit(True)
    in_target = F.lit(True)
    for k in keys:
        in_batch = in_batch & F.col(f"_b.{k}").isNotNull()
        in_target = in_target & F.col(f"_t.{k}").isNotNull()
    versions = [version] if isinstance(version, str) else version
    newer = F.struct(*[F.col(f"_b.{v}") for v in versions]) >= F.struct(*[F.col(f"_t.{v}") for v in versions])
    take_batch = in_batch & (~in_target | newer)
    cols = []
    for c in target.columns:
        if c == stamp:
            cols.append(F.when(in_batch, F.col(f"_b.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        else:
            cols.append(F.when(take_batch, F.col(f"_b.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
    return joined.select(*cols)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose keys the source holds, insert the rest; never delete.

    ``source`` must hold each key once; rows with a NULL key never match.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    kept = target.join(source.select(*keys).where(present), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def union_distinct(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` over several frames (each deduplicated map-side first)."""
    out = None
    for f in frames:
        part = f.select(*columns).distinct()
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def audit_stamp(df: DataFrame, name: str, at: Column) -> DataFrame:
    """Add a load timestamp column fixed for the whole run."""
    return df.withColumn(name, at)
