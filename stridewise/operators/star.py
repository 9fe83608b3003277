"""Joins between facts and dimensions of the star schema.

Facts are always on the left: a fact row with a NULL or unmatched key still
counts, under NULL dimension attributes. Dimensions whose size is bounded by a
parameter (calendar, snapshots) are broadcast after a size check; dimensions
that grow with the data (gear) are left to adaptive execution, which picks a
broadcast only when the runtime size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast on the strength of a parameter bound (rows).
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int, bound: int) -> DataFrame:
    """Broadcast ``dim`` when its known upper bound of rows fits, else leave it to AQE."""
    return F.broadcast(dim) if bound <= max_rows else dim


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None,
                   size_bound: int | None = None) -> DataFrame:
    """Left join a fact to a dimension on one key.

    ``size_bound`` is a proven upper bound on the dimension's rows; when given
    and small the dimension is broadcast.
    """
    dim_key = dim_key or fact_key
    if size_bound is not None:
        dim = bounded_broadcast(dim, MAX_BROADCAST_ROWS, size_bound)
    if dim_key == fact_key:
        return fact.join(dim, on=fact_key, how="left")
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left")


def slice_by_dimension(fact: DataFrame, dim: DataFrame, predicate: Column, fact_key: str,
                       dim_key: str, size_bound: int | None = None) -> DataFrame:
    """Restrict facts to those whose dimension row satisfies ``predicate``.

    A left-semi join: the dimension filters the fact and never adds rows.
    """
    keys = dim.where(predicate).select(F.col(dim_key).alias("_slice_key")).distinct()
    if size_bound is not None:
        keys = bounded_broadcast(keys, MAX_BROADCAST_ROWS, size_bound)
    return fact.join(keys, fact[fact_key] == keys["_slice_key"], "left_semi")


def drill_across(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put two aggregates side by side on shared keys without joining their facts.

    Each side is aggregated first, so the full outer join only meets one row
    per key and side; NULL keys match each other.
    """
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.alias("_l").join(right.alias("_r"), cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)
