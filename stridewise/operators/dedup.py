"""Keep one row per key.

``row_number() == 1`` plans a ``WindowGroupLimit`` that already trims each key to
one row per input partition before the shuffle, so a key repeated across many
dumps costs one row per map task, not one per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ordered: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    Ties are broken on all other columns, so that they resolve the same way on every
    run; ``ordered`` names those that ``order`` has covered. Every column of ``df`` is read
    and shuffled: pass only the ones that are wanted.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c not in ordered]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def distinct_states(df: DataFrame, key: str, tracked: str, order: Sequence[Column]) -> DataFrame:
    """One row per (key, tracked value), taken from its first row by ``order``.

    A value that recurs later adds no row, unlike a type-2 history.
    """
    return dedup_latest(df, [key, tracked], order)
