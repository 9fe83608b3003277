"""The first rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "Rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` plans a partial ``WindowGroupLimit`` before the shuffle,
    so even a group holding a third of all rows sends only ``k`` rows per map
    task to the task that ranks it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k)
