"""Type-2 change history of a keyed series of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.numeric import exact


def scd2_history(
    readings: DataFrame,
    key: str,
    tracked: str,
    order: Sequence[Column],
    valid_from: str,
    version: str = "Version",
    valid_to: str = "ValidTo",
    delta: str = "Delta_km",
) -> DataFrame:
    """One version per change of ``tracked`` within each ``key``.

    A version starts at the first reading and at every reading whose tracked value
    differs from the previous reading's (NULL equals NULL), so a return to an
    earlier value is a new version. Attributes come from the version's first
    reading. ``valid_to`` is the next version's ``valid_from`` (NULL for the
    last), ``delta`` the change of the tracked value from the previous version
    (NULL for the first).

    Both windows partition on ``key`` with the same ordering, so the plan
    shuffles and sorts once.
    """
    w = Window.partitionBy(key).orderBy(*order)
    previous = F.lag(tracked).over(w)
    first = F.row_number().over(w) == 1
    starts = readings.withColumn("_starts", first | ~F.col(tracked).eqNullSafe(previous))
    versions = starts.where("_starts").drop("_starts")
    return versions.select(
        *readings.columns,
        F.row_number().over(w).cast("int").alias(version),
        F.lead(valid_from).over(w).alias(valid_to),
        (exact(F.col(tracked)) - exact(F.lag(tracked).over(w))).cast("double").alias(delta),
    )


def previous_value(df: DataFrame, key: str, value: str, order: Sequence[Column], chunk: Column,
                   alias: str) -> DataFrame:
    """Add the previous row's ``value`` within ``key`` by ``order`` (NULL for the first row).

    The lag runs per (key, chunk), where ``chunk`` does not decrease along
    ``order``; the first row of a chunk takes the last value of the key's
    previous chunk from a one-row-per-chunk summary, so a long series is
    never ordered in a single task.
    """
    c = "_chunk"
    rows = df.withColumn(c, F.coalesce(chunk.cast("long"), F.lit(-1).cast("long")))
    local = Window.partitionBy(key, c).orderBy(*order)
    marked = rows.select("*", F.lag(value).over(local).alias("_prev_local"),
                         (F.row_number().over(local) == 1).alias("_first_local"),
                         F.lead(F.lit(1)).over(local).isNull().alias("_last_local"))
    by_chunk = Window.partitionBy(key).orderBy(c)
    ends = marked.where("_last_local").select(key, c, F.lag(value).over(by_chunk).alias("_before"))
    joined = marked.join(ends, [key, c], "left")
    prev = F.when(F.col("_first_local"), F.col("_before")).otherwise(F.col("_prev_local"))
    return joined.select(*df.columns, prev.alias(alias))
