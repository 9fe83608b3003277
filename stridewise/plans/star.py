"""The star schema derived straight from landed tables, as one lazily built plan.

Reports use this when they run against the landed tables rather than the
published gold tables; the plans are the same functions the refresh writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stridewise.plans import gold, silver
from stridewise.sources import landed


@dataclass
class Star:
    """Silver and gold frames over the landed tables in ``source_dir``."""

    spark: SparkSession
    source_dir: str
    as_of: str | datetime | None = None
    _cache: dict = field(default_factory=dict)

    @cached_property
    def raw_activities(self) -> DataFrame:
        return landed.activity_records(self.spark, self.source_dir)

    @cached_property
    def raw_gears(self) -> DataFrame:
        return landed.gear_readings(self.spark, self.source_dir)

    @cached_property
    def athletes(self) -> DataFrame:
        return landed.athletes(self.spark, self.source_dir)

    @cached_property
    def stg_activities(self) -> DataFrame:
        return silver.silver_activities(self.raw_activities, self.as_of)

    # The alias makes a filter on any other column an error; Spark would find it below the selection, where it is NULL.

    def activities(self, *columns: str) -> DataFrame:
        """These columns of the silver activities; nothing else is read."""
        return silver.narrow_activities(self.raw_activities, columns, self.as_of).select(*columns).alias("activities")

    def facts(self, *columns: str) -> DataFrame:
        """These columns of the activity fact; nothing else is read."""
        sources = {source for c in columns for source in gold.FACT_SOURCES.get(c, [c])}
        return gold.fct_activities(silver.narrow_activities(self.raw_activities, sources, self.as_of),
                                   self.as_of).select(*columns).alias("facts")

    @cached_property
    def stg_gears(self) -> DataFrame:
        return silver.gear_history(self.raw_gears)

    @cached_property
    def fct_activities(self) -> DataFrame:
        return gold.fct_activities(self.stg_activities, self.as_of)

    @cached_property
    def dim_gears(self) -> DataFrame:
        return gold.dim_gears(self.raw_gears)

    @cached_property
    def fct_gears(self) -> DataFrame:
        return gold.fct_gears(self.stg_gears)

    @cached_property
    def dim_snapshot(self) -> DataFrame:
        return gold.dim_snapshot(self.facts("SnapshotMonthKey", "SnapshotType"), self.fct_gears)

    def dim_calendar(self, start=gold.DEFAULT_CALENDAR_START, end=gold.DEFAULT_CALENDAR_END) -> DataFrame:
        return gold.dim_calendar(self.spark, start, end, self.as_of)
