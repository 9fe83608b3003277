"""Gold layer: the star schema's facts and dimensions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.functions import calendar as cal
from stridewise.functions.categories import categorize
from stridewise.functions.numeric import ascent_rate, metres_to_km, seconds_to_minutes, whole
from stridewise.functions.time import month_key, utc_date, utc_month_key
from stridewise.operators.dedup import dedup_latest
from stridewise.operators.merge import union_distinct
from stridewise.plans.params import run_date, run_month_key
from stridewise.plans.silver import conform_gears

CURRENT = "Current"
HISTORICAL = "Historical"

# The calendar the published model was built with.
DEFAULT_CALENDAR_START = date(2023, 1, 1)
DEFAULT_CALENDAR_END = date(2026, 12, 31)


# The silver columns behind each fact column that isn't copied under its own name.
FACT_SOURCES = {
    "SnapshotID": ["StartDateTime"], "SnapshotActivityKey": ["ActivityID", "StartDateTime"],
    "SnapshotType": ["StartDateTime"], "SnapshotMonthKey": ["StartDateTime"], "ActivityDate": ["StartDateTime"],
    "SportCategory": ["SportType"], "Distance_km": ["Distance_m"], "MovingTime_min": ["MovingTime_s"],
    "VAM_mh": ["ElevationGain_m", "MovingTime_s"],
}


def snapshot_id(month_key_col, type_col):
    """``202602-Current``; NULL when either part is NULL."""
    return F.concat(month_key_col.cast("string"), F.lit("-"), type_col)


def period_snapshot(month_key_col, run_month: int):
    """Current from the run month on (future months included); Historical before it or when unknown."""
    return F.when(month_key_col >= F.lit(run_month), F.lit(CURRENT)).otherwise(F.lit(HISTORICAL))


def snapshot_row_key(id_col, month_key_col, type_col):
    """``4-202602-Current``; NULL parts are skipped."""
    return F.concat_ws("-", id_col.cast("string"), month_key_col.cast("string"), type_col)


def fct_activities(silver: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Activity fact: one row per silver activity, a narrow projection (no shuffle).

    The snapshot month is the start month; it is Current from the run month on
    (future months included) and Historical before it or without a start.
    """
    run_month = run_month_key(as_of)
    smk = month_key(F.col("StartDateTime"))
    stype = period_snapshot(smk, run_month)
    return silver.select(
        snapshot_id(smk, stype).alias("SnapshotID"),
        snapshot_row_key(F.col("ActivityID"), smk, stype).alias("SnapshotActivityKey"),
        F.col("ActivityID"),
        stype.alias("SnapshotType"),
        smk.alias("SnapshotMonthKey"),
        F.to_date(F.col("StartDateTime")).alias("ActivityDate"),
        F.col("ActivityName"),
        F.col("SportType"),
        categorize(F.col("SportType")).alias("SportCategory"),
        F.col("IsCommute"),
        metres_to_km(F.col("Distance_m")).alias("Distance_km"),
        seconds_to_minutes(F.col("MovingTime_s")).alias("MovingTime_min"),
        whole(F.col("ElevationGain_m")).alias("ElevationGain_m"),
        ascent_rate(F.col("ElevationGain_m"), F.col("MovingTime_s")).alias("VAM_mh"),
        F.col("AvgHeartRate"),
        F.col("MaxHeartRate"),
        F.col("AvgPower"),
        F.col("GearID"),
        F.col("Device"),
        F.col("AthleteID"),
    )


def dim_gears(raw_gears: DataFrame) -> DataFrame:
    """Gear dimension: attributes of each gear's newest reading.

    Taken from the readings rather than the history, so a retirement recorded at
    an unchanged odometer still shows.
    """
    readings = conform_gears(raw_gears)
    newest = dedup_latest(readings, ["GearID"], [F.col("IngestedAt").desc_nulls_last(),
                                                 F.col("_landed_at").desc_nulls_last()])
    return newest.select(*[f.name for f in schemas.DIM_GEARS.fields])


def wear_snapshot_type() -> Column:
    """Current for the version that no later one has ended, else Historical."""
    return F.when(F.col("ValidTo").isNull(), F.lit(CURRENT)).otherwise(F.lit(HISTORICAL))


def fct_gears(history: DataFrame) -> DataFrame:
    """Gear wear fact: one row per version; each gear's highest version is Current."""
    stype = wear_snapshot_type()
    smk = utc_month_key(F.col("IngestedAt"))
    return history.select(
        snapshot_id(smk, stype).alias("SnapshotID"),
        F.col("GearID"),
        utc_date(F.col("IngestedAt")).alias("IngestedDate"),
        stype.alias("SnapshotType"),
        smk.alias("SnapshotMonthKey"),
        F.col("Distance_km"),
        F.col("Weight_kg"),
    )


def dim_snapshot(*facts: DataFrame) -> DataFrame:
    """Every (month, snapshot type) found in the facts, with its key and label."""
    pairs = union_distinct([f.where(F.col("SnapshotMonthKey").isNotNull()) for f in facts],
                           ["SnapshotMonthKey", "SnapshotType"])
    return pairs.select(
        F.col("SnapshotMonthKey").cast("int").alias("SnapshotMonthKey"),
        F.col("SnapshotType"),
        snapshot_id(F.col("SnapshotMonthKey"), F.col("SnapshotType")).alias("SnapshotID"),
        F.concat(F.col("SnapshotMonthKey").cast("string"), F.lit(" ("), F.col("SnapshotType"), F.lit(")"))
        .alias("SnapshotLabel"),
    )


def calendar_days(start: date, end: date) -> int:
    return (end - start).days + 1


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    n = calendar_days(start, end)
    return spark.range(0, max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("Date"))


def calendar_columns(day: Column, as_of: str | datetime | None = None) -> list[Column]:
    """The calendar dimension's attributes of a date, all but the date itself."""
    attrs = {**cal.month_attributes(day), **cal.quarter_attributes(day), **cal.iso_week_attributes(day),
             **cal.day_attributes(day), "IsCurrentMonth": cal.is_current_month(day, F.lit(run_date(as_of)))}
    return [attrs[f.name].alias(f.name) for f in schemas.DIM_CALENDAR.fields[1:]]


def dim_calendar(spark: SparkSession, start: date = DEFAULT_CALENDAR_START,
                 end: date = DEFAULT_CALENDAR_END, as_of: str | datetime | None = None) -> DataFrame:
    """Calendar dimension between two dates with month, quarter, ISO week and day attributes."""
    return date_spine(spark, start, end).select("Date", *calendar_columns(F.col("Date"), as_of))


def calendar_bounds_covering(*date_frames: tuple[DataFrame, str]) -> DataFrame:
    """One row: Jan 1 of the earliest and Dec 31 of the latest year among the given date columns."""
    bounds = None
    for df, c in date_frames:
        b = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    return bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("end"),
    )


def dim_calendar_between(bounds: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Calendar dimension over the days of a one-row ``(start, end)`` frame.

    The days are generated on the executors from the bounds row; nothing passes
    through the driver. No rows when the bounds are NULL (no dated facts).
    """
    days = bounds.where(F.col("start").isNotNull()).select(
        F.explode(F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY"))).alias("Date"))
    return days.select("Date", *calendar_columns(F.col("Date"), as_of))
