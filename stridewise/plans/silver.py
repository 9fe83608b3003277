"""Silver layer: typed, deduplicated activities and the gear wear history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.functions.numeric import metres_to_km
from stridewise.functions.time import capture_stamp, captured_at, parse_local_start, stamp_number
from stridewise.operators.dedup import dedup_latest, distinct_states
from stridewise.operators.history import scd2_history
from stridewise.operators.merge import audit_stamp
from stridewise.plans.params import instant

ACTIVITY_COLUMNS = [f.name for f in schemas.STG_ACTIVITIES.fields]
# The raw field behind each silver column.
ACTIVITY_SOURCES = {
    "ActivityID": "id", "AthleteID": "athlete_id", "GarminID": "external_id", "StartDateTime": "start_date_local",
    "Timezone": "timezone", "ActivityName": "name", "SportType": "sport_type", "Distance_m": "distance",
    "MovingTime_s": "moving_time", "ElapsedTime_s": "elapsed_time", "ElevationGain_m": "total_elevation_gain",
    "AvgSpeed_ms": "average_speed", "AvgHeartRate": "average_heartrate", "MaxHeartRate": "max_heartrate",
    "AvgPower": "average_watts", "IsCommute": "commute", "GearID": "gear_id", "Device": "device_name",
    "WorkoutType": "workout_type", "CapturedAt": "file_name",
}
GEAR_HISTORY_COLUMNS = [f.name for f in schemas.STG_GEARS.fields]


def conform_activities(raw: DataFrame) -> DataFrame:
    """Rename and type the raw activity fields; keep capture and landing times.

    Values are copied unchanged (no trimming or case change). The wall-clock start
    is parsed without zone shift; casts that cannot hold the value give NULL.
    """
    return raw.select(
        F.col("id").alias("ActivityID"),
        F.col("athlete_id").alias("AthleteID"),
        F.col("external_id").alias("GarminID"),
        parse_local_start(F.col("start_date_local")).alias("StartDateTime"),
        F.col("timezone").alias("Timezone"),
        F.col("name").alias("ActivityName"),
        F.col("sport_type").alias("SportType"),
        F.col("distance").alias("Distance_m"),
        F.col("moving_time").try_cast("int").alias("MovingTime_s"),
        F.col("elapsed_time").try_cast("int").alias("ElapsedTime_s"),
        F.col("total_elevation_gain").alias("ElevationGain_m"),
        F.col("average_speed").alias("AvgSpeed_ms"),
        F.col("average_heartrate").alias("AvgHeartRate"),
        F.col("max_heartrate").alias("MaxHeartRate"),
        F.col("average_watts").alias("AvgPower"),
        F.col("commute").alias("IsCommute"),
        F.col("gear_id").alias("GearID"),
        F.col("device_name").alias("Device"),
        F.col("workout_type").try_cast("int").alias("WorkoutType"),
        captured_at(F.col("file_name")).alias("CapturedAt"),
        F.col("landed_at").alias("LandedAt"),
    )


def latest_records(raw: DataFrame, arrival: str = "landed_at", keep_file: bool = True) -> DataFrame:
    """One raw record per activity id: newest capture, then latest ``arrival``, then any whole record.

    The choice is made on raw columns; parsing and typing then run only on the surviving
    rows, after the shuffle. All copies are sorted for it, so what they hold makes the memory
    of a task: stamps are compared as numbers, and without ``keep_file`` the file names go first.
    """
    keyed = raw.where(F.col("id").isNotNull()).withColumn("_stamp", stamp_number(capture_stamp(F.col("file_name"))))
    latest = dedup_latest(keyed if keep_file else keyed.drop("file_name"), ["id"],
                          [F.col("_stamp").desc_nulls_last(), F.col(arrival).desc_nulls_last()], ordered=["_stamp", arrival])
    return latest.drop("_stamp")


def silver_activities(raw: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """The silver activity rows from raw dump records.

    Rows with a NULL id cannot be merged and are left out (see ``rejected_activities``).
    """
    return activity_batch(latest_records(raw), as_of).select(*ACTIVITY_COLUMNS)


def activity_batch(latest: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Latest raw records as rows to merge into the stored ``stg_activities``."""
    typed = audit_stamp(conform_activities(latest), "LastUpdated", instant(as_of))
    return typed.select(*ACTIVITY_COLUMNS, "LandedAt")


def narrow_activities(raw: DataFrame, columns: Collection[str], as_of: str | datetime | None = None) -> DataFrame:
    """Silver rows in which only ``columns`` are filled, the others being NULL.

    A report that needs a few columns reads and shuffles only those. Where one capture
    holds an activity twice with different values, it is one of these records, chosen by
    the columns read.
    """
    sources = {ACTIVITY_SOURCES[c] for c in columns} | {"id", "landed_at"}
    latest = latest_records(raw.select(*[c for c in raw.columns if c in sources | {"file_name"}]),
                            keep_file="file_name" in sources)
    filled = latest.select(*[F.col(f.name) if f.name in sources else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schemas.RAW_ACTIVITY.fields])
    return activity_batch(filled, as_of).select(*ACTIVITY_COLUMNS)


def rejected_activities(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot enter silver: those without an activity id."""
    return raw.where(F.col("id").isNull())


def conform_gears(raw: DataFrame, arrival: str = "landed_at") -> DataFrame:
    """Typed gear readings: km at 2 decimals, capture time as IngestedAt.

    A file read twice gives identical rows. They need no removal here: a copy
    repeats its neighbour's odometer, so it never starts a version, never wins
    a pick over its twin and is never listed as a change; skipping the
    deduplication saves a shuffle of all readings.
    """
    return raw.select(
        F.col("id").alias("GearID"),
        F.col("brand_name").alias("Brand"),
        F.col("model_name").alias("Model"),
        F.col("name").alias("GearName"),
        F.col("primary").alias("IsPrimary"),
        F.col("retired").alias("IsRetired"),
        metres_to_km(F.col("distance")).alias("Distance_km"),
        F.col("weight").alias("Weight_kg"),
        captured_at(F.col("file_name")).alias("IngestedAt"),
        F.col(arrival).alias("_landed_at"),
        F.col("distance").alias("_distance_m"),
        F.col("athlete_id").alias("_athlete_id"),
        F.col("resource_state").alias("_resource_state"),
    )


def reading_order() -> list:
    """Readings of one gear in capture order, then landing order, then by content."""
    return [F.col("IngestedAt").asc_nulls_first(), F.col("_landed_at").asc_nulls_first(),
            F.col("_distance_m").asc_nulls_first(), F.col("IsRetired").asc_nulls_first(),
            F.col("IsPrimary").asc_nulls_first(), F.col("Brand").asc_nulls_first(),
            F.col("Model").asc_nulls_first(), F.col("GearName").asc_nulls_first(),
            F.col("Weight_kg").asc_nulls_first(), F.col("_athlete_id").asc_nulls_first(),
            F.col("_resource_state").asc_nulls_first()]


def gear_history(raw: DataFrame) -> DataFrame:
    """Type-2 wear history: one version per change of the rounded odometer.

    A gear has one reading per extraction run, so its series is short and one
    window per gear is enough.
    """
    return gear_versions(conform_gears(raw)).select(*GEAR_HISTORY_COLUMNS)


def gear_versions(readings: DataFrame) -> DataFrame:
    """The wear history with all columns of each version's first reading."""
    return scd2_history(readings, key="GearID", tracked="Distance_km", order=reading_order(), valid_from="IngestedAt")


def gear_distinct_states(raw: DataFrame) -> DataFrame:
    """One row per (gear, rounded km) from its earliest reading; a recurring value adds nothing."""
    readings = conform_gears(raw)
    states = distinct_states(readings, "GearID", "Distance_km", reading_order())
    return states.select("GearID", "Distance_km", "Brand", "Model", "GearName", "IsPrimary",
                         "IsRetired", "Weight_kg", "IngestedAt")
