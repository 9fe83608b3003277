"""Declared schemas at every boundary: raw landing records, silver and gold.

Reading with a declared schema skips inference, prunes columns at the scan and
turns a field missing from the files into NULL instead of a failed projection.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable flat struct from ``name TYPE, ...`` pairs of the types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[type_name], True))
    return T.StructType(fields)


# Landed activity elements: one row per element of a full-history dump.
RAW_ACTIVITY = _struct(
    "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP, id BIGINT, external_id STRING, "
    "start_date_local STRING, timezone STRING, name STRING, sport_type STRING, distance DOUBLE, "
    "moving_time BIGINT, elapsed_time BIGINT, total_elevation_gain DOUBLE, average_speed DOUBLE, "
    "average_heartrate DOUBLE, max_heartrate DOUBLE, average_watts DOUBLE, commute BOOLEAN, "
    "gear_id STRING, device_name STRING, workout_type BIGINT"
)

# The activity payload fields, from id to workout_type (no landing metadata).
RAW_ACTIVITY_FIELDS = [f.name for f in RAW_ACTIVITY.fields[3:]]

# Landed gear detail fetches: one row per fetched gear state.
RAW_GEAR = _struct(
    "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP, id STRING, brand_name STRING, "
    "model_name STRING, name STRING, `primary` BOOLEAN, retired BOOLEAN, distance DOUBLE, "
    "weight DOUBLE, resource_state BIGINT"
)

ATHLETES = _struct(
    "athlete_id BIGINT, display_name STRING, home_timezone STRING, "
    "measurement_preference STRING, created_at TIMESTAMP"
)

STG_ACTIVITIES = _struct(
    "ActivityID BIGINT, AthleteID BIGINT, GarminID STRING, StartDateTime TIMESTAMP_NTZ, "
    "Timezone STRING, ActivityName STRING, SportType STRING, Distance_m DOUBLE, "
    "MovingTime_s INT, ElapsedTime_s INT, ElevationGain_m DOUBLE, AvgSpeed_ms DOUBLE, "
    "AvgHeartRate DOUBLE, MaxHeartRate DOUBLE, AvgPower DOUBLE, IsCommute BOOLEAN, "
    "GearID STRING, Device STRING, WorkoutType INT, CapturedAt TIMESTAMP, LastUpdated TIMESTAMP"
)

# stg_activities as stored: later loads need the landing time to settle equal captures.
STORED_ACTIVITIES = T.StructType(STG_ACTIVITIES.fields + [T.StructField("LandedAt", T.TimestampType())])

STG_GEARS = _struct(
    "GearID STRING, Version INT, Brand STRING, Model STRING, GearName STRING, "
    "IsPrimary BOOLEAN, IsRetired BOOLEAN, Distance_km DOUBLE, Weight_kg DOUBLE, "
    "IngestedAt TIMESTAMP, ValidTo TIMESTAMP, Delta_km DOUBLE"
)

FCT_ACTIVITIES = _struct(
    "SnapshotID STRING, SnapshotActivityKey STRING, ActivityID BIGINT, SnapshotType STRING, "
    "SnapshotMonthKey INT, ActivityDate DATE, ActivityName STRING, SportType STRING, "
    "SportCategory STRING, IsCommute BOOLEAN, Distance_km DOUBLE, MovingTime_min DOUBLE, "
    "ElevationGain_m DOUBLE, VAM_mh DOUBLE, AvgHeartRate DOUBLE, MaxHeartRate DOUBLE, "
    "AvgPower DOUBLE, GearID STRING, Device STRING, AthleteID BIGINT"
)

FCT_GEARS = _struct(
    "SnapshotID STRING, GearID STRING, IngestedDate DATE, SnapshotType STRING, "
    "SnapshotMonthKey INT, Distance_km DOUBLE, Weight_kg DOUBLE"
)

DIM_GEARS = _struct(
    "GearID STRING, Brand STRING, Model STRING, GearName STRING, IsPrimary BOOLEAN, IsRetired BOOLEAN"
)

DIM_SNAPSHOT = _struct(
    "SnapshotMonthKey INT, SnapshotType STRING, SnapshotID STRING, SnapshotLabel STRING"
)

DIM_CALENDAR = _struct(
    "Date DATE, Year INT, MonthNumber INT, MonthName STRING, Quarter STRING, QuarterYear STRING, "
    "QuarterKey INT, MonthYear STRING, MonthKey INT, WeekNumber INT, WeekYear STRING, WeekKey INT, "
    "DayOfWeekNumber INT, DayName STRING, IsWeekend BOOLEAN, IsCurrentMonth BOOLEAN"
)

REFRESH_LOG = _struct(
    "AsOf TIMESTAMP, TableName STRING, Rows BIGINT, CurrentRows BIGINT, HistoricalRows BIGINT, "
    "RejectedRows BIGINT, Inserted BIGINT"
)

# Declared default aggregation of fact columns, as a report applies them when a
# column is dropped on a visual without an explicit measure.
DEFAULT_AGGREGATION = {
    "fct_activities": {
        "ActivityID": "count",
        "SnapshotMonthKey": "count",
        "Distance_km": "sum",
        "MovingTime_min": "sum",
        "ElevationGain_m": "sum",
        "VAM_mh": "sum",
        "AvgHeartRate": "sum",
        "MaxHeartRate": "sum",
        "AvgPower": "sum",
    },
    "fct_gears": {
        "Distance_km": "sum",
        "Weight_kg": "sum",
        "SnapshotMonthKey": "count",
    },
}
