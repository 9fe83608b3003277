"""DuckDB statements that state the silver and gold tables over the landed tables.

Used by the tests as an independent statement of what the Spark plans must
return. Each constant is a complete statement over views named
``activity_records``, ``gear_readings`` and ``athletes``; the ``*_CTES``
fragments are shared building blocks.
"""

AS_OF = "TIMESTAMPTZ '2026-12-31 23:59:59+00'"
RUN_MONTH = 202612

# Capture instant from a landed file name (UTC).
_CAPTURED = r"(try_strptime(regexp_extract(file_name, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC')"
_START = (r"CASE WHEN regexp_full_match(start_date_local, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?') "
          r"THEN try_strptime(regexp_replace(start_date_local, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') END")

_CATEGORY = """CASE
    WHEN SportType IN ('Run', 'TrailRun') THEN 'Running'
    WHEN SportType IN ('Ride', 'EBikeRide', 'VirtualRide') THEN 'Cycling'
    WHEN SportType IN ('Swim') THEN 'Swimming'
    WHEN SportType IN ('Hike', 'Walk') THEN 'Walking'
    WHEN SportType IN ('Workout', 'HighIntensityIntervalTraining', 'Rowing') THEN 'Fitness'
    ELSE 'Others' END"""

SILVER_CTES = f"""
silver_src AS (
  SELECT *, {_CAPTURED} AS cap FROM activity_records WHERE id IS NOT NULL
),
stg_activities AS (
  SELECT id AS ActivityID, athlete_id AS AthleteID, external_id AS GarminID,
         {_START} AS StartDateTime,
         timezone AS Timezone, name AS ActivityName, sport_type AS SportType, distance AS Distance_m,
         TRY_CAST(moving_time AS INTEGER) AS MovingTime_s, TRY_CAST(elapsed_time AS INTEGER) AS ElapsedTime_s,
         total_elevation_gain AS ElevationGain_m, average_speed AS AvgSpeed_ms,
         average_heartrate AS AvgHeartRate, max_heartrate AS MaxHeartRate, average_watts AS AvgPower,
         commute AS IsCommute, gear_id AS GearID, device_name AS Device,
         TRY_CAST(workout_type AS INTEGER) AS WorkoutType, cap AS CapturedAt, {AS_OF} AS LastUpdated
  FROM silver_src
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY cap DESC NULLS LAST, landed_at DESC NULLS LAST,
      athlete_id, file_name, landed_at, external_id, start_date_local, timezone, name, sport_type, distance,
      moving_time, elapsed_time, total_elevation_gain, average_speed, average_heartrate, max_heartrate,
      average_watts, commute, gear_id, device_name, workout_type) = 1
)"""

FACT_CTES = SILVER_CTES + f""",
fct_src AS (
  SELECT *, (year(StartDateTime) * 100 + month(StartDateTime))::INTEGER AS smk FROM stg_activities
),
fct_activities AS (
  SELECT CASE WHEN smk IS NOT NULL THEN smk::VARCHAR || '-' || stype END AS SnapshotID,
         concat_ws('-', ActivityID::VARCHAR, smk::VARCHAR, stype) AS SnapshotActivityKey,
         ActivityID, stype AS SnapshotType, smk AS SnapshotMonthKey, StartDateTime::DATE AS ActivityDate,
         ActivityName, SportType, {_CATEGORY} AS SportCategory, IsCommute,
         round(Distance_m::DECIMAL(30,12) * 0.001, 2)::DOUBLE AS Distance_km,
         round((MovingTime_s / 60)::DECIMAL(38,9), 2)::DOUBLE AS MovingTime_min,
         round(ElevationGain_m::DECIMAL(30,12), 0)::DOUBLE AS ElevationGain_m,
         CASE WHEN MovingTime_s > 0
              THEN round((ElevationGain_m::DECIMAL(30,12) * 3600 / MovingTime_s)::DECIMAL(38,9), 0)::DOUBLE
              ELSE 0 END AS VAM_mh,
         AvgHeartRate, MaxHeartRate, AvgPower, GearID, Device, AthleteID
  FROM (SELECT *, CASE WHEN smk >= {RUN_MONTH} THEN 'Current' ELSE 'Historical' END AS stype FROM fct_src)
)"""

GEAR_CTES = f"""
gear_rows AS (SELECT DISTINCT * FROM gear_readings),
gear_conv AS (
  SELECT id AS GearID, brand_name AS Brand, model_name AS Model, name AS GearName, "primary" AS IsPrimary,
         retired AS IsRetired, round(distance::DECIMAL(30,12) * 0.001, 2)::DOUBLE AS Distance_km,
         weight AS Weight_kg, {_CAPTURED} AS IngestedAt, landed_at, distance, file_name
  FROM gear_rows
),
gear_marked AS (
  SELECT *, lag(Distance_km) OVER w AS prev_km, row_number() OVER w AS rn
  FROM gear_conv WINDOW w AS (PARTITION BY GearID ORDER BY IngestedAt, landed_at, distance)
),
stg_gears AS (
  SELECT GearID, (row_number() OVER w)::INTEGER AS Version, Brand, Model, GearName, IsPrimary, IsRetired,
         Distance_km, Weight_kg, IngestedAt, lead(IngestedAt) OVER w AS ValidTo,
         (Distance_km::DECIMAL(28,2) - (lag(Distance_km) OVER w)::DECIMAL(28,2))::DOUBLE AS Delta_km
  FROM gear_marked WHERE rn = 1 OR Distance_km IS DISTINCT FROM prev_km
  WINDOW w AS (PARTITION BY GearID ORDER BY IngestedAt, landed_at, distance)
),
dim_gears AS (
  SELECT GearID, Brand, Model, GearName, IsPrimary, IsRetired FROM gear_conv
  QUALIFY row_number() OVER (PARTITION BY GearID ORDER BY IngestedAt DESC NULLS LAST, landed_at DESC NULLS LAST) = 1
),
fct_gears AS (
  SELECT CASE WHEN smk IS NOT NULL THEN smk::VARCHAR || '-' || stype END AS SnapshotID, GearID,
         (IngestedAt AT TIME ZONE 'UTC')::DATE AS IngestedDate, stype AS SnapshotType, smk AS SnapshotMonthKey,
         Distance_km, Weight_kg
  FROM (SELECT *, CASE WHEN Version = max(Version) OVER (PARTITION BY GearID) THEN 'Current' ELSE 'Historical' END
               AS stype,
               (year(IngestedAt AT TIME ZONE 'UTC') * 100 + month(IngestedAt AT TIME ZONE 'UTC'))::INTEGER AS smk
        FROM stg_gears)
)"""

STAR_CTES = FACT_CTES + "," + GEAR_CTES + """,
dim_snapshot AS (
  SELECT SnapshotMonthKey, SnapshotType, SnapshotMonthKey::VARCHAR || '-' || SnapshotType AS SnapshotID,
         SnapshotMonthKey::VARCHAR || ' (' || SnapshotType || ')' AS SnapshotLabel
  FROM (SELECT SnapshotMonthKey, SnapshotType FROM fct_activities WHERE SnapshotMonthKey IS NOT NULL
        UNION
        SELECT SnapshotMonthKey, SnapshotType FROM fct_gears WHERE SnapshotMonthKey IS NOT NULL)
)"""

SILVER_ACTIVITIES = f"WITH {SILVER_CTES} SELECT * FROM stg_activities"
GOLD_FCT_ACTIVITIES = f"WITH {FACT_CTES} SELECT * FROM fct_activities"
SILVER_GEAR_HISTORY = f"WITH {GEAR_CTES} SELECT * FROM stg_gears"
GOLD_DIM_GEARS = f"WITH {GEAR_CTES} SELECT * FROM dim_gears"
GOLD_FCT_GEARS = f"WITH {GEAR_CTES} SELECT * FROM fct_gears"
GOLD_DIM_SNAPSHOT = f"WITH {STAR_CTES} SELECT * FROM dim_snapshot"
GEAR_DISTINCT_STATES = f"""WITH {GEAR_CTES}
SELECT GearID, Distance_km, Brand, Model, GearName, IsPrimary, IsRetired, Weight_kg, IngestedAt FROM gear_conv
QUALIFY row_number() OVER (PARTITION BY GearID, Distance_km ORDER BY IngestedAt, landed_at, distance) = 1"""

def _calendar_cte(first: str, last: str) -> str:
    """Calendar rows for every day from ``first`` to ``last`` (DuckDB date expressions)."""
    return f"""
dim_calendar AS (
  SELECT d::DATE AS Date, year(d)::INTEGER AS Year, month(d)::INTEGER AS MonthNumber,
         strftime(d, '%B') AS MonthName, 'Q' || quarter(d) AS Quarter,
         'Q' || quarter(d) || ' ' || strftime(d, '%y') AS QuarterYear,
         (year(d) * 10 + quarter(d))::INTEGER AS QuarterKey, strftime(d, '%b %y') AS MonthYear,
         (year(d) * 100 + month(d))::INTEGER AS MonthKey, week(d)::INTEGER AS WeekNumber,
         'W' || lpad(week(d)::VARCHAR, 2, '0') || ' ' || lpad((isoyear(d) % 100)::VARCHAR, 2, '0') AS WeekYear,
         (isoyear(d) * 100 + week(d))::INTEGER AS WeekKey, (dayofweek(d) + 1)::INTEGER AS DayOfWeekNumber,
         strftime(d, '%A') AS DayName, dayofweek(d) IN (0, 6) AS IsWeekend,
         (year(d) * 100 + month(d)) = {RUN_MONTH} AS IsCurrentMonth
  FROM generate_series({first}, {last}, INTERVAL 1 DAY) t(d)
)"""


# Calendar of the whole years that activities start in.
CALENDAR_CTE = _calendar_cte("(SELECT make_date(year(min(ActivityDate)), 1, 1) FROM fct_activities)",
                             "(SELECT make_date(year(max(ActivityDate)), 12, 31) FROM fct_activities)")

# Calendar the refresh publishes: the whole years covered by both facts.
_BOUNDS = """
fact_days AS (SELECT ActivityDate AS d FROM fct_activities UNION ALL SELECT IngestedDate FROM fct_gears),
bounds AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM fact_days)"""

# The merged table of a later batch of dumps into an earlier one: equal to the
# silver table over all rows, with LastUpdated telling which side last touched it.
ACTIVITY_UPSERT = f"""WITH {SILVER_CTES}
SELECT * REPLACE (CASE WHEN ActivityID IN (SELECT id FROM activity_records
                                           WHERE landed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
                       THEN {AS_OF} ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS LastUpdated)
FROM stg_activities"""

_STAR_COUNTS = """
SELECT 'stg_activities' AS TableName, (SELECT count(*) FROM stg_activities) AS Rows, NULL::BIGINT AS CurrentRows,
       NULL::BIGINT AS HistoricalRows, (SELECT count(*) FROM activity_records WHERE id IS NULL) AS RejectedRows
UNION ALL SELECT 'stg_gears', (SELECT count(*) FROM stg_gears), NULL, NULL, NULL
UNION ALL SELECT 'fct_activities', count(*), count(*) FILTER (WHERE SnapshotType = 'Current'),
                 count(*) FILTER (WHERE SnapshotType = 'Historical'), NULL FROM fct_activities
UNION ALL SELECT 'dim_gears', (SELECT count(*) FROM dim_gears), NULL, NULL, NULL
UNION ALL SELECT 'fct_gears', count(*), count(*) FILTER (WHERE SnapshotType = 'Current'),
                 count(*) FILTER (WHERE SnapshotType = 'Historical'), NULL FROM fct_gears
UNION ALL SELECT 'dim_snapshot', count(*), count(*) FILTER (WHERE SnapshotType = 'Current'),
                 count(*) FILTER (WHERE SnapshotType = 'Historical'), NULL FROM dim_snapshot
UNION ALL SELECT 'dim_calendar',
  (SELECT (make_date(year(max(d)), 12, 31) - make_date(year(min(d)), 1, 1)) + 1
   FROM (SELECT ActivityDate AS d FROM fct_activities UNION ALL SELECT IngestedDate FROM fct_gears)), NULL, NULL, NULL"""

LOAD_AUDIT = f"WITH {STAR_CTES} {_STAR_COUNTS}"
REFRESH_STAR = LOAD_AUDIT

GOLD_DIM_CALENDAR = (f"WITH {STAR_CTES}, {_BOUNDS}, "
                     + _calendar_cte("(SELECT lo FROM bounds)", "(SELECT hi FROM bounds)")
                     + " SELECT * FROM dim_calendar")
