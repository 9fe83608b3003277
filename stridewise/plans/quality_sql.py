"""DuckDB statements of the landed-data checks."""

from stridewise.plans.silver_sql import _CAPTURED, _START

RAW_DUMP_VALIDATION = f"""
WITH d AS (SELECT *, count(*) AS n FROM activity_records GROUP BY ALL)
SELECT file_name, sum(n)::BIGINT AS Records, (sum(n) - count(*))::BIGINT AS RepeatedRows,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS NullIds,
       (coalesce(sum(n) FILTER (WHERE id IS NOT NULL), 0) - count(DISTINCT id))::BIGINT AS RepeatedIds,
       coalesce(sum(n) FILTER (WHERE ({_START}) IS NULL), 0)::BIGINT AS BadStart,
       coalesce(sum(n) FILTER (WHERE gear_id = ''), 0)::BIGINT AS EmptyGear,
       coalesce(sum(n) FILTER (WHERE sport_type IS NULL OR sport_type NOT IN
         ('Run', 'TrailRun', 'Ride', 'EBikeRide', 'VirtualRide', 'Swim', 'Hike', 'Walk', 'Workout',
          'HighIntensityIntervalTraining', 'Rowing')), 0)::BIGINT AS UnmappedSport
FROM d GROUP BY file_name"""

_DUMPS = f"""dumps AS (
  SELECT file_name, max(athlete_id) AS AthleteID, max(landed_at) AS LandedAt, {_CAPTURED} AS CapturedAt
  FROM activity_records GROUP BY file_name)"""

LATE_LANDING_REPORT = f"""WITH {_DUMPS}
SELECT d.file_name, d.AthleteID, d.CapturedAt, d.LandedAt, count(*) AS OvertakenBy,
       (epoch_us(d.LandedAt) - epoch_us(d.CapturedAt)) / 3600000000.0 AS DelayHours
FROM dumps d JOIN dumps o ON o.AthleteID = d.AthleteID AND o.CapturedAt > d.CapturedAt AND o.LandedAt < d.LandedAt
GROUP BY ALL"""

_ROWS = f"rows AS (SELECT *, {_CAPTURED} AS cap FROM activity_records WHERE id IS NOT NULL)"

DELETED_UPSTREAM_ACTIVITIES = f"""WITH {_ROWS},
seen AS (SELECT athlete_id, id, max(cap) AS LastSeenAt FROM rows GROUP BY ALL),
newest AS (SELECT athlete_id, max(cap) AS LatestDumpAt FROM rows GROUP BY ALL)
SELECT id AS ActivityID, s.athlete_id AS AthleteID, LastSeenAt, LatestDumpAt
FROM seen s JOIN newest n ON s.athlete_id = n.athlete_id WHERE LastSeenAt < LatestDumpAt"""

DUMP_DIFF = f"""WITH {_ROWS},
per AS (SELECT file_name, id, list_sort(list_distinct(list((id, external_id, start_date_local, timezone, name,
          sport_type, distance, moving_time, elapsed_time, total_elevation_gain, average_speed, average_heartrate,
          max_heartrate, average_watts, commute, gear_id, device_name, workout_type)))) AS recs
        FROM rows GROUP BY ALL),
dl AS (SELECT file_name, max(athlete_id) AS AthleteID, max(cap) AS CapturedAt FROM rows GROUP BY file_name),
chain AS (SELECT *, lead(file_name) OVER (PARTITION BY AthleteID ORDER BY CapturedAt NULLS FIRST, file_name) AS nxt
          FROM dl),
prev AS (SELECT c.nxt AS file_name, p.id, p.recs AS prev_recs FROM per p JOIN chain c ON p.file_name = c.file_name
         WHERE c.nxt IS NOT NULL),
j AS (SELECT coalesce(cur.file_name, prev.file_name) AS file_name, cur.recs, prev.prev_recs
      FROM per cur FULL OUTER JOIN prev ON cur.file_name = prev.file_name AND cur.id = prev.id),
g AS (SELECT file_name,
        count(*) FILTER (WHERE recs IS NOT NULL AND prev_recs IS NULL) AS Added,
        count(*) FILTER (WHERE recs IS NULL AND prev_recs IS NOT NULL) AS Removed,
        count(*) FILTER (WHERE recs IS NOT NULL AND prev_recs IS NOT NULL AND recs IS DISTINCT FROM prev_recs)
          AS Changed,
        count(*) FILTER (WHERE recs IS NOT NULL AND prev_recs IS NOT NULL AND recs IS NOT DISTINCT FROM prev_recs)
          AS Unchanged
      FROM j GROUP BY file_name)
SELECT c.AthleteID, c.CapturedAt, c.file_name, coalesce(Added, 0) AS Added, coalesce(Removed, 0) AS Removed,
       coalesce(Changed, 0) AS Changed, coalesce(Unchanged, 0) AS Unchanged
FROM chain c LEFT JOIN g ON c.file_name = g.file_name"""

STALE_ACCOUNTS = f"""
WITH per AS (SELECT athlete_id, max({_CAPTURED}) AS LastCapturedAt, count(DISTINCT file_name) AS Dumps
             FROM activity_records GROUP BY athlete_id)
SELECT a.athlete_id AS AthleteID, p.LastCapturedAt, coalesce(p.Dumps, 0) AS Dumps,
       floor((epoch_us(TIMESTAMPTZ '2026-12-31 23:59:59+00') - epoch_us(p.LastCapturedAt)) / 86400000000.0)::INTEGER
         AS DaysSince
FROM athletes a LEFT JOIN per p ON a.athlete_id = p.athlete_id
WHERE p.LastCapturedAt IS NULL OR p.LastCapturedAt < TIMESTAMPTZ '2026-12-31 23:59:59+00' - INTERVAL 30 DAY"""

LAND_ACTIVITY_DUMPS = f"""
SELECT file_name, max(athlete_id) AS AthleteID, {_CAPTURED} AS CapturedAt, count(*) AS Records,
       count(DISTINCT id) AS DistinctIds, count(*) FILTER (WHERE id IS NULL) AS NullIds
FROM activity_records GROUP BY file_name"""

LAND_GEAR_SNAPSHOTS = f"""
SELECT file_name, max(id) AS GearID, max(athlete_id) AS AthleteID, {_CAPTURED} AS CapturedAt, count(*) AS Copies
FROM gear_readings GROUP BY file_name"""
