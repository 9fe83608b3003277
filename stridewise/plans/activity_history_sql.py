"""DuckDB statements of the activity history and of overlapping recordings."""

from stridewise.plans.silver_sql import _CATEGORY, SILVER_CTES

_HISTORY_CTES = r"""
a AS (SELECT *, try_strptime(regexp_extract(file_name, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS cap
      FROM activity_records),
dumps AS (SELECT athlete_id, cap, lead(cap) OVER (PARTITION BY athlete_id ORDER BY cap) AS next
          FROM (SELECT DISTINCT athlete_id, cap FROM a)),
held AS (SELECT athlete_id, id, cap, max(name) AS name, max(sport_type) AS sport_type, max(distance) AS distance, max(gear_id) AS gear_id
         FROM a WHERE id IS NOT NULL GROUP BY ALL),
steps AS (SELECT h.*, next,
                 lag(next) OVER w IS NOT DISTINCT FROM cap AND lag(h.cap) OVER w IS NOT NULL
                 AND lag(name) OVER w IS NOT DISTINCT FROM name AND lag(sport_type) OVER w IS NOT DISTINCT FROM sport_type
                 AND lag(distance) OVER w IS NOT DISTINCT FROM distance AND lag(gear_id) OVER w IS NOT DISTINCT FROM gear_id AS same
          FROM held h JOIN dumps USING (athlete_id, cap) WINDOW w AS (PARTITION BY athlete_id, id ORDER BY cap)),
numbered AS (SELECT *, sum((NOT same)::INTEGER) OVER (PARTITION BY athlete_id, id ORDER BY cap) AS version FROM steps),
history AS (
  SELECT athlete_id AS AthleteID, id AS ActivityID, version::INTEGER AS Version, any_value(name) AS ActivityName,
         any_value(sport_type) AS SportType, any_value(distance) AS Distance_m, any_value(gear_id) AS GearID,
         min(cap) AS ValidFrom, CASE WHEN count(next) = count(*) THEN max(next) END AS ValidTo
  FROM numbered GROUP BY athlete_id, id, version)"""

ACTIVITY_HISTORY = f"WITH {_HISTORY_CTES} SELECT * FROM history"

RESTATED_CATEGORY_TOTALS = f"""WITH {_HISTORY_CTES},
h AS (SELECT *, {_CATEGORY} AS SportCategory, round(Distance_m::DECIMAL(30,12) * 0.001, 2) AS km,
             ValidFrom <= TIMESTAMPTZ '2026-06-30 23:59:59+00'
             AND coalesce(ValidTo > TIMESTAMPTZ '2026-06-30 23:59:59+00', true) AS was, ValidTo IS NULL AS now FROM history)
SELECT SportCategory, count(*) FILTER (was) AS ActivitiesThen, (sum(km) FILTER (was))::DOUBLE AS TotalKmThen,
       count(*) FILTER (now) AS ActivitiesNow, (sum(km) FILTER (now))::DOUBLE AS TotalKmNow
FROM h WHERE was OR now GROUP BY 1"""

# Links of all pairs, followed to the earliest start: a plain statement, too slow for large tables.
OVERLAPPING_RECORDINGS = f"""WITH RECURSIVE {SILVER_CTES},
t AS (SELECT ActivityID, AthleteID, StartDateTime AS s, StartDateTime + to_seconds(ElapsedTime_s) AS e
      FROM stg_activities WHERE StartDateTime IS NOT NULL AND ElapsedTime_s > 0),
links AS (SELECT a.ActivityID AS a, b.ActivityID AS b FROM t a JOIN t b ON a.AthleteID = b.AthleteID AND a.s < b.e AND b.s < a.e),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT x.ActivityID, x.AthleteID, x.s AS StartDateTime, min(y.s) AS GroupStart, max(y.e) AS GroupEnd, count(*) AS GroupSize
FROM t x JOIN reach ON reach.a = x.ActivityID JOIN t y ON y.ActivityID = reach.b GROUP BY ALL HAVING count(*) > 1"""
