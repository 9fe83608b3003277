"""DuckDB statements of the gear reports, over the landed tables."""

from stridewise.plans.silver_sql import FACT_CTES, GEAR_CTES, STAR_CTES

CURRENT_WEAR_BY_BRAND = f"""WITH {GEAR_CTES}
SELECT d.Brand, count(*) AS Gears, sum(f.Distance_km::DECIMAL(28,2))::DOUBLE AS CurrentKm,
       coalesce(sum(f.Distance_km::DECIMAL(28,2)) FILTER (WHERE d.IsRetired), 0)::DOUBLE AS RetiredKm
FROM dim_gears d LEFT JOIN (SELECT * FROM fct_gears WHERE SnapshotType = 'Current') f ON d.GearID = f.GearID
GROUP BY d.Brand"""

GEAR_STATE_AS_OF = f"""WITH {GEAR_CTES}
SELECT GearID, Version, Distance_km, IsRetired, IngestedAt FROM stg_gears
WHERE IngestedAt <= TIMESTAMPTZ '2026-06-30 23:59:59+00'
  AND (ValidTo IS NULL OR TIMESTAMPTZ '2026-06-30 23:59:59+00' < ValidTo)"""

GEAR_MONTHLY_WEAR = f"""WITH {GEAR_CTES}
SELECT GearID, (year(IngestedAt AT TIME ZONE 'UTC') * 100 + month(IngestedAt AT TIME ZONE 'UTC'))::INTEGER AS MonthKey,
       count(*) AS Versions, sum(Delta_km::DECIMAL(28,2))::DOUBLE AS KmGained
FROM stg_gears GROUP BY ALL"""

GEAR_WEAR_BY_SNAPSHOT = f"""WITH {GEAR_CTES},
v AS (SELECT *, year(IngestedAt AT TIME ZONE 'UTC') * 100 + month(IngestedAt AT TIME ZONE 'UTC') AS m,
             CASE WHEN ValidTo IS NULL THEN 'Current' ELSE 'Historical' END AS t FROM stg_gears),
n AS (SELECT *, row_number() OVER (PARTITION BY m, t, GearID ORDER BY Version DESC) AS r FROM v)
SELECT m || '-' || t AS SnapshotID, m || ' (' || t || ')' AS SnapshotLabel, t AS SnapshotType, count(*) AS WearStates,
       count(DISTINCT GearID) AS Gears, sum(Distance_km::DECIMAL(28,2)) FILTER (WHERE r = 1)::DOUBLE AS OdometerKm
FROM n GROUP BY m, t"""

# Every period that has a version, its end, and each gear's newest version by then.
GEAR_WEAR_BY_PERIOD = f"""WITH {GEAR_CTES},
v AS (SELECT *, (IngestedAt AT TIME ZONE 'UTC')::DATE AS d FROM stg_gears),
p AS (
  SELECT *, 'Year' AS Grain, year(d) AS k, year(d)::VARCHAR AS l FROM v
  UNION ALL SELECT *, 'QuarterYear', year(d) * 10 + quarter(d), 'Q' || quarter(d) || ' ' || strftime(d, '%y') FROM v
  UNION ALL SELECT *, 'MonthYear', year(d) * 100 + month(d), strftime(d, '%b %y') FROM v
  UNION ALL SELECT *, 'WeekYear', isoyear(d) * 100 + week(d),
                   'W' || lpad(week(d)::VARCHAR, 2, '0') || ' ' || lpad((isoyear(d) % 100)::VARCHAR, 2, '0') FROM v
  UNION ALL SELECT *, 'Date', year(d) * 10000 + month(d) * 100 + day(d), strftime(d, '%Y-%m-%d') FROM v
),
g AS (SELECT Grain, k, l, count(*) AS WearStates, count(DISTINCT GearID) AS Gears,
             sum(Delta_km::DECIMAL(28,2))::DOUBLE AS KmGained, max(d) AS last FROM p GROUP BY Grain, k, l)
SELECT Grain, k::INTEGER AS PeriodKey, l AS PeriodLabel, WearStates, Gears, KmGained,
       (SELECT sum(Distance_km::DECIMAL(28,2))::DOUBLE FROM v
        WHERE v.d <= g.last AND (v.ValidTo IS NULL OR (v.ValidTo AT TIME ZONE 'UTC')::DATE > g.last)) AS ClosingKm
FROM g"""

GEAR_RETIREMENT_REPORT = f"""WITH {GEAR_CTES},
last_active AS (
  SELECT GearID, max((IngestedAt, landed_at)) AS pos FROM gear_conv WHERE NOT coalesce(IsRetired, false) GROUP BY GearID
),
since AS (
  SELECT c.GearID, min(c.IngestedAt) AS RetiredSince FROM gear_conv c LEFT JOIN last_active l ON c.GearID = l.GearID
  WHERE c.IsRetired AND (l.pos IS NULL OR (c.IngestedAt, c.landed_at) > l.pos) GROUP BY c.GearID
),
final AS (SELECT GearID, arg_max(Distance_km, Version) AS FinalKm FROM stg_gears GROUP BY GearID)
SELECT d.GearID, d.Brand, d.Model, d.GearName, s.RetiredSince, f.FinalKm
FROM dim_gears d LEFT JOIN since s ON d.GearID = s.GearID LEFT JOIN final f ON d.GearID = f.GearID
WHERE d.IsRetired"""

GEAR_READING_ANOMALIES = f"""WITH {GEAR_CTES},
p AS (SELECT GearID, IngestedAt, lag(distance) OVER (PARTITION BY GearID ORDER BY IngestedAt, landed_at, distance)
             AS PrevDistance_m, distance AS Distance_m
      FROM gear_conv WHERE distance IS NOT NULL)
SELECT *, CASE WHEN Distance_m < PrevDistance_m THEN 'decrease' ELSE 'below_rounding' END AS Kind FROM p
WHERE Distance_m < PrevDistance_m
   OR (Distance_m > PrevDistance_m AND round(Distance_m::DECIMAL(30,12) * 0.001, 2)
                                     = round(PrevDistance_m::DECIMAL(30,12) * 0.001, 2))"""

GEAR_ODOMETER_VS_ACTIVITIES = f"""WITH {STAR_CTES},
a AS (SELECT GearID, count(*) AS n, sum(Distance_km::DECIMAL(28,2)) AS km FROM fct_activities GROUP BY GearID),
c AS (SELECT GearID, Distance_km AS CurrentKm FROM fct_gears WHERE SnapshotType = 'Current')
SELECT d.GearID, c.CurrentKm, coalesce(a.n, 0) AS Activities, coalesce(a.km, 0)::DOUBLE AS ActivityKm,
       CASE WHEN c.CurrentKm IS NOT NULL THEN (c.CurrentKm::DECIMAL(28,2) - coalesce(a.km, 0))::DOUBLE END AS GapKm
FROM dim_gears d LEFT JOIN c ON d.GearID = c.GearID LEFT JOIN a ON d.GearID = a.GearID"""

ORPHAN_GEAR_REFERENCES = f"""WITH {FACT_CTES}, {GEAR_CTES}
SELECT GearID, count(*) AS Activities, count(DISTINCT AthleteID) AS Athletes,
       (sum(Distance_m::DECIMAL(30,12)) / 1000)::DOUBLE AS TotalKm
FROM stg_activities WHERE GearID IS NOT NULL AND GearID <> '' AND GearID NOT IN (SELECT GearID FROM dim_gears)
GROUP BY GearID"""

GEAR_KEY_UNIVERSE = """
WITH a AS (SELECT DISTINCT gear_id AS GearID FROM activity_records WHERE gear_id IS NOT NULL AND gear_id <> ''),
k AS (SELECT DISTINCT id AS GearID FROM gear_readings WHERE id IS NOT NULL)
SELECT coalesce(a.GearID, k.GearID) AS GearID, a.GearID IS NOT NULL AS InActivities, k.GearID IS NOT NULL AS Known
FROM a FULL OUTER JOIN k ON a.GearID = k.GearID"""

ATHLETE_GEAR_SUMMARY = f"""WITH {STAR_CTES},
owner AS (
  SELECT r.athlete_id AS AthleteID, c.GearID, c.GearName, c.Brand, c.IsRetired FROM gear_conv c
  JOIN gear_rows r ON r.file_name = c.file_name AND r.id = c.GearID
  QUALIFY row_number() OVER (PARTITION BY c.GearID ORDER BY c.IngestedAt DESC NULLS LAST,
                                                       c.landed_at DESC NULLS LAST) = 1
),
use AS (SELECT AthleteID, GearID, count(*) AS n, sum(Distance_km::DECIMAL(28,2)) AS km
        FROM fct_activities WHERE GearID IS NOT NULL GROUP BY ALL),
cur AS (SELECT GearID, Distance_km AS CurrentKm FROM fct_gears WHERE SnapshotType = 'Current')
SELECT o.AthleteID, o.GearID, o.GearName, o.Brand, o.IsRetired, cur.CurrentKm, coalesce(use.n, 0) AS Activities,
       coalesce(use.km, 0)::DOUBLE AS ActivityKm
FROM owner o LEFT JOIN cur ON o.GearID = cur.GearID
LEFT JOIN use ON use.AthleteID = o.AthleteID AND use.GearID = o.GearID"""

GEAR_LIFE_BY_TERRAIN = f"""WITH {FACT_CTES}, retired AS ({GEAR_RETIREMENT_REPORT}),
u AS (SELECT r.GearID, FinalKm, SportType, coalesce(Distance_km, 0)::DECIMAL(28,2) AS km, VAM_mh
      FROM fct_activities f JOIN retired r ON f.GearID = r.GearID WHERE SportType IS NOT NULL),
terrain AS (SELECT GearID, SportType FROM u GROUP BY GearID, SportType
            QUALIFY row_number() OVER (PARTITION BY GearID ORDER BY sum(km) DESC, SportType) = 1),
g AS (SELECT t.SportType, GearID, any_value(FinalKm) AS km, avg(VAM_mh) AS vam
      FROM u JOIN terrain t USING (GearID) GROUP BY ALL)
SELECT SportType, count(*) AS Gears, avg(km) AS AvgLifeKm, avg(vam) AS AvgVAM,
       CASE WHEN count(vam + km) >= 3 AND min(vam) FILTER (km IS NOT NULL) < max(vam) FILTER (km IS NOT NULL)
                 AND min(km) FILTER (vam IS NOT NULL) < max(km) FILTER (vam IS NOT NULL) THEN corr(vam, km) END AS Correlation
FROM g GROUP BY 1"""

GEAR_MAINTENANCE_ALERTS = f"""WITH {GEAR_CTES},
c AS (SELECT g.GearID, IngestedAt, max(Distance_km) AS km, arg_max((g.athlete_id, GearName), file_name) AS reading
      FROM (SELECT v.*, r.athlete_id FROM gear_conv v JOIN (SELECT DISTINCT file_name, athlete_id FROM gear_rows) r USING (file_name)) g
      WHERE Distance_km IS NOT NULL GROUP BY ALL),
p AS (SELECT *, max(km) OVER (PARTITION BY GearID ORDER BY IngestedAt) AS peak FROM c),
d AS (SELECT *, floor(peak / 500) AS done, floor(lag(peak) OVER (PARTITION BY GearID ORDER BY IngestedAt) / 500) AS before FROM p)
SELECT GearID, IngestedAt AS AlertAt, (done * 500)::BIGINT AS DueKm, peak AS PeakKm, reading[1] AS AthleteID, reading[2] AS GearName
FROM d WHERE done > before"""
