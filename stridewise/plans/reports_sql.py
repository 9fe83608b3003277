"""DuckDB statements of the measure reports, over the landed tables.

Independent statements of what ``stridewise.plans.reports`` computes; the tests
run both and compare.
"""

from stridewise.plans.silver_sql import CALENDAR_CTE, FACT_CTES, STAR_CTES

_MONTH = "(year(ActivityDate) * 100 + month(ActivityDate))::INTEGER"
_BASE = """count(*) AS Activities,
  sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm,
  sum(MovingTime_min::DECIMAL(28,2))::DOUBLE AS TotalMin,
  sum(ElevationGain_m::DECIMAL(28,0))::DOUBLE AS TotalElevation"""
_SPEED = "CASE WHEN TotalKm IS NULL THEN NULL WHEN TotalMin IS NULL OR TotalMin = 0 THEN 0 ELSE TotalKm / (TotalMin / 60) END"
_PACE = "CASE WHEN TotalMin IS NULL THEN NULL WHEN TotalKm IS NULL OR TotalKm = 0 THEN 0 ELSE TotalMin / TotalKm END"


def _fmt_num(expr: str, decimals: int, unit: str) -> str:
    """Rounded half away from zero, thousands grouped with a space, then the unit."""
    rounded = f"round(({expr})::DECIMAL(38,9), {decimals})"
    pattern = "{:,." + str(decimals) + "f}"
    return f"CASE WHEN ({expr}) IS NOT NULL THEN replace(format('{pattern}', {rounded}::DOUBLE), ',', ' ') || '{unit}' END"


def _duration(expr: str) -> str:
    m = f"round(({expr})::DECIMAL(38,9), 0)::BIGINT"
    return (f"CASE WHEN ({expr}) IS NULL OR {m} = 0 THEN NULL "
            f"WHEN {m} // 60 > 0 THEN ({m} // 60)::VARCHAR || 'h ' || lpad(({m} % 60)::VARCHAR, 2, '0') || 'min' "
            f"ELSE ({m} % 60)::VARCHAR || 'min' END")


def _pace_text(expr: str) -> str:
    s = f"round(({expr} * 60)::DECIMAL(38,9), 0)::BIGINT"
    return (f"CASE WHEN ({expr}) IS NULL OR ({expr}) <= 0 THEN '0:00 min/km' "
            f"ELSE ({s} // 60)::VARCHAR || ':' || lpad(({s} % 60)::VARCHAR, 2, '0') || ' min/km' END")


FLAGSHIP_CATEGORY_MONTH = f"""WITH {FACT_CTES},
g AS (SELECT SportCategory, {_MONTH} AS MonthKey, {_BASE} FROM fct_activities GROUP BY ALL)
SELECT SportCategory, MonthKey,
       strftime(make_date(MonthKey // 100, MonthKey % 100, 1), '%b %y') AS MonthYear,
       Activities, TotalKm, TotalMin, {_SPEED} AS SpeedKmh FROM g"""

MEASURES_BY_SPORT_CATEGORY = f"""WITH {STAR_CTES},
g AS (SELECT SportCategory, {_BASE},
        avg(Distance_km) AS AvgKm, avg(ElevationGain_m) AS AvgElevation, avg(MovingTime_min) AS AvgMin,
        avg(AvgHeartRate) AS AvgHeartRate, avg(AvgPower) AS AvgPower, avg(MaxHeartRate) AS AvgMaxHeartRate,
        avg(VAM_mh) AS AvgVAM
      FROM fct_activities GROUP BY ALL)
SELECT SportCategory, Activities, (SELECT count(GearID) FROM dim_gears) AS Gears, TotalKm, TotalElevation, TotalMin,
       AvgKm, AvgElevation, AvgMin, AvgHeartRate, AvgPower, AvgMaxHeartRate, AvgVAM,
       {_PACE} AS PaceMinKm, {_SPEED} AS SpeedKmh, {_duration('TotalMin')} AS TotalTimeText
FROM g"""

MEASURE_DISPLAY_TEXT = f"""WITH {FACT_CTES},
g AS (SELECT SportCategory, {_BASE} FROM fct_activities GROUP BY ALL),
d AS (SELECT *, {_PACE} AS PaceMinKm, {_SPEED} AS SpeedKmh FROM g)
SELECT SportCategory, {_fmt_num('Activities', 0, ' activités')} AS ActivitiesText,
       {_fmt_num('TotalKm', 1, ' km')} AS DistanceText, {_fmt_num('TotalElevation', 0, ' m')} AS ElevationText,
       {_duration('TotalMin')} AS TotalTimeText, {_pace_text('PaceMinKm')} AS PaceText,
       {_fmt_num('SpeedKmh', 1, ' km/h')} AS SpeedText
FROM d"""

SPORT_BREAKDOWN_ROLLUP = f"""WITH {FACT_CTES},
g AS (SELECT SportCategory, SportType, grouping(SportCategory, SportType) AS gid, {_BASE}
      FROM fct_activities GROUP BY ROLLUP (SportCategory, SportType))
SELECT CASE gid WHEN 0 THEN 'type' WHEN 1 THEN 'category' ELSE 'all' END AS Level,
       SportCategory, SportType, Activities, TotalKm, TotalMin, TotalElevation, {_SPEED} AS SpeedKmh
FROM g"""

PERIOD_TREND = f"""WITH {FACT_CTES}, {CALENDAR_CTE},
j AS (SELECT f.*, c.* FROM fct_activities f LEFT JOIN dim_calendar c ON f.ActivityDate = c.Date),
axes AS (
  SELECT 0 AS o, 'Year' AS Grain, Year AS PeriodKey, Year::VARCHAR AS PeriodLabel, * EXCLUDE (Year) FROM j
  UNION ALL SELECT 1, 'QuarterYear', QuarterKey, QuarterYear, * EXCLUDE (Year) FROM j
  UNION ALL SELECT 2, 'MonthYear', MonthKey, MonthYear, * EXCLUDE (Year) FROM j
  UNION ALL SELECT 3, 'WeekYear', WeekKey, WeekYear, * EXCLUDE (Year) FROM j
  UNION ALL SELECT 4, 'Date', (year(Date) * 10000 + month(Date) * 100 + day(Date))::INTEGER,
                   strftime(Date, '%Y-%m-%d'), * EXCLUDE (Year) FROM j
)
SELECT Grain, PeriodKey::INTEGER AS PeriodKey, PeriodLabel, {_BASE}
FROM axes GROUP BY o, Grain, PeriodKey, PeriodLabel ORDER BY o, PeriodKey NULLS LAST"""

MEASURES_BY_SNAPSHOT = f"""WITH {STAR_CTES},
g AS (SELECT SnapshotID, {_BASE} FROM fct_activities GROUP BY ALL)
SELECT g.SnapshotID, s.SnapshotLabel, s.SnapshotType, Activities, TotalKm, TotalMin
FROM g LEFT JOIN dim_snapshot s ON g.SnapshotID = s.SnapshotID"""

WEEKEND_MEASURES = f"""WITH {FACT_CTES}, {CALENDAR_CTE}
SELECT SportCategory, {_BASE.split(',')[0]}, sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm,
       sum(MovingTime_min::DECIMAL(28,2))::DOUBLE AS TotalMin
FROM fct_activities WHERE ActivityDate IN (SELECT Date FROM dim_calendar WHERE IsWeekend)
GROUP BY ALL"""

DEFAULT_AGGREGATES = f"""WITH {FACT_CTES}
SELECT SportCategory, count(ActivityID) AS ActivityIDCount, count(SnapshotMonthKey) AS SnapshotMonthKeyCount,
       sum(Distance_km::DECIMAL(28,2))::DOUBLE AS SumDistance_km,
       sum(MovingTime_min::DECIMAL(28,2))::DOUBLE AS SumMovingTime_min,
       sum(ElevationGain_m::DECIMAL(28,0))::DOUBLE AS SumElevationGain_m,
       sum(VAM_mh::DECIMAL(28,0))::DOUBLE AS SumVAM_mh, sum(AvgHeartRate) AS SumAvgHeartRate,
       sum(MaxHeartRate) AS SumMaxHeartRate, sum(AvgPower) AS SumAvgPower
FROM fct_activities GROUP BY ALL"""

DEFAULT_AGGREGATES_GEARS = f"""WITH {STAR_CTES}
SELECT GearID, sum(Distance_km::DECIMAL(28,2))::DOUBLE AS SumDistance_km, sum(Weight_kg) AS SumWeight_kg,
       count(SnapshotMonthKey) AS SnapshotMonthKeyCount
FROM fct_gears GROUP BY ALL"""

GEARS_COUNT = f"""WITH {STAR_CTES}
SELECT count(GearID) AS Gears, count(*) FILTER (WHERE GearID IS NOT NULL AND IsRetired) AS RetiredGears,
       count(*) FILTER (WHERE GearID IS NOT NULL AND IsPrimary) AS PrimaryGears
FROM dim_gears"""

DRILL_ACROSS_MONTH = f"""WITH {STAR_CTES},
a AS (SELECT {_MONTH} AS MonthKey, count(*) AS Activities, sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm
      FROM fct_activities GROUP BY ALL),
w AS (SELECT (year(IngestedDate) * 100 + month(IngestedDate))::INTEGER AS MonthKey, count(*) AS WearStates
      FROM fct_gears GROUP BY ALL)
SELECT coalesce(a.MonthKey, w.MonthKey) AS MonthKey, Activities, TotalKm, WearStates
FROM a FULL OUTER JOIN w ON a.MonthKey IS NOT DISTINCT FROM w.MonthKey"""

ACTIVITIES_FOR_TERM = f"""WITH {FACT_CTES}
SELECT ActivityID, AthleteID, ActivityDate, ActivityName, SportType, SportCategory, Distance_km
FROM fct_activities WHERE SportCategory = 'Cycling'"""

REAL_RIDES = f"""WITH {FACT_CTES},
g AS (SELECT AthleteID, {_BASE} FROM fct_activities
      WHERE SportCategory = 'Cycling' AND SportType <> 'VirtualRide' GROUP BY ALL)
SELECT AthleteID, Activities, TotalKm, TotalMin, TotalElevation, {_SPEED} AS SpeedKmh FROM g"""

LATEST_ACTIVITIES = f"""WITH {FACT_CTES}
SELECT AthleteID, Rank, ActivityID, StartDateTime, ActivityName, SportType, Distance_km FROM (
  SELECT s.AthleteID, s.ActivityID, s.StartDateTime, s.ActivityName, s.SportType,
         round(s.Distance_m::DECIMAL(30,12) * 0.001, 2)::DOUBLE AS Distance_km,
         (row_number() OVER (PARTITION BY s.AthleteID ORDER BY s.StartDateTime DESC, s.ActivityID DESC))::INTEGER
           AS Rank
  FROM stg_activities s WHERE s.StartDateTime IS NOT NULL) WHERE Rank <= 5"""

TOP_ACTIVITIES_BY_METRIC = f"""WITH {FACT_CTES}
SELECT SportCategory, Rank, ActivityID, AthleteID, Distance_km, ActivityDate FROM (
  SELECT *, (row_number() OVER (PARTITION BY SportCategory ORDER BY Distance_km DESC, ActivityID))::INTEGER AS Rank
  FROM fct_activities WHERE Distance_km IS NOT NULL) WHERE Rank <= 10"""

UNMAPPED_SPORT_TYPES = f"""WITH {FACT_CTES}
SELECT SportType, count(*) AS Activities, sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm,
       sum(MovingTime_min::DECIMAL(28,2))::DOUBLE AS TotalMin
FROM fct_activities WHERE SportCategory = 'Others' GROUP BY ALL"""

COMMUTE_SHARE_BY_MONTH = f"""WITH {FACT_CTES},
g AS (SELECT {_MONTH} AS MonthKey, count(*) AS Activities, sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm,
        count(*) FILTER (WHERE IsCommute) AS CommuteActivities,
        sum(Distance_km::DECIMAL(28,2)) FILTER (WHERE IsCommute)::DOUBLE AS CommuteKm
      FROM fct_activities GROUP BY ALL)
SELECT *, CASE WHEN TotalKm IS NOT NULL AND TotalKm <> 0 THEN CommuteKm / TotalKm END AS CommuteShare FROM g"""

HEART_RATE_BY_CATEGORY_MONTH = f"""WITH {FACT_CTES}
SELECT SportCategory, {_MONTH} AS MonthKey, count(AvgHeartRate) AS WithHeartRate,
       avg(AvgHeartRate) AS AvgHeartRate, avg(MaxHeartRate) AS AvgMaxHeartRate
FROM fct_activities GROUP BY ALL"""

POWER_BY_MONTH = f"""WITH {FACT_CTES}
SELECT {_MONTH} AS MonthKey, count(*) AS Rides, count(AvgPower) AS WithPower, avg(AvgPower) AS AvgPower
FROM fct_activities WHERE SportCategory = 'Cycling' GROUP BY ALL"""

CURRENT_SNAPSHOT_ACTIVITIES = f"""WITH {FACT_CTES}
SELECT ActivityID, AthleteID, SnapshotID, SnapshotMonthKey, ActivityDate, SportCategory, Distance_km
FROM fct_activities WHERE SnapshotType = 'Current'"""

ATHLETE_MONTHLY_SUMMARY = f"""WITH {FACT_CTES},
g AS (SELECT AthleteID, {_MONTH} AS MonthKey, {_BASE}, avg(VAM_mh) AS AvgVAM FROM fct_activities GROUP BY ALL)
SELECT g.AthleteID, MonthKey, a.display_name AS DisplayName, Activities, TotalKm, TotalMin, TotalElevation, AvgVAM
FROM g LEFT JOIN athletes a ON a.athlete_id = g.AthleteID"""

ATHLETE_WEEKLY_LOAD = f"""WITH {FACT_CTES},
g AS (SELECT AthleteID, (isoyear(ActivityDate) * 100 + week(ActivityDate))::INTEGER AS WeekKey,
        date_trunc('week', ActivityDate)::DATE AS monday, count(*) AS Activities,
        sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm, sum(MovingTime_min::DECIMAL(28,2)) AS tmin
      FROM fct_activities WHERE ActivityDate IS NOT NULL GROUP BY ALL)
SELECT g.AthleteID, g.WeekKey, g.Activities, g.TotalKm, g.tmin::DOUBLE AS TotalMin,
       (SELECT sum(coalesce(h.tmin, 0)) FROM g h WHERE h.AthleteID = g.AthleteID
          AND h.monday BETWEEN g.monday - INTERVAL 21 DAY AND g.monday)::DOUBLE / 4 AS Rolling4Min
FROM g"""

ATHLETE_YEAR_TOTALS = f"""WITH {FACT_CTES}
SELECT AthleteID, year(ActivityDate)::INTEGER AS Year, count(*) AS Activities,
       sum(Distance_km::DECIMAL(28,2))::DOUBLE AS TotalKm, sum(ElevationGain_m::DECIMAL(28,0))::DOUBLE AS TotalElevation,
       max(Distance_km) AS LongestKm, count(DISTINCT ActivityDate) AS ActiveDays
FROM fct_activities WHERE ActivityDate IS NOT NULL GROUP BY ALL"""

RUNNING_PACE_TREND = f"""WITH {FACT_CTES},
g AS (SELECT AthleteID, {_MONTH} AS MonthKey, {_BASE} FROM fct_activities WHERE SportCategory = 'Running' GROUP BY ALL),
d AS (SELECT *, {_PACE} AS PaceMinKm FROM g)
SELECT AthleteID, MonthKey, Activities, TotalKm, PaceMinKm, {_pace_text('PaceMinKm')} AS PaceText FROM d"""

_GEAR_USAGE = """
g AS (SELECT d.GearID, d.GearName, d.Brand, {base} FROM {facts} f LEFT JOIN dim_gears d ON f.GearID = d.GearID
      GROUP BY ALL)
SELECT GearID, GearName, Brand, Activities, TotalKm, TotalMin, {speed} AS SpeedKmh FROM g"""

GEAR_USAGE = f"WITH {STAR_CTES}," + _GEAR_USAGE.format(base=_BASE, facts="fct_activities", speed=_SPEED)

RUNNING_SHOE_USAGE = (f"WITH {STAR_CTES}, runs AS (SELECT * FROM fct_activities WHERE SportCategory = 'Running'),"
                      + _GEAR_USAGE.format(base=_BASE, facts="runs", speed=_SPEED))

ENDURANCE_INSIGHT = f"""WITH {FACT_CTES},
a AS (SELECT *, round(Distance_km * 100)::BIGINT AS k, round(MovingTime_min * 100)::BIGINT AS m FROM fct_activities
      WHERE ActivityDate IS NOT NULL AND AvgHeartRate IS NOT NULL AND Distance_km > 0 AND MovingTime_min > 0),
g AS (SELECT AthleteID, SportCategory, ((120 * k + m) // (2 * m))::INTEGER AS SpeedKmh,
             (year(ActivityDate) * 10 + quarter(ActivityDate))::INTEGER AS QuarterKey,
             count(*) AS Activities, avg(AvgHeartRate) AS AvgHeartRate FROM a GROUP BY ALL)
SELECT g.*, p.QuarterKey AS PrevQuarterKey, p.AvgHeartRate AS PrevHeartRate
FROM g ASOF LEFT JOIN g AS p ON g.AthleteID = p.AthleteID AND g.SportCategory = p.SportCategory
  AND g.SpeedKmh = p.SpeedKmh AND g.QuarterKey > p.QuarterKey"""
