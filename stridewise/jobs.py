"""Runnable jobs: each takes a Spark session and the folder of landed tables.

The folder holds ``activity_records.parquet``, ``gear_readings.parquet`` and
``athletes.parquet``. Report jobs derive the star schema from them and return
the report; pipeline jobs (``stridewise.pipelines``) also write tables.

The run instant is read from the ``stridewise.asOf`` session setting (ISO
text, UTC); without it the jobs use ``DEFAULT_AS_OF``, the end of the capture
window of the landed tables they were built against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridewise.plans import activity_history as histories
from stridewise.plans import gear_reports, gold, quality, reports, silver
from stridewise.plans.star import Star
from stridewise.schemas import DEFAULT_AGGREGATION

DEFAULT_AS_OF = "2026-12-31T23:59:59Z"
AS_OF_SETTING = "stridewise.asOf"
DEFAULT_TERM = "  Vélo "
STATE_INSTANT = "2026-06-30T23:59:59Z"


def run_as_of(spark: SparkSession) -> str:
    return spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF)


def star(spark: SparkSession, source_dir: str) -> Star:
    return Star(spark, source_dir, run_as_of(spark))


# --- measure reports -------------------------------------------------------

def flagship_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "SportCategory", "Distance_km", "MovingTime_min")
    return reports.flagship_category_month(facts)


def measures_by_sport_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    facts = s.facts("SportCategory", "Distance_km", "MovingTime_min", "ElevationGain_m", "VAM_mh", "AvgHeartRate",
                    "MaxHeartRate", "AvgPower")
    return reports.measures_by_sport_category(facts, s.dim_gears)


def measure_display_text(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("SportCategory", "Distance_km", "MovingTime_min", "ElevationGain_m")
    return reports.measure_display_text(facts)


def sport_breakdown_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("SportType", "SportCategory", "Distance_km", "MovingTime_min",
                                          "ElevationGain_m")
    return reports.sport_breakdown_rollup(facts)


def period_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "Distance_km", "MovingTime_min", "ElevationGain_m")
    return reports.period_trend(facts)


def measures_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    facts = s.facts("SnapshotID", "SnapshotType", "SnapshotMonthKey", "Distance_km", "MovingTime_min")
    return reports.measures_by_snapshot(facts, s.dim_snapshot)


def weekend_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "SportCategory", "Distance_km", "MovingTime_min",
                                          "ElevationGain_m")
    return reports.weekend_measures(facts)


def default_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityID", "SnapshotMonthKey", "SportCategory", "Distance_km",
                                          "MovingTime_min", "ElevationGain_m", "VAM_mh", "AvgHeartRate",
                                          "MaxHeartRate", "AvgPower")
    return reports.default_aggregate(facts,
                                     DEFAULT_AGGREGATION["fct_activities"], ["SportCategory"])


def default_aggregates_gears(spark: SparkSession, source_dir: str) -> DataFrame:
    out = reports.default_aggregate(star(spark, source_dir).fct_gears, DEFAULT_AGGREGATION["fct_gears"], ["GearID"])
    return out.select("GearID", "SumDistance_km", "SumWeight_kg", "SnapshotMonthKeyCount")


def gears_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gears_count(star(spark, source_dir).dim_gears)


def drill_across_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return reports.drill_across_month(s.facts("ActivityDate", "Distance_km"), s.fct_gears)


def activities_for_term(spark: SparkSession, source_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityID", "ActivityDate", "ActivityName", "SportType", "SportCategory",
                                          "Distance_km", "AthleteID")
    return reports.activities_for_term(facts, term)


def real_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("SportType", "SportCategory", "Distance_km", "MovingTime_min",
                                          "ElevationGain_m", "AthleteID")
    return reports.real_rides(facts)


def latest_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    activities = star(spark, source_dir).activities("ActivityID", "AthleteID", "StartDateTime", "ActivityName",
                                                    "SportType", "Distance_m")
    return reports.latest_activities(activities)


def top_activities_by_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityID", "ActivityDate", "SportCategory", "Distance_km", "AthleteID")
    return reports.top_activities_by_metric(facts, "Distance_km", 10)


def unmapped_sport_types(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("SportType", "SportCategory", "Distance_km", "MovingTime_min")
    return reports.unmapped_sport_types(facts)


def commute_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.commute_share_by_month(star(spark, source_dir).facts("ActivityDate", "IsCommute", "Distance_km"))


def heart_rate_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "SportCategory", "AvgHeartRate", "MaxHeartRate")
    return reports.heart_rate_by_category_month(facts)


def power_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.power_by_month(star(spark, source_dir).facts("ActivityDate", "SportCategory", "AvgPower"))


def current_snapshot_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("SnapshotID", "ActivityID", "SnapshotType", "SnapshotMonthKey",
                                          "ActivityDate", "SportCategory", "Distance_km", "AthleteID")
    return reports.current_snapshot_activities(facts)


def athlete_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    facts = s.facts("ActivityDate", "Distance_km", "MovingTime_min", "ElevationGain_m", "VAM_mh", "AthleteID")
    return reports.athlete_monthly_summary(facts, s.athletes)


def athlete_weekly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "Distance_km", "MovingTime_min", "AthleteID")
    return reports.athlete_weekly_load(facts)


def athlete_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "Distance_km", "ElevationGain_m", "AthleteID")
    return reports.athlete_year_totals(facts)


def running_pace_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityDate", "SportCategory", "Distance_km", "MovingTime_min",
                                          "AthleteID")
    return reports.running_pace_trend(facts)


def active_athletes_by_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("ActivityID", "ActivityDate", "AthleteID")
    return reports.active_athletes_by_month_approx(facts)


def distance_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distance_quantiles_by_category(star(spark, source_dir).facts("SportCategory", "Distance_km"))


def gear_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return reports.gear_usage(s.facts("Distance_km", "MovingTime_min", "ElevationGain_m", "GearID"), s.dim_gears)


def running_shoe_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    facts = s.facts("SportCategory", "Distance_km", "MovingTime_min", "ElevationGain_m", "GearID")
    return reports.running_shoe_usage(facts, s.dim_gears)


def gold_dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension the refresh publishes: every day of the years the facts cover.

    Bounded by Jan 1 of the earliest and Dec 31 of the latest year among
    activity dates and wear-state dates; the days are generated on the
    executors from those bounds.
    """
    s = star(spark, source_dir)
    bounds = gold.calendar_bounds_covering((s.facts("ActivityDate"), "ActivityDate"), (s.fct_gears, "IngestedDate"))
    return gold.dim_calendar_between(bounds, s.as_of)


# --- gear reports ----------------------------------------------------------

def current_wear_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return gear_reports.current_wear_by_brand(s.fct_gears, s.dim_gears)


def gear_state_as_of(spark: SparkSession, source_dir: str, at: str = STATE_INSTANT) -> DataFrame:
    return gear_reports.gear_state_as_of(star(spark, source_dir).stg_gears, at)


def gear_wear_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return gear_reports.gear_wear_by_period(star(spark, source_dir).stg_gears)


def gear_wear_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return gear_reports.gear_wear_by_snapshot(star(spark, source_dir).stg_gears)


def gear_monthly_wear(spark: SparkSession, source_dir: str) -> DataFrame:
    return gear_reports.gear_monthly_wear(star(spark, source_dir).stg_gears)


def gear_retirement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return gear_reports.gear_retirement_report(s.dim_gears, s.stg_gears, s.raw_gears)


def gear_life_by_terrain(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = star(spark, source_dir).facts("GearID", "SportType", "Distance_km", "VAM_mh")
    return gear_reports.gear_life_by_terrain(gear_retirement_report(spark, source_dir), facts)


def gear_reading_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return gear_reports.gear_reading_anomalies(star(spark, source_dir).raw_gears)


def gear_odometer_vs_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return gear_reports.gear_odometer_vs_activities(s.dim_gears, s.fct_gears, s.facts("Distance_km", "GearID"))


def athlete_gear_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return gear_reports.athlete_gear_summary(s.raw_gears, s.fct_gears, s.facts("Distance_km", "GearID", "AthleteID"))


def orphan_gear_references(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return quality.orphan_gear_references(s.activities("AthleteID", "Distance_m", "GearID"), s.dim_gears)


def gear_key_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return quality.gear_key_universe(s.raw_activities, s.raw_gears)


def gear_distinct_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.gear_distinct_states(star(spark, source_dir).raw_gears)


# --- landed data checks ----------------------------------------------------

def late_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_landing_report(star(spark, source_dir).raw_activities)


def dump_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dump_diff(star(spark, source_dir).raw_activities)


def deleted_upstream_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.deleted_upstream_activities(star(spark, source_dir).raw_activities)


def stale_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return quality.stale_accounts(s.athletes, s.raw_activities, run_as_of(spark), 30)


# --- activities over time --------------------------------------------------

def activity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.activity_history(star(spark, source_dir).raw_activities)


def restated_category_totals(spark: SparkSession, source_dir: str, at: str = STATE_INSTANT) -> DataFrame:
    return histories.restated_category_totals(activity_history(spark, source_dir), at)


def overlapping_recordings(spark: SparkSession, source_dir: str) -> DataFrame:
    activities = star(spark, source_dir).activities("ActivityID", "AthleteID", "StartDateTime", "ElapsedTime_s")
    return histories.overlapping_recordings(activities)
