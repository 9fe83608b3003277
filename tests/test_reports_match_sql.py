"""Each report job equals its DuckDB statement over the same landed tables."""

import pytest
from pyspark.errors import AnalysisException

from compare import diff, duck
from stridewise import jobs, pipelines
from stridewise.plans import activity_history_sql, gear_reports_sql, quality_sql, reports, reports_sql, silver_sql
from stridewise.plans.star import Star

REPORTS = {
    "flagship_category_month": reports_sql.FLAGSHIP_CATEGORY_MONTH,
    "measures_by_sport_category": reports_sql.MEASURES_BY_SPORT_CATEGORY,
    "measure_display_text": reports_sql.MEASURE_DISPLAY_TEXT,
    "sport_breakdown_rollup": reports_sql.SPORT_BREAKDOWN_ROLLUP,
    "period_trend": reports_sql.PERIOD_TREND,
    "measures_by_snapshot": reports_sql.MEASURES_BY_SNAPSHOT,
    "weekend_measures": reports_sql.WEEKEND_MEASURES,
    "default_aggregates": reports_sql.DEFAULT_AGGREGATES,
    "default_aggregates_gears": reports_sql.DEFAULT_AGGREGATES_GEARS,
    "gears_count": reports_sql.GEARS_COUNT,
    "drill_across_month": reports_sql.DRILL_ACROSS_MONTH,
    "activities_for_term": reports_sql.ACTIVITIES_FOR_TERM,
    "real_rides": reports_sql.REAL_RIDES,
    "latest_activities": reports_sql.LATEST_ACTIVITIES,
    "top_activities_by_metric": reports_sql.TOP_ACTIVITIES_BY_METRIC,
    "unmapped_sport_types": reports_sql.UNMAPPED_SPORT_TYPES,
    "commute_share_by_month": reports_sql.COMMUTE_SHARE_BY_MONTH,
    "heart_rate_by_category_month": reports_sql.HEART_RATE_BY_CATEGORY_MONTH,
    "power_by_month": reports_sql.POWER_BY_MONTH,
    "current_snapshot_activities": reports_sql.CURRENT_SNAPSHOT_ACTIVITIES,
    "athlete_monthly_summary": reports_sql.ATHLETE_MONTHLY_SUMMARY,
    "athlete_weekly_load": reports_sql.ATHLETE_WEEKLY_LOAD,
    "athlete_year_totals": reports_sql.ATHLETE_YEAR_TOTALS,
    "running_pace_trend": reports_sql.RUNNING_PACE_TREND,
    "gear_usage": reports_sql.GEAR_USAGE,
    "running_shoe_usage": reports_sql.RUNNING_SHOE_USAGE,
    "current_wear_by_brand": gear_reports_sql.CURRENT_WEAR_BY_BRAND,
    "gear_state_as_of": gear_reports_sql.GEAR_STATE_AS_OF,
    "gear_monthly_wear": gear_reports_sql.GEAR_MONTHLY_WEAR,
    "gear_wear_by_period": gear_reports_sql.GEAR_WEAR_BY_PERIOD,
    "gear_wear_by_snapshot": gear_reports_sql.GEAR_WEAR_BY_SNAPSHOT,
    "gear_retirement_report": gear_reports_sql.GEAR_RETIREMENT_REPORT,
    "gear_life_by_terrain": gear_reports_sql.GEAR_LIFE_BY_TERRAIN,
    "gear_reading_anomalies": gear_reports_sql.GEAR_READING_ANOMALIES,
    "gear_odometer_vs_activities": gear_reports_sql.GEAR_ODOMETER_VS_ACTIVITIES,
    "orphan_gear_references": gear_reports_sql.ORPHAN_GEAR_REFERENCES,
    "gear_key_universe": gear_reports_sql.GEAR_KEY_UNIVERSE,
    "athlete_gear_summary": gear_reports_sql.ATHLETE_GEAR_SUMMARY,
    "gear_distinct_states": silver_sql.GEAR_DISTINCT_STATES,
    "late_landing_report": quality_sql.LATE_LANDING_REPORT,
    "dump_diff": quality_sql.DUMP_DIFF,
    "deleted_upstream_activities": quality_sql.DELETED_UPSTREAM_ACTIVITIES,
    "stale_accounts": quality_sql.STALE_ACCOUNTS,
    "activity_history": activity_history_sql.ACTIVITY_HISTORY,
    "restated_category_totals": activity_history_sql.RESTATED_CATEGORY_TOTALS,
    "overlapping_recordings": activity_history_sql.OVERLAPPING_RECORDINGS,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_statement(spark, sf001, name):
    problems = diff(getattr(jobs, name)(spark, sf001), duck(sf001, REPORTS[name]))
    assert not problems, problems


@pytest.mark.parametrize("name", ["flagship_category_month", "dump_diff", "gear_retirement_report", "gear_life_by_terrain",
                                  "measures_by_sport_category", "late_landing_report", "athlete_weekly_load",
                                  "activity_history", "overlapping_recordings"])
def test_odd_rows(spark, odd_dir, name):
    problems = diff(getattr(jobs, name)(spark, odd_dir), duck(odd_dir, REPORTS[name]))
    assert not problems, problems


@pytest.mark.parametrize("table,statement", [
    ("stg_activities", silver_sql.SILVER_ACTIVITIES),
    ("fct_activities", silver_sql.GOLD_FCT_ACTIVITIES),
    ("stg_gears", silver_sql.SILVER_GEAR_HISTORY),
    ("dim_gears", silver_sql.GOLD_DIM_GEARS),
    ("fct_gears", silver_sql.GOLD_FCT_GEARS),
    ("dim_snapshot", silver_sql.GOLD_DIM_SNAPSHOT),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_tables_match_statements(spark, data_dir, folder, table, statement):
    src = str(data_dir / folder)
    s = Star(spark, src, "2026-12-31T23:59:59Z")
    problems = diff(getattr(s, table), duck(src, statement))
    assert not problems, problems


@pytest.mark.parametrize("name", ["flagship_category_month", "drill_across_month", "gear_monthly_wear",
                                  "stale_accounts", "late_landing_report"])
def test_results_do_not_depend_on_session_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        problems = diff(getattr(jobs, name)(spark, sf001), duck(sf001, REPORTS[name]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not problems, problems


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_endurance_insight_from_the_published_fact(spark, folder, request):
    source = request.getfixturevalue(folder)
    problems = diff(pipelines.endurance_insight(spark, source), duck(source, reports_sql.ENDURANCE_INSIGHT))
    assert not problems, problems


def test_endurance_rounds_half_up_and_skips_quarters_without_activities(spark):
    rows = [(1, "Running", "2026-01-05", 10.5, 60.0, 150.0), (1, "Running", "2026-02-05", 11.49, 60.0, 140.0),
            (1, "Running", "2026-08-05", 11.0, 60.0, 130.0), (1, "Running", "2026-08-06", 0.0, 60.0, 99.0)]
    fact = spark.createDataFrame(rows, "AthleteID long, SportCategory string, ActivityDate string, Distance_km double, "
                                       "MovingTime_min double, AvgHeartRate double")
    found = reports.endurance_insight(fact.withColumn("ActivityDate", fact["ActivityDate"].cast("date")))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Running", 11, 20261, 2, 145.0, None, None), (1, "Running", 11, 20263, 1, 130.0, 20261, 145.0)]


def test_reports_read_only_the_columns_they_need(spark, sf001):
    def columns_read(name):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan()
        leaves = plan.collectLeaves()
        return max(leaves.apply(k).output().size() for k in range(leaves.size()))

    assert columns_read("flagship_category_month") == 7
    assert columns_read("latest_activities") == 8
    assert columns_read("overlapping_recordings") == 6


def test_a_report_cannot_use_a_column_it_did_not_ask_for(spark, sf001):
    with pytest.raises(AnalysisException):
        Star(spark, sf001).facts("Distance_km").where("SportCategory = 'Running'").collect()
