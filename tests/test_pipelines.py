"""Properties of the writing jobs: merge laws, rerun stability, incremental equals batch."""

import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import spark_rows
from fixtures import activity_rows, gear_rows
from stridewise import schemas
from stridewise.operators.merge import merge_latest
from stridewise.plans import silver
from stridewise.plans.star import Star
from stridewise.sources import landed
from stridewise.sources.tables import TableStore

AS_OF = "2026-02-10T12:00:00Z"


def _rows(df):
    return sorted(spark_rows(df).rows, key=repr)


@pytest.fixture()
def store(spark):
    root = tempfile.mkdtemp(prefix="stridewise-test-")
    return TableStore(spark, root, f"t_{uuid.uuid4().hex[:10]}")


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(activity_rows(), schemas.RAW_ACTIVITY)


@pytest.fixture(scope="module")
def raw_gears(spark):
    return spark.createDataFrame(gear_rows(), schemas.RAW_GEAR)


def test_merge_is_idempotent_and_never_deletes(spark, raw):
    early = silver.silver_activities(raw.where(F.col("file_name").contains("20260201")), "2026-02-01T08:00:00Z")
    late = silver.silver_activities(raw.where(F.col("file_name").contains("20260210")), AS_OF)
    once = merge_latest(early, late, ["ActivityID"], "CapturedAt")
    twice = merge_latest(once, late, ["ActivityID"], "CapturedAt")
    assert _rows(once) == _rows(twice)
    assert sorted(r.ActivityID for r in once.collect()) == [1, 2, 3, 4, 5, 6]
    # an old dump merged after a newer one never undoes the edit
    back = merge_latest(late, early, ["ActivityID"], "CapturedAt")
    assert {r.ActivityID: r.Distance_m for r in back.collect()}[1] == 10500.0


def test_history_intervals_do_not_overlap(spark, sf001):
    from stridewise.sources import landed

    hist = silver.gear_history(landed.gear_readings(spark, sf001))
    bad = hist.alias("a").join(hist.alias("b"), (F.col("a.GearID") == F.col("b.GearID"))
                               & (F.col("b.Version") == F.col("a.Version") + 1)) \
        .where(F.col("a.ValidTo") != F.col("b.IngestedAt")).count()
    assert bad == 0
    per_gear = hist.groupBy("GearID").agg(F.count(F.when(F.col("ValidTo").isNull(), 1)).alias("open"))
    assert per_gear.where(F.col("open") != 1).count() == 0


def test_report_plans_stay_on_the_jvm(spark, sf001):
    from stridewise import jobs

    for name in ["flagship_category_month", "gear_usage", "period_trend", "latest_activities", "dump_diff",
                 "athlete_weekly_load", "measures_by_snapshot"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, (name, banned)


def test_store_keeps_old_versions_and_rejects_schema_change(spark, store):
    a = spark.createDataFrame([(1,)], "x int")
    store.overwrite("t", a)
    loc1 = store.location("t")
    store.overwrite("t", spark.createDataFrame([(2,)], "x int"))
    assert store.location("t") != loc1 and spark.read.parquet(loc1).count() == 1
    with pytest.raises(ValueError):
        store.overwrite("t", spark.createDataFrame([("a",)], "y string"))


def test_missing_landing_reads_empty(spark):
    from stridewise.sources import landed

    df = landed.scan_optional(spark, lambda: landed.activity_records(spark, "/nonexistent/landing"),
                              schemas.RAW_ACTIVITY)
    assert df.count() == 0 and df.schema == schemas.RAW_ACTIVITY


def test_plain_upsert_replaces_matches_and_keeps_null_keys_apart(spark):
    from stridewise.operators.merge import upsert

    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    s = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    assert sorted(upsert(t, s, ["k"]).collect(), key=repr) == sorted(
        [(1, "a"), (2, "B"), (3, "C"), (None, "n")], key=repr)


def test_weekends_of_every_year_count_and_means_are_whole(spark):
    from stridewise.functions.numeric import exact_avg
    from stridewise.plans import reports

    days = spark.sql("""SELECT 'Running' AS SportCategory, to_date(d) AS ActivityDate, 0.05D AS Distance_km,
                        1D AS MovingTime_min, 1D AS ElevationGain_m
                        FROM VALUES ('2021-01-02'), ('2027-01-03'), ('2027-01-04') t(d)""")
    assert [r.Activities for r in reports.weekend_measures(days).collect()] == [2]
    assert {r.PeriodKey for r in reports.period_trend(days).where("Grain = 'Year'").collect()} == {2021, 2027}
    mean = spark.sql("SELECT explode(array(0.05D, 0D, 0D)) AS x").agg(exact_avg(F.col("x"))).first()[0]
    assert abs(mean - 0.05 / 3) < 1e-12


def test_reports_dont_sort_file_names(spark, sf001):
    plan = Star(spark, sf001).facts("SportCategory")._jdf.queryExecution().optimizedPlan().toString()
    order = [line for line in plan.splitlines() if "row_number()" in line]
    assert order and not any("file_name" in line for line in order)
