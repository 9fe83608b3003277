"""Hand-derived expectations on small landed rows (run instant 2026-02-10)."""

import pytest
from pyspark.sql import functions as F

from fixtures import activity_rows, gear_rows
from stridewise import schemas
from stridewise.plans import gold, reports, silver

AS_OF = "2026-02-10T12:00:00Z"


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(activity_rows(), schemas.RAW_ACTIVITY)


@pytest.fixture(scope="module")
def raw_gears(spark):
    return spark.createDataFrame(gear_rows(), schemas.RAW_GEAR)


@pytest.fixture(scope="module")
def fact(raw):
    return gold.fct_activities(silver.silver_activities(raw, AS_OF), AS_OF)


def test_silver_keeps_deleted_and_takes_newest_edit(raw):
    rows = {r.ActivityID: r for r in silver.silver_activities(raw, AS_OF).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].Distance_m == 10500.0
    assert rows[3].Distance_m == 1005.0


def test_fact_values(fact):
    rows = {r.ActivityID: r for r in fact.collect()}
    expect = {
        1: (10.5, 50.0, 60.0, "202512-Historical"),
        2: (20.0, 150.0, 400.0, "202601-Historical"),
        3: (1.01, 0.0, 0.0, "202601-Historical"),
        4: (30.0, 60.0, 300.0, "202602-Current"),
        5: (0.0, 30.0, None, "202602-Current"),
        6: (5.0, 59.98, 0.0, "202701-Current"),
    }
    for k, (km, mins, vam, sid) in expect.items():
        r = rows[k]
        assert (r.Distance_km, r.MovingTime_min, r.VAM_mh, r.SnapshotID) == (km, mins, vam, sid), k
    assert rows[1].SnapshotActivityKey == "1-202512-Historical"


def test_measures_per_category(fact):
    got = {r.SportCategory: r for r in reports.category_summary(fact).collect()}
    assert got["Running"].Activities == 2 and got["Running"].TotalKm == 30.5 and got["Running"].TotalMin == 200.0
    assert got["Running"].AvgHeartRate == 150.0 and got["Running"].AvgVAM == 230.0
    assert round(got["Running"].SpeedKmh, 2) == 9.15
    assert got["Running"].PaceText == "6:33 min/km" and got["Running"].TotalTimeText == "3h 20min"
    assert got["Cycling"].TotalKm == 31.01 and round(got["Cycling"].SpeedKmh, 2) == 31.01
    assert got["Cycling"].PaceText == "1:56 min/km" and got["Cycling"].TotalTimeText == "1h 00min"
    assert got["Walking"].PaceText == "12:00 min/km" and got["Walking"].TotalTimeText == "1h 00min"
    assert got["Walking"].AvgHeartRate is None and got["Walking"].AvgVAM == 0.0
    assert got["Others"].PaceText == "0:00 min/km" and got["Others"].TotalTimeText == "30min"
    assert got["Others"].SpeedKmh == 0.0 and got["Others"].AvgVAM is None


def test_real_rides_and_gear_groups(fact, raw_gears):
    assert [r.Activities for r in reports.real_rides(fact).collect()] == [1]
    usage = {r.GearID: r.Activities for r in reports.gear_usage(fact, gold.dim_gears(raw_gears)).collect()}
    assert usage == {"g1": 2, "b1": 1, None: 3}


def test_gear_history_versions(raw_gears):
    hist = silver.gear_history(raw_gears).where(F.col("GearID") == "g1").orderBy("Version").collect()
    assert [(r.Version, r.Distance_km) for r in hist] == [(1, 100.0), (2, 120.0), (3, 130.5), (4, 120.0)]
    assert [r.Delta_km for r in hist] == [None, 20.0, 10.5, -10.5]
    assert hist[0].ValidTo == hist[1].IngestedAt and hist[-1].ValidTo is None
    assert silver.gear_distinct_states(raw_gears).where(F.col("GearID") == "g1").count() == 3


def test_calendar_rows(spark):
    cal = {r.Date.isoformat(): r for r in gold.dim_calendar(spark, as_of=AS_OF).collect()}
    assert len(cal) == 1461
    r = cal["2023-01-01"]
    assert (r.QuarterYear, r.MonthYear, r.WeekYear, r.WeekKey, r.DayOfWeekNumber, r.IsWeekend) == \
        ("Q1 23", "Jan 23", "W52 22", 202252, 1, True)
    r = cal["2024-12-30"]
    assert (r.WeekYear, r.WeekKey, r.DayOfWeekNumber) == ("W01 25", 202501, 2)
    r = cal["2026-12-31"]
    assert (r.WeekYear, r.WeekKey, r.IsWeekend) == ("W53 26", 202653, False)
    assert cal["2026-02-10"].IsCurrentMonth and not cal["2026-03-01"].IsCurrentMonth
