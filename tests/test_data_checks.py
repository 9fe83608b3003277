"""Data checks and gear reports against results worked out by hand, on made-up rows."""

import pytest

from fixtures import DUMP_A, DUMP_B, _activity, activity_rows, gear_row, gear_rows, utc
from stridewise import schemas
from stridewise.plans import quality


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(activity_rows(), schemas.RAW_ACTIVITY)


@pytest.fixture(scope="module")
def raw_gears(spark):
    # g2 was retired, used again and retired for good; g3 is in use
    more = [gear_row("g2", 1, 5000.0, True), gear_row("g2", 2, 5000.0, None), gear_row("g2", 3, 7000.0, True),
            gear_row("g2", 4, 7000.0, True), gear_row("g3", 4, None, False)]
    return spark.createDataFrame(gear_rows() + more, schemas.RAW_GEAR)


def instants(df, *columns):
    """Rows as tuples, these timestamp columns as day and hour in UTC."""
    short = {c: f"date_format({c}, 'MM-dd HH')" if c in columns else c for c in df.columns}
    return sorted((tuple(r) for r in df.selectExpr(*short.values()).collect()), key=str)


def test_consecutive_dumps_are_compared(raw):
    found = {r.file_name[-20:-5]: (r.Added, r.Removed, r.Changed, r.Unchanged) for r in quality.dump_diff(raw).collect()}
    assert found == {DUMP_A: (3, 0, 0, 0), DUMP_B: (3, 1, 1, 1)}


def test_dumps_are_compared_without_shuffling_their_text(raw, capsys):
    quality.dump_diff(raw).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    shuffles = [step for step in steps if ") Exchange" in step.partition("\n")[0] and "Input" in step]
    assert shuffles and not any("device_name" in step for step in shuffles)


def test_activities_missing_from_the_newest_dump(raw):
    assert instants(quality.deleted_upstream_activities(raw), "LastSeenAt", "LatestDumpAt") == [(3, 7, "02-01 06", "02-10 06")]


def test_accounts_are_stale_after_more_than_thirty_days(spark, raw):
    athletes = spark.createDataFrame([(7,), (8,)], "athlete_id long")
    assert instants(quality.stale_accounts(athletes, raw, "2026-03-12T06:00:00Z"), "LastCapturedAt") == [(8, None, 0, None)]
    assert instants(quality.stale_accounts(athletes, raw, "2026-03-12T06:00:01Z"), "LastCapturedAt") == [
        (7, "02-10 06", 2, 30), (8, None, 0, None)]


def test_dumps_overtaken_on_their_way(spark):
    def landed(capture_day, day, athlete=7):
        return _activity(athlete, f"202603{capture_day:02d}_060000", utc(2026, 3, day, 6), 1, None, None, None, None, None, None, None)

    rows = [landed(1, 5), landed(2, 4), landed(3, 3), landed(4, 5), landed(1, 9, athlete=8)]
    found = quality.late_landing_report(spark.createDataFrame(rows, schemas.RAW_ACTIVITY)).collect()
    assert sorted((r.CapturedAt.day, r.AthleteID, r.OvertakenBy, r.DelayHours) for r in found) == [(1, 7, 2, 96.0), (2, 7, 1, 48.0)]


def test_defects_of_a_dump_are_counted(spark):
    def record(id_, start="2026-02-01T07:00:00Z", sport="Run", gear=None, **extra):
        return _activity(7, DUMP_A, utc(2026, 2, 1, 7), id_, start, sport, 1.0, 1, None, None, gear, **extra)

    rows = [record(1), record(1), record(1, name="edited"), record(None), record(2, start="soon", gear=""),
            record(3, sport=None), record(4, sport="Juggling")]
    found = quality.raw_dump_validation(spark.createDataFrame(rows, schemas.RAW_ACTIVITY)).drop("file_name").first().asDict()
    assert found == {"Records": 7, "RepeatedRows": 1, "NullIds": 1, "RepeatedIds": 2, "BadStart": 1, "EmptyGear": 1, "UnmappedSport": 2}
