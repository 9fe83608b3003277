"""Versions of activities and overlapping recordings, on hand-made rows."""

from datetime import datetime

import pytest

from fixtures import _activity, utc
from stridewise import schemas
from stridewise.plans import activity_history as histories


def dump(day, *activities, athlete=7):
    """Rows of one dump: (id, name, distance); an id of None is a record without one."""
    return [_activity(athlete, f"202603{day:02d}_060000", utc(2026, 3, day, 7), id_, "2026-02-01T07:00:00Z", "Run", distance,
                      600, None, None, None, name=name) for id_, name, distance in activities]


def versions(spark, rows):
    history = histories.activity_history(spark.createDataFrame(rows, schemas.RAW_ACTIVITY))
    return history, sorted((r.ActivityID, r.Version, r.ActivityName, r.Distance_m, r.ValidFrom.day, r.ValidTo and r.ValidTo.day)
                           for r in history.collect())


def test_versions_end_by_edits_and_absence(spark):
    rows = [*dump(9, (1, "b", 5.0), (3, "x", None)),  # landed first, captured last
            *dump(1, (1, "a", 5.0), (2, "x", 1.0), (3, "x", None)),
            *dump(2, (1, "a", 5.0), (1, "a", 5.0), (3, "x", None)),  # the same element twice; 2 is gone
            *dump(3, (None, "no id", 1.0)),  # a dump without activities
            *dump(4, (1, "a", 5.0), (2, "x", 1.0), (3, "x", None), (3, "w", 2.0)),
            *dump(5, (9, "other athlete", 1.0), athlete=8)]
    history, found = versions(spark, rows)
    assert found == [
        (1, 1, "a", 5.0, 1, 3), (1, 2, "a", 5.0, 4, 9), (1, 3, "b", 5.0, 9, None),
        (2, 1, "x", 1.0, 1, 2), (2, 2, "x", 1.0, 4, 9),
        (3, 1, "x", None, 1, 3), (3, 2, "x", 2.0, 4, 9), (3, 3, "x", None, 9, None),
        (9, 1, "other athlete", 1.0, 5, None)]
    held = {day: sorted(r.ActivityID for r in histories.activities_as_of(history, f"2026-03-{day:02d}T12:00:00Z").collect())
            for day in (1, 2, 3, 4, 9)}
    assert held == {1: [1, 2, 3], 2: [1, 3], 3: [], 4: [1, 2, 3], 9: [1, 3, 9]}


def test_no_rows_no_versions(spark):
    assert versions(spark, [])[1] == []
    assert versions(spark, dump(1, (None, "no id", 1.0)))[1] == []


@pytest.mark.parametrize("case,spans,groups", [
    ("apart", [(0, 10), (20, 10)], []),
    ("touching ends", [(0, 10), (10, 10)], []),
    ("one second", [(0, 11), (10, 10)], [[0, 1]]),
    ("chain", [(0, 10), (8, 10), (16, 10), (40, 5), (42, 1)], [[0, 1, 2], [3, 4]]),
    ("nested, then one that only meets the longest", [(0, 40), (5, 5), (20, 5), (30, 20), (50, 5)], [[0, 1, 2, 3]]),
    ("same start", [(0, 10), (0, 10), (0, 1)], [[0, 1, 2]]),
    ("no duration or start", [(0, 10), (5, 0), (5, None), (None, 10)], []),
])
def test_overlapping_recordings(spark, case, spans, groups):
    start = datetime(2026, 3, 1, 8)
    rows = [(k, 7, None if at is None else start.replace(minute=at), length and length * 60) for k, (at, length) in enumerate(spans)]
    if case == "one second":
        rows[0] = (0, 7, start, 601)
    rows += [(k + 100, 8, s.replace(hour=9) if s else None, e) for k, _, s, e in rows[:1]]
    table = spark.createDataFrame(rows, "ActivityID long, AthleteID long, StartDateTime timestamp_ntz, ElapsedTime_s int")
    found = histories.overlapping_recordings(table)
    members = {}
    for r in found.collect():
        members.setdefault((r.GroupStart, r.GroupEnd, r.GroupSize), []).append(r.ActivityID)
    assert sorted(map(sorted, members.values())) == groups
    assert all(size == len(ids) for (_, _, size), ids in members.items())
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
