"""Small hand-built landed rows covering the refinement rules.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from stridewise import schemas


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _activity(athlete, stamp, landed, id_, start, sport, distance, moving, gain, hr, gear, **extra):
    row = dict(athlete_id=athlete, file_name=f"athlete={athlete}/activities_full_history_{stamp}.json",
               landed_at=landed, id=id_, external_id=None, start_date_local=start, timezone="(GMT+01:00) Europe/Paris",
               name=f"Activity {id_}", sport_type=sport, distance=distance, moving_time=moving, elapsed_time=moving,
               total_elevation_gain=gain, average_speed=None, average_heartrate=hr,
               max_heartrate=None if hr is None else hr + 20, average_watts=None, commute=False, gear_id=gear,
               device_name="Watch", workout_type=None)
    row.update(extra)
    return tuple(row[f.name] for f in schemas.RAW_ACTIVITY.fields)


DUMP_A = "20260201_060000"
DUMP_B = "20260210_060000"


def activity_rows() -> list[tuple]:
    """Dump A holds ids 1-3 (id 1 at 10000 m); dump B holds 1, 2, 4, 5, 6 with id 1 edited."""
    a_land, b_land = utc(2026, 2, 1, 7), utc(2026, 2, 10, 7)
    common2 = ("2026-01-31T23:30:00Z", "TrailRun", 20000.0, 9000, 1000.0, None, "g1")
    return [
        _activity(7, DUMP_A, a_land, 1, "2025-12-29T07:00:00Z", "Run", 10000.0, 3000, 50.0, 150.0, "g1"),
        _activity(7, DUMP_A, a_land, 2, *common2),
        _activity(7, DUMP_A, a_land, 3, "2026-01-15T08:00:00Z", "Ride", 1005.0, 0, 10.0, None, "b1"),
        _activity(7, DUMP_B, b_land, 1, "2025-12-29T07:00:00Z", "Run", 10500.0, 3000, 50.0, 150.0, "g1"),
        _activity(7, DUMP_B, b_land, 2, *common2),
        _activity(7, DUMP_B, b_land, 4, "2026-02-05T18:00:00Z", "VirtualRide", 30000.0, 3600, 300.0, 130.0, None),
        _activity(7, DUMP_B, b_land, 5, "2026-02-06T12:00:00Z", "Yoga", 0.0, 1800, None, None, None),
        _activity(7, DUMP_B, b_land, 6, "2027-01-01T10:00:00Z", "Walk", 5000.0, 3599, 0.0, None, "g9"),
        # odd rows: a NULL id, an unparsable start, an empty gear id
        _activity(7, DUMP_B, b_land, None, "2026-02-01T10:00:00Z", "Run", 1.0, 1, 1.0, None, None),
    ]


def gear_row(gear, day, distance, retired, hour=6, brand="Acme", landed=None):
    stamp = f"202602{day:02d}_{hour:02d}0000" if day < 32 else None
    row = dict(athlete_id=7, file_name=f"athlete=7/gear_{gear}_{stamp}.json",
               landed_at=landed or utc(2026, 2, day, hour + 1), id=gear, brand_name=brand, model_name="M1",
               name=f"{gear} name", primary=True, retired=retired, distance=distance, weight=None, resource_state=3)
    return tuple(row[f.name] for f in schemas.RAW_GEAR.fields)


def gear_rows() -> list[tuple]:
    """g1 readings with a sub-rounding change, a correction and a retirement at unchanged km; b1 once."""
    jan30 = dict(athlete_id=7, file_name="athlete=7/gear_g1_20260130_060000.json", landed_at=utc(2026, 1, 30, 7),
                 id="g1", brand_name="Acme", model_name="M1", name="g1 name", primary=True, retired=False,
                 distance=100000.0, weight=None, resource_state=3)
    jan31 = dict(jan30, file_name="athlete=7/gear_g1_20260131_060000.json", landed_at=utc(2026, 1, 31, 7),
                 distance=120000.0)
    first = tuple(jan30[f.name] for f in schemas.RAW_GEAR.fields)
    rows = [
        first,
        first,  # the same file read twice
        tuple(jan31[f.name] for f in schemas.RAW_GEAR.fields),
        gear_row("g1", 1, 120004.0, False),
        gear_row("g1", 5, 130500.0, False),
        gear_row("g1", 8, 120000.0, False),
        gear_row("g1", 10, 120000.0, True),
        gear_row("b1", 1, 500000.0, False, brand="Velo"),
    ]
    return rows
