"""Time helpers that do not depend on the session time zone.

Capture times live only in landed file names (``..._yyyyMMdd_HHmmss.json``) and
are UTC instants. Dates and month keys of instants are taken in UTC through
epoch arithmetic, so a session configured for another zone gives the same
answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP_TAIL = r"^_\d{8}_\d{6}\.json$"
_LOCAL_START_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?\z"
_MICROS_PER_DAY = 86_400_000_000


def capture_stamp(file_name: Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` stamp ending a landed file name (``..._<stamp>.json``), or NULL.

    Only the 21-character tail is examined, so the cost does not grow with the
    length of the path. Stamps sort in time order as text.
    """
    tail = F.substring(file_name, -21, 21)
    return F.when(tail.rlike(_STAMP_TAIL), F.substring(tail, 2, 15))


def stamp_number(stamp: Column) -> Column:
    """A stamp's digits as a number, which sorts like the stamp and takes eight bytes."""
    return F.replace(stamp, F.lit("_"), F.lit("")).cast("long")


def stamp_instant(stamp: Column) -> Column:
    """A ``yyyyMMdd_HHmmss`` stamp as a UTC instant; NULL when it is not a valid time."""
    def part(pos: int, n: int) -> Column:
        return F.substring(stamp, pos, n).cast("int")

    return F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                                part(14, 2).cast("decimal(8,6)"), F.lit("UTC"))


def captured_at(file_name: Column) -> Column:
    """Capture instant encoded in a landed file name, read as UTC."""
    return stamp_instant(capture_stamp(file_name))


def parse_local_start(text: Column) -> Column:
    """Wall-clock start ``yyyy-MM-ddTHH:mm:ss`` with an optional trailing ``Z``.

    Returns a ``timestamp_ntz`` that keeps the wall clock unshifted; NULL when the
    text is NULL, empty, of another form or not a valid date-time.
    """
    well_formed = text.rlike(_LOCAL_START_PATTERN)
    return F.when(
        well_formed, F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_key(date: Column) -> Column:
    """``yyyyMM`` as an int for a date or wall-clock timestamp; NULL for NULL."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def utc_month_key(ts: Column) -> Column:
    """``yyyyMM`` of an instant, in UTC."""
    return month_key(utc_date(ts))


def date_key(date: Column) -> Column:
    """``yyyyMMdd`` as an int."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")
