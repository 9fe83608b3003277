"""Run parameters shared by every table of one refresh."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(value: str | datetime | None) -> datetime:
    """An aware UTC datetime from ISO text, a datetime (naive means UTC) or None (now)."""
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value: str | datetime | None) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    iso = to_utc(value).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
    return F.lit(iso).cast("timestamp")


def run_month_key(as_of: str | datetime | None) -> int:
    """``yyyyMM`` of the run instant in UTC."""
    d = to_utc(as_of)
    return d.year * 100 + d.month


def run_date(as_of: str | datetime | None) -> date:
    return to_utc(as_of).date()
