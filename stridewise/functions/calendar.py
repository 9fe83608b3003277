"""Calendar attributes of a date column, used by the calendar dimension and by
reports that group facts on a period without joining the dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_year(date: Column) -> Column:
    """Year of the ISO week: the year of that week's Thursday."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    return F.weekofyear(date).cast("int")


def two_digit_year(year: Column) -> Column:
    return F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0")


def month_attributes(date: Column) -> dict[str, Column]:
    """Year, MonthNumber, MonthName (January), MonthYear (Jan 24), MonthKey (202401)."""
    return {
        "Year": F.year(date).cast("int"),
        "MonthNumber": F.month(date).cast("int"),
        "MonthName": F.date_format(date, "MMMM"),
        "MonthYear": F.date_format(date, "MMM yy"),
        "MonthKey": (F.year(date) * 100 + F.month(date)).cast("int"),
    }


def quarter_attributes(date: Column) -> dict[str, Column]:
    """Quarter (Q1), QuarterYear (Q1 24), QuarterKey (20241)."""
    q = F.quarter(date)
    return {
        "Quarter": F.concat(F.lit("Q"), q.cast("string")),
        "QuarterYear": F.concat(F.lit("Q"), q.cast("string"), F.lit(" "), F.date_format(date, "yy")),
        "QuarterKey": (F.year(date) * 10 + q).cast("int"),
    }


def iso_week_attributes(date: Column) -> dict[str, Column]:
    """WeekNumber, WeekYear (W01 26) and WeekKey (202601) on the ISO week-numbering year."""
    week = iso_week(date)
    year = iso_year(date)
    return {
        "WeekNumber": week,
        "WeekYear": F.concat(F.lit("W"), F.lpad(week.cast("string"), 2, "0"), F.lit(" "), two_digit_year(year)),
        "WeekKey": (year * 100 + week).cast("int"),
    }


def week_key(date: Column) -> Column:
    return iso_week_attributes(date)["WeekKey"]


def day_attributes(date: Column) -> dict[str, Column]:
    """DayOfWeekNumber (Sunday = 1), DayName (Monday) and IsWeekend."""
    dow = F.dayofweek(date).cast("int")
    return {
        "DayOfWeekNumber": dow,
        "DayName": F.date_format(date, "EEEE"),
        "IsWeekend": dow.isin(1, 7),
    }


def is_current_month(date: Column, as_of_date: Column) -> Column:
    """True only for dates in the month of ``as_of_date``."""
    return F.coalesce(F.trunc(date, "month") == F.trunc(as_of_date, "month"), F.lit(False))


def week_monday(date: Column) -> Column:
    """The Monday that starts the ISO week of ``date``."""
    return F.date_sub(F.next_day(date, "Mon"), 7)
