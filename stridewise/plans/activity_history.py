"""Every past state of each activity, and recordings that overlap in time.

Dumps hold an athlete's whole history, so an edit shows as a changed field between two
dumps and a deletion as an activity missing from the later one. The history keeps both:
a version ends when the activity changes or disappears, and an activity that returns
starts a new one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.categories import categorize
from stridewise.functions.numeric import exact_sum, metres_to_km
from stridewise.functions.time import capture_stamp, stamp_instant
from stridewise.plans.params import instant

TRACKED = {"ActivityName": "name", "SportType": "sport_type", "Distance_m": "distance", "GearID": "gear_id"}


def dump_sequence(raw: DataFrame) -> DataFrame:
    """One row per dump: athlete_id, _stamp, its number among the athlete's dumps and the stamp of the next."""
    dumps = raw.select("athlete_id", capture_stamp(F.col("file_name")).alias("_stamp")).where("_stamp IS NOT NULL").distinct()
    order = Window.partitionBy("athlete_id").orderBy("_stamp")
    return dumps.select("athlete_id", "_stamp", F.row_number().over(order).alias("_dump"), F.lead("_stamp").over(order).alias("_next"))


def activity_history(raw: DataFrame) -> DataFrame:
    """One row per version of an activity: its tracked fields from ``ValidFrom`` until ``ValidTo``.

    The last version of an activity stays open (NULL) while the athlete's newest dump
    holds it. Rows without an id form no activity, but their dump counts. If a dump repeats
    an id, each field takes its greatest value there. Files without a capture time are
    left out. Only the tracked fields are read, and after the number of its dump is known
    each row is shuffled once.
    """
    rows = raw.where(F.col("id").isNotNull()).select(
        "athlete_id", "id", capture_stamp(F.col("file_name")).alias("_stamp"), *TRACKED.values())
    elements = rows.join(dump_sequence(raw), ["athlete_id", "_stamp"]).repartition("athlete_id", "id")
    states = elements.groupBy("athlete_id", "id", "_dump").agg(
        F.first("_stamp").alias("_stamp"), F.first("_next").alias("_next"),
        *[F.max(source).alias(name) for name, source in TRACKED.items()])

    order = Window.partitionBy("athlete_id", "id").orderBy("_dump")
    starts = F.coalesce(F.lag("_dump").over(order) != F.col("_dump") - 1, F.lit(True))
    for name in TRACKED:
        starts = starts | ~F.col(name).eqNullSafe(F.lag(name).over(order))
    marked = states.select("*", starts.alias("_starts"), F.lag("_next").over(order).alias("_ended"),
                           F.last("_next").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("_end"))
    return marked.where("_starts").select(
        F.col("athlete_id").alias("AthleteID"), F.col("id").alias("ActivityID"),
        F.row_number().over(order).cast("int").alias("Version"), *TRACKED,
        stamp_instant(F.col("_stamp")).alias("ValidFrom"),
        stamp_instant(F.coalesce(F.lead("_ended").over(order), F.col("_end"))).alias("ValidTo"))


def activities_as_of(history: DataFrame, at: str | datetime) -> DataFrame:
    """The activities as they stood in each athlete's newest dump at an instant."""
    moment = instant(at)
    return history.where((F.col("ValidFrom") <= moment) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > moment)))


def restated_category_totals(history: DataFrame, at: str | datetime) -> DataFrame:
    """Activities and distance per sport category at an earlier instant, with what later captures made of them."""
    def totals(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.groupBy(categorize(F.col("SportType")).alias("SportCategory")).agg(
            F.count("*").alias(f"Activities{suffix}"), exact_sum(metres_to_km(F.col("Distance_m"))).alias(f"TotalKm{suffix}"))

    then, now = totals(activities_as_of(history, at), "Then"), totals(history.where("ValidTo IS NULL"), "Now")
    zero = F.lit(0).cast("long")
    return then.join(now, "SportCategory", "full_outer").select(
        "SportCategory", F.coalesce("ActivitiesThen", zero).alias("ActivitiesThen"), "TotalKmThen",
        F.coalesce("ActivitiesNow", zero).alias("ActivitiesNow"), "TotalKmNow")


def overlapping_recordings(activities: DataFrame) -> DataFrame:
    """Activities of one athlete that overlap in time, with their group's span and size.

    An activity lasts ``ElapsedTime_s`` from its start by the wall clock. In order of
    start, a new group begins where an activity starts at or after the latest end so
    far; no pairs are formed. Activities that overlap no other are left out.
    """
    timed = activities.where(F.col("StartDateTime").isNotNull() & (F.col("ElapsedTime_s") > 0)).select(
        "ActivityID", "AthleteID", "StartDateTime",
        (F.col("StartDateTime") + F.make_dt_interval(secs=F.col("ElapsedTime_s"))).alias("_end"))
    order = Window.partitionBy("AthleteID").orderBy("StartDateTime", "ActivityID")
    latest_end = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("StartDateTime") >= latest_end, F.lit(True)).cast("int")
    grouped = timed.withColumn("_begins", begins).withColumn("_group", F.sum("_begins").over(order))
    group = Window.partitionBy("AthleteID", "_group")
    return grouped.select(
        "ActivityID", "AthleteID", "StartDateTime", F.min("StartDateTime").over(group).alias("GroupStart"),
        F.max("_end").over(group).alias("GroupEnd"), F.count("*").over(group).alias("GroupSize")).where("GroupSize > 1")
