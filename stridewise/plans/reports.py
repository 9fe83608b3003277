"""Measure reports over the star schema.

Each report takes the fact and dimension DataFrames (freshly derived or read
from the gold tables) and returns a small aggregate. Facts are aggregated
before they meet a dimension wherever the grouping allows it, so joins see one
row per key instead of one per activity, and a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions import calendar as cal
from stridewise.functions.categories import VIRTUAL_RIDE_TYPES, resolve_term
from stridewise.functions.numeric import exact_sum, metres_to_km, ratio_or_zero
from stridewise.functions.time import date_key, month_key
from stridewise.operators.measures import MEASURES, combine_measures, measure_query, partial_measures
from stridewise.operators.ranking import top_k_per_group
from stridewise.operators.star import drill_across, slice_by_dimension
from stridewise.plans.gold import CURRENT, calendar_bounds_covering, calendar_columns, dim_calendar_between

ALL_MEASURES = ["Activities", "TotalKm", "TotalElevation", "TotalMin", "AvgKm", "AvgElevation", "AvgMin",
                "AvgHeartRate", "AvgPower", "AvgMaxHeartRate", "AvgVAM", "PaceMinKm", "SpeedKmh"]


def _activity_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("MonthKey", month_key(F.col("ActivityDate")))


def month_label(key_col) -> F.Column:
    """``Jan 24`` for a ``yyyyMM`` key."""
    d = F.make_date((key_col / 100).cast("int"), F.pmod(key_col, F.lit(100)), F.lit(1))
    return F.date_format(d, "MMM yy")


def flagship_category_month(fact: DataFrame) -> DataFrame:
    """How far and how fast per sport category and month."""
    out = measure_query(_activity_month(fact), ["SportCategory", "MonthKey"],
                        ["Activities", "TotalKm", "TotalMin", "SpeedKmh"])
    return out.select("SportCategory", "MonthKey", month_label(F.col("MonthKey")).alias("MonthYear"),
                      "Activities", "TotalKm", "TotalMin", "SpeedKmh")


def gears_count_scalar(dim_gears: DataFrame) -> F.Column:
    """Number of gears in the dimension as a scalar subquery: no fact filter reaches it."""
    return dim_gears.agg(F.count("GearID")).scalar()


def measures_by_sport_category(fact: DataFrame, dim_gears: DataFrame) -> DataFrame:
    """Every activity measure per sport category, with the unfiltered gear count."""
    out = measure_query(fact, ["SportCategory"], ALL_MEASURES + ["TotalTimeText"])
    return out.select("SportCategory", "Activities", gears_count_scalar(dim_gears).alias("Gears"),
                      *ALL_MEASURES[1:], "TotalTimeText")


def measure_display_text(fact: DataFrame) -> DataFrame:
    """Measures per sport category as display text with units."""
    texts = ["ActivitiesText", "DistanceText", "ElevationText", "TotalTimeText", "PaceText", "SpeedText"]
    return measure_query(fact, ["SportCategory"], texts)


def sport_breakdown_rollup(fact: DataFrame) -> DataFrame:
    """Measures per sport type, category subtotals and a grand total, in one rollup."""
    names = ["Activities", "TotalKm", "TotalMin", "TotalElevation"]
    parts = fact.rollup("SportCategory", "SportType").agg(
        *[MEASURES[n].aggregate().alias(n) for n in names],
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("type"))
             .when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("all")))
    return parts.select(level.alias("Level"), "SportCategory", "SportType", *names,
                        ratio_or_zero(F.col("TotalKm"), F.col("TotalMin") / 60).alias("SpeedKmh"))


def covering_calendar(daily: DataFrame, day: str = "ActivityDate") -> DataFrame:
    """Calendar of the whole years that ``daily`` (a row per day or few) covers."""
    return dim_calendar_between(calendar_bounds_covering((daily, day)))


def period_axes() -> Column:
    """The five selectable time axes of a calendar row: order, grain, key and label."""
    def axis(order: int, grain: str, key: Column, label: Column) -> Column:
        return F.struct(F.lit(order).alias("o"), F.lit(grain).alias("g"), key.cast("int").alias("k"),
                        label.alias("l"))

    return F.array(
        axis(0, "Year", F.col("Year"), F.col("Year").cast("string")),
        axis(1, "QuarterYear", F.col("QuarterKey"), F.col("QuarterYear")),
        axis(2, "MonthYear", F.col("MonthKey"), F.col("MonthYear")),
        axis(3, "WeekYear", F.col("WeekKey"), F.col("WeekYear")),
        axis(4, "Date", date_key(F.col("Date")), F.date_format(F.col("Date"), "yyyy-MM-dd")),
    )


def period_trend(fact: DataFrame) -> DataFrame:
    """Measures on each selectable time axis.

    Facts are summed per day first; the per-day rows get their calendar attributes
    and fan out to the five axes. Undated facts form a NULL period per axis.
    """
    daily = partial_measures(fact, ["ActivityDate"]).withColumnRenamed("ActivityDate", "Date")
    fanned = daily.select("*", *calendar_columns(F.col("Date"))).select(F.explode(period_axes()).alias("a"), "Activities", "TotalKm", "TotalMin", "TotalElevation")
    fanned = fanned.select(F.col("a.o").alias("_o"), F.col("a.g").alias("Grain"),
                           F.col("a.k").cast("int").alias("PeriodKey"), F.col("a.l").alias("PeriodLabel"),
                           "Activities", "TotalKm", "TotalMin", "TotalElevation")
    out = combine_measures(fanned, ["_o", "Grain", "PeriodKey", "PeriodLabel"],
                           ["Activities", "TotalKm", "TotalMin", "TotalElevation"])
    return out.orderBy("_o", F.col("PeriodKey").asc_nulls_last()).drop("_o")


def measures_by_snapshot(fact: DataFrame, dim_snapshot: DataFrame) -> DataFrame:
    """Measures per monthly snapshot, labelled from the snapshot dimension."""
    per = measure_query(fact, ["SnapshotID"], ["Activities", "TotalKm", "TotalMin"])
    labels = dim_snapshot.select("SnapshotID", "SnapshotLabel", "SnapshotType")
    return per.join(labels, "SnapshotID", "left").select(
        "SnapshotID", "SnapshotLabel", "SnapshotType", "Activities", "TotalKm", "TotalMin")


def weekend_measures(fact: DataFrame) -> DataFrame:
    """Measures per sport category over the weekend days of every year with activities."""
    daily = partial_measures(fact, ["SportCategory", "ActivityDate"])
    weekend = slice_by_dimension(daily, covering_calendar(daily), F.col("IsWeekend"), "ActivityDate", "Date")
    return combine_measures(weekend, ["SportCategory"], ["Activities", "TotalKm", "TotalMin"])


def default_aggregate(table: DataFrame, declared: dict[str, str], by: list[str]) -> DataFrame:
    """Apply each column's declared default aggregation (``sum`` or ``count``)."""
    exact_scales = {"Distance_km": 2, "MovingTime_min": 2, "ElevationGain_m": 0, "VAM_mh": 0}
    aggs = []
    for col, how in declared.items():
        if how == "count":
            aggs.append(F.count(col).alias(f"{col}Count"))
        elif col in exact_scales:
            aggs.append(exact_sum(F.col(col), exact_scales[col]).alias(f"Sum{col}"))
        else:
            aggs.append(F.sum(col).cast("double").alias(f"Sum{col}"))
    return table.groupBy(*by).agg(*aggs)


def gears_count(dim_gears: DataFrame) -> DataFrame:
    """Gear, retired gear and primary gear counts of the gear dimension."""
    return dim_gears.agg(
        F.count("GearID").alias("Gears"),
        F.count(F.when(F.col("GearID").isNotNull() & F.col("IsRetired"), 1)).alias("RetiredGears"),
        F.count(F.when(F.col("GearID").isNotNull() & F.col("IsPrimary"), 1)).alias("PrimaryGears"),
    )


def drill_across_month(fact: DataFrame, fct_gears: DataFrame) -> DataFrame:
    """Activity measures and wear states side by side per month, each fact aggregated alone."""
    acts = measure_query(_activity_month(fact), ["MonthKey"], ["Activities", "TotalKm"])
    wear = (fct_gears.withColumn("MonthKey", month_key(F.col("IngestedDate")))
            .groupBy("MonthKey").agg(F.count(F.lit(1)).alias("WearStates")))
    return drill_across(acts, wear, ["MonthKey"]).select("MonthKey", "Activities", "TotalKm", "WearStates")


def activities_for_term(fact: DataFrame, term: str) -> DataFrame:
    """Activities of the sport category a user's term names; none for an unknown term."""
    category = resolve_term(term)
    cols = ["ActivityID", "AthleteID", "ActivityDate", "ActivityName", "SportType", "SportCategory", "Distance_km"]
    if category is None:
        return fact.select(*cols).where(F.lit(False))
    return fact.where(F.col("SportCategory") == category).select(*cols)


def real_rides(fact: DataFrame) -> DataFrame:
    """Outdoor rides only (Cycling without virtual rides), per athlete."""
    rides = fact.where((F.col("SportCategory") == "Cycling") & ~F.col("SportType").isin(*VIRTUAL_RIDE_TYPES))
    return measure_query(rides, ["AthleteID"], ["Activities", "TotalKm", "TotalMin", "TotalElevation", "SpeedKmh"])


def latest_activities(silver: DataFrame, k: int = 5) -> DataFrame:
    """Each athlete's ``k`` most recent activities, newest first."""
    dated = silver.where(F.col("StartDateTime").isNotNull()).select(
        "AthleteID", "ActivityID", "StartDateTime", "ActivityName", "SportType",
        metres_to_km(F.col("Distance_m")).alias("Distance_km"))
    ranked = top_k_per_group(dated, ["AthleteID"], [F.col("StartDateTime").desc(), F.col("ActivityID").desc()], k)
    return ranked.select("AthleteID", "Rank", "ActivityID", "StartDateTime", "ActivityName", "SportType",
                         "Distance_km")


def top_activities_by_metric(fact: DataFrame, metric: str = "Distance_km", k: int = 10) -> DataFrame:
    """The ``k`` best activities per sport category by a metric; NULL metrics never rank."""
    ranked = top_k_per_group(fact.where(F.col(metric).isNotNull()), ["SportCategory"],
                             [F.col(metric).desc(), F.col("ActivityID").asc()], k)
    return ranked.select("SportCategory", "Rank", "ActivityID", "AthleteID", metric, "ActivityDate")


def unmapped_sport_types(fact: DataFrame) -> DataFrame:
    """Sport types that fall into Others, to maintain the category mapping."""
    return measure_query(fact.where(F.col("SportCategory") == "Others"), ["SportType"],
                         ["Activities", "TotalKm", "TotalMin"])


def commute_share_by_month(fact: DataFrame) -> DataFrame:
    """Share of distance covered as commutes, per month."""
    f = _activity_month(fact)
    commute = F.coalesce(F.col("IsCommute"), F.lit(False))
    out = f.groupBy("MonthKey").agg(
        F.count(F.lit(1)).alias("Activities"),
        exact_sum(F.col("Distance_km")).alias("TotalKm"),
        F.count(F.when(commute, 1)).alias("CommuteActivities"),
        exact_sum(F.when(commute, F.col("Distance_km"))).alias("CommuteKm"),
    )
    share = F.when((F.col("TotalKm").isNotNull()) & (F.col("TotalKm") != 0),
                   F.col("CommuteKm") / F.col("TotalKm"))
    return out.withColumn("CommuteShare", share)


def heart_rate_by_category_month(fact: DataFrame) -> DataFrame:
    """Average and average-maximum heart rate per sport category and month."""
    return _activity_month(fact).groupBy("SportCategory", "MonthKey").agg(
        F.count("AvgHeartRate").alias("WithHeartRate"),
        F.avg("AvgHeartRate").alias("AvgHeartRate"),
        F.avg("MaxHeartRate").alias("AvgMaxHeartRate"),
    )


def power_by_month(fact: DataFrame) -> DataFrame:
    """Average power of cycling activities per month."""
    rides = _activity_month(fact.where(F.col("SportCategory") == "Cycling"))
    return rides.groupBy("MonthKey").agg(
        F.count(F.lit(1)).alias("Rides"), F.count("AvgPower").alias("WithPower"), F.avg("AvgPower").alias("AvgPower"))


def current_snapshot_activities(fact: DataFrame) -> DataFrame:
    """Only the activities of the current snapshot: the run month and later."""
    return fact.where(F.col("SnapshotType") == CURRENT).select(
        "ActivityID", "AthleteID", "SnapshotID", "SnapshotMonthKey", "ActivityDate", "SportCategory", "Distance_km")


def athlete_monthly_summary(fact: DataFrame, athletes: DataFrame) -> DataFrame:
    """Per athlete and month: count, distance, time, climbing and mean ascent rate, with the name."""
    per = measure_query(_activity_month(fact), ["AthleteID", "MonthKey"],
                        ["Activities", "TotalKm", "TotalMin", "TotalElevation", "AvgVAM"])
    names = athletes.select(F.col("athlete_id").alias("AthleteID"), F.col("display_name").alias("DisplayName"))
    return per.join(names, "AthleteID", "left").select(
        "AthleteID", "MonthKey", "DisplayName", "Activities", "TotalKm", "TotalMin", "TotalElevation", "AvgVAM")


def athlete_weekly_load(fact: DataFrame) -> DataFrame:
    """Weekly load per athlete and ISO week with a four-calendar-week rolling mean of moving time."""
    dated = fact.where(F.col("ActivityDate").isNotNull()).withColumns({
        "WeekKey": cal.week_key(F.col("ActivityDate")),
        "_monday": F.unix_date(cal.week_monday(F.col("ActivityDate"))),
    })
    weekly = measure_query(dated, ["AthleteID", "WeekKey", "_monday"], ["Activities", "TotalKm", "TotalMin"])
    w = Window.partitionBy("AthleteID").orderBy("_monday").rangeBetween(-21, 0)
    rolling = F.sum(F.coalesce(F.col("TotalMin").try_cast("decimal(28,2)"), F.lit(0))).over(w) / 4
    return weekly.select("AthleteID", "WeekKey", "Activities", "TotalKm", "TotalMin",
                         rolling.cast("double").alias("Rolling4Min"))


def athlete_year_totals(fact: DataFrame) -> DataFrame:
    """Year in review per athlete."""
    dated = fact.where(F.col("ActivityDate").isNotNull()).withColumn("Year", F.year("ActivityDate").cast("int"))
    return dated.groupBy("AthleteID", "Year").agg(
        F.count(F.lit(1)).alias("Activities"),
        exact_sum(F.col("Distance_km")).alias("TotalKm"),
        exact_sum(F.col("ElevationGain_m"), 0).alias("TotalElevation"),
        F.max("Distance_km").alias("LongestKm"),
        F.countDistinct("ActivityDate").alias("ActiveDays"),
    )


def running_pace_trend(fact: DataFrame) -> DataFrame:
    """Monthly running pace per athlete, as a number and as text."""
    runs = _activity_month(fact.where(F.col("SportCategory") == "Running"))
    return measure_query(runs, ["AthleteID", "MonthKey"], ["Activities", "TotalKm", "PaceMinKm", "PaceText"])


def active_athletes_by_month_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct athletes and activities per month (HyperLogLog++, mergeable map-side)."""
    dated = _activity_month(fact.where(F.col("ActivityDate").isNotNull()))
    return dated.groupBy("MonthKey").agg(
        F.approx_count_distinct("AthleteID", rsd).cast("double").alias("ActiveAthletes"),
        F.approx_count_distinct("ActivityID", rsd).cast("double").alias("ActivitiesEst"),
    )


def distance_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of distance per sport category.

    Rank error is at most N / accuracy; the sketches merge map-side, so a large
    category never gathers its values in one task.
    """
    valued = fact.where(F.col("Distance_km").isNotNull())
    q = valued.groupBy("SportCategory").agg(
        F.count(F.lit(1)).alias("N"),
        F.percentile_approx("Distance_km", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("SportCategory", "N", F.col("_q")[0].alias("P50Km"), F.col("_q")[1].alias("P90Km"))


def gear_usage(fact: DataFrame, dim_gears: DataFrame) -> DataFrame:
    """Activity measures per gear; activities without a known gear form one NULL group.

    Facts are summed per GearID before meeting the gear dimension, so the join
    sees one row per referenced id.
    """
    per_id = partial_measures(fact, ["GearID"])
    dim = dim_gears.select(F.col("GearID").alias("_gid"), "GearName", "Brand")
    joined = per_id.join(dim, per_id["GearID"] == dim["_gid"], "left").select(
        F.col("_gid").alias("GearID"), "GearName", "Brand", "Activities", "TotalKm", "TotalMin", "TotalElevation")
    return combine_measures(joined, ["GearID", "GearName", "Brand"],
                            ["Activities", "TotalKm", "TotalMin", "SpeedKmh"])


def running_shoe_usage(fact: DataFrame, dim_gears: DataFrame) -> DataFrame:
    """Gear usage over running activities, since shoe terms imply running."""
    return gear_usage(fact.where(F.col("SportCategory") == resolve_term("chaussures", include_gear_terms=True)),
                      dim_gears)


def category_summary(fact: DataFrame) -> DataFrame:
    """Counts, totals, means and display texts per sport category."""
    return measure_query(fact, ["SportCategory"], ["Activities", "TotalKm", "TotalMin", "AvgHeartRate", "AvgVAM",
                                                  "SpeedKmh", "PaceText", "TotalTimeText"])


def endurance_insight(fact: DataFrame) -> DataFrame:
    """Mean heart rate per athlete, category, whole km/h and quarter, beside the last earlier quarter's.

    A heart rate that falls over time at the same speed shows growing endurance.
    Speeds are rounded half up in whole hundredths of km and minutes, so exactly.
    """
    km, minutes = (F.round(F.col(c) * 100).cast("long") for c in ("Distance_km", "MovingTime_min"))
    counted = fact.where("ActivityDate IS NOT NULL AND AvgHeartRate IS NOT NULL AND Distance_km > 0 AND MovingTime_min > 0")
    same = ["AthleteID", "SportCategory", "SpeedKmh"]
    quarters = (counted.withColumns({"_km": km, "_min": minutes})
                       .withColumn("SpeedKmh", F.expr("(120 * _km + _min) DIV (2 * _min)").cast("int"))
                       .withColumn("QuarterKey", (F.year("ActivityDate") * 10 + F.quarter("ActivityDate")).cast("int"))
                       .groupBy(*same, "QuarterKey")
                       .agg(F.count("*").alias("Activities"), F.avg("AvgHeartRate").alias("AvgHeartRate")))
    earlier = Window.partitionBy(*same).orderBy("QuarterKey")
    return quarters.withColumns({"PrevQuarterKey": F.lag("QuarterKey").over(earlier),
                                 "PrevHeartRate": F.lag("AvgHeartRate").over(earlier)})
