"""Forecast how long planned outings take, from the pace of past ones.

The time per kilometre follows a power of the distance and of the climb per
kilometre, with one exponent each for all sports, times a level. The level of an
athlete in a sport leans on that of the sport, this on its category's and this on
that of all outings, the more so the fewer past outings there are. A planned outing
takes the finest level there is, so new athletes and sports get a forecast too.

All of it is fitted from one small table of sums per athlete and sport.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weight of the coarser level, in outings; also what holds the exponents near 0 while there is little to learn from.
PRIOR = 5.0

OUTING_COLUMNS = ["ActivityID", "AthleteID", "ActivityDate", "SportCategory", "SportType", "Distance_km",
                  "ElevationGain_m", "MovingTime_min"]
PRODUCTS = ["xx", "xz", "zz", "xy", "zy"]
SCOPES = {"category": ["SportCategory"], "sport": ["SportCategory", "SportType"],
          "athlete": ["SportCategory", "SportType", "AthleteID"]}


def timed_outings(facts: DataFrame) -> DataFrame:
    """Activities with a date, a distance and a moving time."""
    return (facts.where(F.col("ActivityDate").isNotNull() & (F.col("Distance_km") > 0) & (F.col("MovingTime_min") > 0))
            .select(*OUTING_COLUMNS))


def _known() -> tuple[Column, Column]:
    """Logarithms of distance and climb per kilometre; an unknown climb counts as none."""
    km = F.col("Distance_km")
    return F.log(km), F.log1p(F.greatest(F.coalesce("ElevationGain_m", F.lit(0.0)), F.lit(0.0)) / km)


def pace_sums(past: DataFrame) -> DataFrame:
    """Sums per sport and athlete of the logarithms x (distance), z (climb) and y (minutes per km) and their products."""
    x, z = _known()
    logs = past.select(*SCOPES["athlete"], x.alias("x"), z.alias("z"), F.log(F.col("MovingTime_min") / F.col("Distance_km")).alias("y"),
                       F.col("Distance_km").alias("km"), F.col("MovingTime_min").alias("minutes"))
    return logs.groupBy(*SCOPES["athlete"]).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in ("x", "z", "y", "km", "minutes")],
        *[F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in PRODUCTS])


def fit_forecast(sums: DataFrame) -> DataFrame:
    """The fitted forecast: a row per scope (all, category, sport, athlete) with its level and the two exponents.

    No rows without past outings.
    """
    by_sport = sums.groupBy(*SCOPES["sport"]).agg(*[F.sum(c).alias(c) for c in ("n", "x", "z", "y", *PRODUCTS)])
    # Products about each sport's own means, so that short sports being slow sports doesn't pass for an effect of distance.
    s = by_sport.agg(*[F.sum(c).alias(c) for c in ("n", "x", "z", "y")],
                     *[F.sum(F.col(p) - F.col(p[0]) * F.col(p[1]) / F.col("n")).alias(p) for p in PRODUCTS]).first()
    if s.n is None:
        distance = climb = overall = None
    else:
        xx, zz = s.xx + PRIOR, s.zz + PRIOR
        distance = (s.xy * zz - s.zy * s.xz) / (xx * zz - s.xz ** 2)
        climb = (s.zy * xx - s.xy * s.xz) / (xx * zz - s.xz ** 2)
        overall = (s.y - distance * s.x - climb * s.z) / s.n

    def level(total: Column, n: Column, coarser: Column) -> Column:
        return (total + PRIOR * coarser) / (n + PRIOR)

    rest = F.col("y") - F.lit(distance) * F.col("x") - F.lit(climb) * F.col("z")
    category = Window.partitionBy("SportCategory")
    sports = (by_sport.withColumn("rest", rest)
              .withColumn("CategoryOutings", F.sum("n").over(category))
              .withColumn("CategoryLevel", level(F.sum("rest").over(category), F.col("CategoryOutings"), F.lit(overall)))
              .withColumn("SportLevel", level(F.col("rest"), F.col("n"), F.col("CategoryLevel"))))
    of_sport = sports.select(F.col("SportType").alias("_sport"), "SportLevel")
    athletes = sums.join(of_sport, F.col("SportType").eqNullSafe(F.col("_sport")))

    def rows(df: DataFrame, scope: str, n: Column, value: Column) -> DataFrame:
        kept = SCOPES.get(scope, [])
        return df.select(F.lit(scope).alias("Scope"),
                         *[(F.col(c) if c in kept else F.lit(None).cast(sums.schema[c].dataType)).alias(c) for c in SCOPES["athlete"]],
                         n.cast("long").alias("Outings"), value.cast("double").alias("Level"),
                         F.lit(distance).cast("double").alias("DistanceExponent"), F.lit(climb).cast("double").alias("ClimbExponent"))

    return reduce(DataFrame.unionByName, [
        rows(sums.agg(F.sum("n").alias("n")).where("n > 0"), "all", F.col("n"), F.lit(overall)),
        rows(sports.dropDuplicates(SCOPES["category"]), "category", F.col("CategoryOutings"), F.col("CategoryLevel")),
        rows(sports, "sport", F.col("n"), F.col("SportLevel")),
        rows(athletes, "athlete", F.col("n"), level(rest, F.col("n"), F.col("SportLevel")))])


def forecast_minutes(fitted: DataFrame, planned: DataFrame) -> DataFrame:
    """Append ``ForecastMin`` to planned outings; NULL only if the forecast was fitted on no outing.

    Uses sport, athlete, distance and climb, never the outing's own time.
    """
    overall = fitted.where("Scope = 'all'").first()
    if overall is None:
        return planned.withColumn("ForecastMin", F.lit(None).cast("double"))
    found, levels = planned, []
    for scope, keys in SCOPES.items():
        side = fitted.where(F.col("Scope") == scope).select(*[F.col(k).alias(f"_{scope}_{k}") for k in keys],
                                                            F.col("Level").alias(f"_{scope}"))
        found = found.join(side, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{scope}_{k}")) for k in keys]), "left")
        levels.insert(0, F.col(f"_{scope}"))
    x, z = _known()
    pace = F.exp(F.coalesce(*levels, F.lit(overall.Level)) + overall.DistanceExponent * x + overall.ClimbExponent * z)
    return found.select(*[F.col(c) for c in planned.columns], (F.col("Distance_km") * pace).alias("ForecastMin"))


def forecast_error(forecasts: DataFrame, sums: DataFrame) -> DataFrame:
    """One row: summed absolute error of the forecasts, and of distance times the category's past pace.

    Only outings whose category has a past are counted, since the plain forecast has none for the others.
    """
    plain = sums.groupBy(F.col("SportCategory").alias("_category")).agg((F.sum("minutes") / F.sum("km")).alias("_pace"))
    held = forecasts.join(plain, F.col("SportCategory").eqNullSafe(F.col("_category")))
    return held.agg(F.count(F.lit(1)).alias("Outings"),
                    F.sum(F.abs(F.col("ForecastMin") - F.col("MovingTime_min"))).alias("ErrorMin"),
                    F.sum(F.abs(F.col("Distance_km") * F.col("_pace") - F.col("MovingTime_min"))).alias("PlainErrorMin"))
