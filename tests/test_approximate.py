"""Approximate reports against exact brute-force answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stridewise import jobs
from stridewise.functions.time import month_key


def test_distinct_estimates_within_bounds(spark, sf001):
    est = jobs.active_athletes_by_month_approx(spark, sf001)
    fact = jobs.star(spark, sf001).fct_activities.where(F.col("ActivityDate").isNotNull())
    exact = fact.groupBy(month_key(F.col("ActivityDate")).alias("MonthKey")).agg(
        F.countDistinct("AthleteID").alias("a"), F.countDistinct("ActivityID").alias("n"))
    rows = est.join(exact, "MonthKey", "full_outer").collect()
    assert all(r.a is not None and r.ActiveAthletes is not None for r in rows)
    errors = [max(abs(r.ActiveAthletes - r.a) / r.a, abs(r.ActivitiesEst - r.n) / r.n) for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_values_within_one_percent_of_rank(spark, sf001):
    q = {r.SportCategory: r for r in jobs.distance_quantiles_by_category(spark, sf001).collect()}
    fact = jobs.star(spark, sf001).fct_activities.where(F.col("Distance_km").isNotNull())
    w = Window.partitionBy("SportCategory").orderBy("Distance_km")
    ranked = fact.select("SportCategory", "Distance_km", (F.row_number().over(w) - 1).alias("r"),
                         F.count(F.lit(1)).over(Window.partitionBy("SportCategory")).alias("n"))
    for cat, row in q.items():
        for value, p in ((row.P50Km, 0.5), (row.P90Km, 0.9)):
            spans = ranked.where((F.col("SportCategory") == cat) & (F.col("Distance_km") == value)).agg(
                F.min("r").alias("lo"), F.max("r").alias("hi"), F.max("n").alias("n")).first()
            assert spans.n == row.N and spans.lo is not None
            target = p * row.N
            slack = 0.01 * row.N + 1
            assert spans.lo - slack <= target <= spans.hi + slack, (cat, p, value)
