"""Forecasts of moving times, on outings made up for the tests and on held-out ones."""

import math

import pytest
from pyspark.sql import functions as F

from stridewise import pipelines
from stridewise.plans import forecast

SCHEMA = ("ActivityID long, AthleteID long, ActivityDate date, SportCategory string, SportType string, Distance_km double, "
          "ElevationGain_m double, MovingTime_min double")


def outings(spark, rows):
    """Rows of (athlete, category, sport, km, climb, minutes), numbered from 0."""
    table = spark.createDataFrame([(k, a, None, *rest) for k, (a, *rest) in enumerate(rows)], SCHEMA)
    return table.withColumn("ActivityDate", F.lit("2026-01-01").cast("date"))


def forecasts(spark, past, planned):
    fitted = forecast.fit_forecast(forecast.pace_sums(outings(spark, past)))
    found = forecast.forecast_minutes(fitted, outings(spark, planned)).collect()
    return [r.ForecastMin for r in sorted(found, key=lambda r: r.ActivityID)]


def minutes(km, climb, pace):
    """A made-up law of nature: longer and steeper outings are slower."""
    return pace * km ** 1.06 * (1 + climb / km) ** 0.1


def test_a_power_law_is_found_again(spark):
    past = [(a, "Running", "Run", km, climb, minutes(km, climb, 5.0 + a)) for a in (0, 1) for km in map(float, range(1, 43))
            for climb in (0.0, 50.0, 100.0, 300.0, 900.0)]
    planned = [(0, "Running", "Run", 21.1, 150.0, 1.0), (1, "Running", "Run", 10.0, 0.0, 1.0)]
    assert forecasts(spark, past, planned) == pytest.approx([minutes(21.1, 150.0, 5.0), minutes(10.0, 0.0, 6.0)], rel=0.03)


def test_levels_lean_on_the_coarser_ones(spark):
    # All past outings are 1 km and flat, so only the levels count.
    past = [(1, "Running", "Run", 1.0, None, 4.0)] * 3 + [(2, "Running", "TrailRun", 1.0, 0.0, 8.0)] + [(1, None, None, 1.0, -5.0, 9.0)]
    prior = forecast.PRIOR
    overall = (3 * math.log(4) + math.log(8) + math.log(9)) / 5
    running = (3 * math.log(4) + math.log(8) + prior * overall) / (4 + prior)
    run = (3 * math.log(4) + prior * running) / (3 + prior)
    athlete = (3 * math.log(4) + prior * run) / (3 + prior)
    unnamed = (math.log(9) + prior * (math.log(9) + prior * overall) / (1 + prior)) / (1 + prior)
    unnamed = (math.log(9) + prior * unnamed) / (1 + prior)
    planned = [(1, "Running", "Run", 1.0, None, 1.0), (None, "Running", "Run", 1.0, None, 1.0), (1, "Running", "Treadmill", 1.0, None, 1.0),
               (1, "Flying", "Kite", 1.0, None, 1.0), (1, None, None, 1.0, None, 1.0)]
    assert forecasts(spark, past, planned) == pytest.approx([math.exp(v) for v in (athlete, run, running, overall, unnamed)])


def test_no_past_no_forecast(spark):
    assert forecasts(spark, [], [(1, "Running", "Run", 5.0, 0.0, 25.0)]) == [None]
    assert forecasts(spark, [(1, "Running", "Run", 5.0, 0.0, 25.0)], []) == []


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_held_out_outings(spark, folder, request, monkeypatch):
    stores, new_store = [], pipelines.new_store
    monkeypatch.setattr(pipelines, "new_store", lambda *args: stores.append(new_store(*args)) or stores[-1])
    source = request.getfixturevalue(folder)
    found = pipelines.outing_time_forecast(spark, source).collect()
    assert len({r.ActivityID for r in found}) == len(found) > 0
    assert all(r.ForecastMin > 0 and r.ActualMin > 0 for r in found)
    error = stores[-1].read("outing_forecast_error").first()
    assert 0 < error.Outings <= len(found)
    if error.Outings >= 200:
        assert error.ErrorMin < error.PlainErrorMin
    # What the outings really took has no part in their forecast.
    planned = stores[-1].read("planned_outings")
    again = forecast.forecast_minutes(stores[-1].read("outing_forecast"), planned.drop("ForecastMin").withColumn("MovingTime_min", F.lit(1.0)))
    assert {(r.ActivityID, r.ForecastMin) for r in again.collect()} == {(r.ActivityID, r.ForecastMin) for r in found}
