"""The demand forecast learns from earlier trips only and is no worse than hourly means."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from frames import data_dir
from tripzone.operators import forecast
from tripzone.plans import trip_queries as TQ

NOVEMBER = dt.date(2025, 11, 1)


def run(staged):
    work = tempfile.mkdtemp(prefix="forecast-")
    found = forecast.forecast_zone_demand(staged, NOVEMBER, f"{work}/pickups", f"{work}/model")
    return found, found.sparkSession.read.parquet(f"{work}/model")


def trips(spark, until, per_day):
    rng = random.Random(1)
    days = [dt.datetime(2025, 6, 2) + dt.timedelta(days=i) for i in range((until - dt.date(2025, 6, 2)).days)]
    rows = [(zone, day + dt.timedelta(hours=8, minutes=rng.randrange(60))) for day in days for zone in (1, None) for _ in range(per_day(day))]
    return spark.createDataFrame(rows, "pickup_zone_id long, pickup_at timestamp_ntz")


def test_weekday_pattern_is_found_and_the_forecast_month_ignored(spark):
    staged = trips(spark, dt.date(2025, 12, 1), lambda day: 0 if day.date() >= NOVEMBER and day.day > 3 else 12 if day.weekday() == 4 else 2)
    found, model = run(staged)
    rows = {(r.zone_id, r.pickup_date, r.pickup_hour): r.predicted_trips for r in found.collect()}
    assert len(rows) == 2 * 30 * 24 and model.first().kind.startswith("weekday")
    assert abs(rows[None, dt.date(2025, 11, 7), 8] - 12) < 1 and abs(rows[1, dt.date(2025, 11, 8), 8] - 2) < 0.5
    assert rows[1, dt.date(2025, 11, 7), 9] == 0
    earlier, _ = run(staged.where(F.col("pickup_at") < F.lit(NOVEMBER)))
    assert {(r.zone_id, r.pickup_date, r.pickup_hour): r.predicted_trips for r in earlier.collect()} == rows


def test_error_is_near_or_below_that_of_hourly_means(spark):
    staged = TQ.staged_trips(spark, data_dir("sf0.01"))
    found, _ = run(staged)
    pickups = forecast.hourly_pickups(staged).cache()
    plain = forecast.predict_demand(forecast.fit_demand(pickups.where(F.col("pickup_date") < F.lit(NOVEMBER))), NOVEMBER)
    actual = pickups.where(F.col("pickup_date") >= F.lit(NOVEMBER))
    error = forecast.squared_errors(found, actual, ("predicted_trips",))["predicted_trips"]
    assert error <= 1.02 * forecast.squared_errors(plain, actual, ("plain",))["plain"]


def test_without_trips(spark):
    assert run(trips(spark, dt.date(2025, 6, 2), lambda day: 1))[0].count() == 0
