"""Forecast of hourly pickups per zone, from counts of past pickups.

The plain forecast gives each zone and hour of day its mean count.  It can be
scaled by the city's usual share of the weekday in that hour, by the city's
level over the last weeks, or by both.  A backtest on the last month known
decides which of these the model uses.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.functions.dates import add_months
from tripzone.sources.sinks import replace_table

log = logging.getLogger(__name__)

LEVEL_DAYS = 28
KINDS = ("plain", "weekday", "level", "weekday_and_level")


def hourly_pickups(staged: DataFrame) -> DataFrame:
    """Pickups per zone, date and hour, for the hours that have any."""
    return staged.select(F.col("pickup_zone_id").alias("zone_id"), F.to_date("pickup_at").alias("pickup_date"),
                         F.hour("pickup_at").alias("pickup_hour")).groupBy("zone_id", "pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"))


def fit_demand(pickups: DataFrame) -> DataFrame:
    """Expected pickups per zone, weekday (0 is Monday) and hour, one column for each of ``KINDS``."""
    pickups = pickups.withColumn("weekday", F.weekday("pickup_date"))
    days = pickups.groupBy("pickup_date", "weekday").agg(F.sum("trips").alias("trips"))
    last = days.select(F.max("pickup_date").alias("last"))
    recent = F.col("pickup_date") > F.date_sub("last", LEVEL_DAYS)
    city = days.crossJoin(F.broadcast(last)).agg(       # one row beside each day
        F.count(F.lit(1)).alias("days"),
        F.try_divide(F.avg(F.when(recent, F.col("trips"))), F.avg("trips")).alias("level"))
    weekdays = days.groupBy("weekday").agg(F.count(F.lit(1)).alias("weekday_days"))
    hours = pickups.groupBy("pickup_hour").agg(F.sum("trips").alias("hour_trips"))
    shares = (pickups.groupBy("weekday", "pickup_hour").agg(F.sum("trips").alias("n"))
              .join(weekdays, "weekday").join(hours, "pickup_hour")
              .select("weekday", "pickup_hour", (F.col("n") / F.col("weekday_days") / F.col("hour_trips")).alias("share")))
    week = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    means = pickups.groupBy("zone_id", "pickup_hour").agg(F.sum("trips").alias("n"))
    grid = pickups.select("zone_id").distinct().select("zone_id", week).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    rows = (grid.join(means, [means.zone_id.eqNullSafe(grid.zone_id), means.pickup_hour == grid.pickup_hour], "left")
            .select(grid.zone_id, "weekday", grid.pickup_hour, F.coalesce("n", F.lit(0)).alias("n"))
            .join(shares, ["weekday", "pickup_hour"], "left").crossJoin(F.broadcast(city)))
    plain = F.col("n") / F.col("days")
    weekday = F.col("n") * F.coalesce("share", F.lit(0.0))
    forecasts = (plain, weekday, plain * F.col("level"), weekday * F.col("level"))
    return rows.select("zone_id", F.col("weekday").alias("weekday_number"), "pickup_hour",
                       *[c.alias(kind) for kind, c in zip(KINDS, forecasts)])


def predict_demand(model: DataFrame, start: _dt.date) -> DataFrame:
    """The model's row for every zone, date and hour of the month that starts at ``start``."""
    end = add_months(start, 1) - _dt.timedelta(days=1)
    dates = model.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("pickup_date"))
    dates = dates.withColumn("weekday_number", F.weekday("pickup_date"))
    return model.join(F.broadcast(dates), "weekday_number")      # at most 31 dates


def squared_errors(predicted: DataFrame, pickups: DataFrame, columns: tuple[str, ...]) -> dict[str, float]:
    """Sum of squared differences from the real pickups, per forecast column."""
    real = pickups.select(F.col("zone_id").alias("_zone"), F.col("pickup_date").alias("_date"), F.col("pickup_hour").alias("_hour"), "trips")
    rows = predicted.join(real, predicted.zone_id.eqNullSafe(real._zone) & (predicted.pickup_date == real._date)
                          & (predicted.pickup_hour == real._hour), "left")
    off = [F.coalesce(F.sum(F.pow(F.col(c) - F.coalesce("trips", F.lit(0)), 2)), F.lit(0.0)).alias(c) for c in columns]
    return rows.agg(*off).first().asDict()


def forecast_zone_demand(staged: DataFrame, month: _dt.date, pickups_path: str, model_path: str) -> DataFrame:
    """Expected pickups in every hour of ``month`` (its first day) for each zone with earlier trips.

    Only trips before ``month`` count.  The hourly counts and the fitted model
    are stored as tables, the latter for later forecasts.  The backtest's errors
    are reported beside that of the plain forecast.
    """
    pickups = replace_table(hourly_pickups(staged.where(F.col("pickup_at") < F.lit(month).cast("timestamp_ntz"))), pickups_path)
    held_out = add_months(month, -1)
    known = pickups.where(F.col("pickup_date") < F.lit(held_out))
    errors = squared_errors(predict_demand(fit_demand(known), held_out), pickups, KINDS)
    best = min(KINDS, key=errors.get)
    log.info("squared error in %s: %s", held_out, ", ".join(f"{k} {errors[k]:.1f}" for k in KINDS))
    fitted = fit_demand(pickups).select("zone_id", "weekday_number", "pickup_hour", F.col(best).alias("expected_trips"), F.lit(best).alias("kind"))
    return predict_demand(replace_table(fitted, model_path), month).select(
        "zone_id", "pickup_date", "pickup_hour", F.col("expected_trips").alias("predicted_trips"))
