"""Occupied cabs, airport trips and congestion fees."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzone.functions.rounding import cents

MICROS_PER_HOUR = 3_600_000_000


def occupied_cabs_by_hour(staged: DataFrame, first: _dt.date, end: _dt.date) -> DataFrame:
    """Peak and mean number of cabs occupied at once, for every hour from ``first`` up to ``end``.

    A trip occupies a cab from its pickup up to, but not at, its dropoff.  Trips
    become steps up and down, added up per moment.  Hours are then worked on side
    by side: each starts from the sum of all earlier hours' steps, and only those
    sums, one per hour, are put in one order.
    """
    trips = staged.where("pickup_at < dropoff_at")
    steps = trips.select(F.inline(F.array(F.struct(F.col("pickup_at").alias("at"), F.lit(1).alias("step")),
                                          F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("step")))))
    hours = staged.sparkSession.range(24 * (end - first).days).select(
        F.expr(f"timestamp_ntz'{first} 00:00:00' + make_dt_interval(0, cast(id as int))").alias("at"))
    moments = steps.unionByName(hours.withColumn("step", F.lit(0))).groupBy("at").agg(F.sum("step").alias("step"))
    moments = moments.select("*", F.expr("cast(to_date(at) as timestamp_ntz) + make_dt_interval(0, hour(at))").alias("hour_start"),
                             F.expr("cast((60 * minute(at) + extract(second from at)) * 1000000 as bigint)").alias("micros"))
    within = Window.partitionBy("hour_start").orderBy("at")
    lasts = F.coalesce(F.lead("micros").over(within), F.lit(MICROS_PER_HOUR)) - F.col("micros")
    levels = moments.select("hour_start", "step", F.sum("step").over(within).alias("level"), lasts.alias("micros"))
    per_hour = levels.groupBy("hour_start").agg(F.sum("step").alias("net"), F.max("level").alias("peak"),
                                                F.sum(F.col("level") * F.col("micros")).alias("cab_micros"))
    before = F.sum("net").over(Window.orderBy("hour_start")) - F.col("net")
    return per_hour.withColumn("before", before).where(
        (F.col("hour_start") >= F.lit(first).cast("timestamp_ntz")) & (F.col("hour_start") < F.lit(end).cast("timestamp_ntz"))
    ).select("hour_start", (F.col("before") + F.col("peak")).alias("peak_cabs"),
             (F.col("before") + F.col("cab_micros") / MICROS_PER_HOUR).alias("mean_cabs"))


def airport_and_congestion_metrics(trips: DataFrame) -> DataFrame:
    """Airport-trip share and congestion fees per pickup month, weekdays apart from weekends.

    ``trips`` are raw trip rows with their fee columns.  Missing and NaN fees count as nothing.
    """
    day = F.to_date("tpep_pickup_datetime")
    fees = {"congestion_surcharges": "congestion_surcharge", "cbd_congestion_fees": "cbd_congestion_fee"}
    found = trips.groupBy(F.trunc(day, "month").alias("pickup_month"), (F.weekday(day) >= 5).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if((F.col("Airport_fee") > 0) & ~F.isnan("Airport_fee")).alias("airport_trips"),
        *[F.coalesce(F.sum(cents(F.col(c))), F.lit(0)).alias(name) for name, c in fees.items()],
        F.sum(cents(F.col("total_amount"))).alias("total"))
    share = F.try_divide(F.col("congestion_surcharges") + F.col("cbd_congestion_fees"), F.col("total"))
    return found.select("pickup_month", "is_weekend", "total_trips", "airport_trips",
                        (F.col("airport_trips") / F.col("total_trips")).alias("airport_trip_share"),
                        *[(F.col(name) / 100).alias(name) for name in fees], share.alias("congestion_share"))
