"""Why revenue rose or fell from one month to the next."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.functions.rounding import cents
from tripzone.plans.metrics import DIMENSIONS

REVENUE_DIMENSIONS = ("trip__payment_type", "trip__pickup_hour", "pickup_zone__zone_name", "pickup_zone__borough",
                      "pickup_zone__nightlife_tier")


def explain_revenue_change(trips: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """What each value of five dimensions added to the change in revenue from one month to the next.

    ``trips`` carry their zone attributes; months run from ``first`` to ``last``
    (first days), each compared with the month before.  ``volume_effect`` is the
    part due to trip numbers at the earlier month's revenue per trip.  Trips are
    summed once, over all dimensions together; every dimension's sums and both
    sides of the comparison come from those.
    """
    dims = [DIMENSIONS[d].expr().cast("string").alias(d) for d in REVENUE_DIMENSIONS]
    sums = trips.select(F.trunc(F.to_date("pickup_at"), "month").alias("month"), *dims, cents(F.col("total_amount")).alias("cents")).groupBy(
        "month", *REVENUE_DIMENSIONS).agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    values = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in REVENUE_DIMENSIONS]))
    sums = sums.select("month", "trips", "cents", values).groupBy("month", "dimension", "value").agg(F.sum("trips").alias("trips"), F.sum("cents").alias("cents"))
    after = sums.select("month", "dimension", "value", F.lit(0).alias("trips_before"), F.col("trips").alias("trips_after"),
                        F.lit(0).alias("cents_before"), F.col("cents").alias("cents_after"))
    before = sums.select(F.add_months("month", 1).alias("month"), "dimension", "value", F.col("trips").alias("trips_before"), F.lit(0).alias("trips_after"),
                         F.col("cents").alias("cents_before"), F.lit(0).alias("cents_after"))
    measures = ("trips_before", "trips_after", "cents_before", "cents_after")
    rows = after.unionByName(before).where(F.col("month").between(F.lit(first), F.lit(last))).groupBy("month", "dimension", "value").agg(
        *[F.sum(c).alias(c) for c in measures])
    change = (F.col("cents_after") - F.col("cents_before")) / 100
    volume = (F.col("trips_after") - F.col("trips_before")) * (F.col("cents_before") / 100) / F.col("trips_before")
    return rows.select("month", "dimension", "value", "trips_before", "trips_after", (F.col("cents_before") / 100).alias("revenue_before"),
                       (F.col("cents_after") / 100).alias("revenue_after"), change.alias("revenue_change"),
                       F.when(F.col("trips_before") == 0, change).otherwise(volume).alias("volume_effect"))
