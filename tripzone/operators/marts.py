"""Trip marts: the daily mart and per-zone trip statistics.

Both round after aggregating, half away from zero, on exact decimal values:
sums are taken in whole cents (see ``functions.rounding``), so results do not
depend on partitioning.  Each is one hash aggregate with a map-side partial
step; a hot zone therefore costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.rounding import cents, mean_2dp, not_in_cents, percent_1dp


def exact_mean_2dp(c: Column) -> Column:
    """Aggregate: mean of a two-decimal column rounded to 2 decimals exactly.

    Falls back to the float mean when a value is NaN or infinite.
    """
    return F.when(F.count_if(not_in_cents(c)) > 0, F.round(F.avg(c), 2)).otherwise(
        mean_2dp(F.sum(cents(c)), F.count(c))
    )


def exact_total_2dp(c: Column) -> Column:
    """Aggregate: sum of a two-decimal column, exact, 2 decimals; null if all null."""
    return F.when(F.count_if(not_in_cents(c)) > 0, F.round(F.sum(c), 2)).otherwise(
        F.sum(cents(c)) / F.lit(100)
    )


def daily_trip_metrics(staged: DataFrame) -> DataFrame:
    """Per pickup date: trips, mean distance, mean fare and revenue, ordered by date."""
    return (
        staged.groupBy(F.to_date("pickup_at").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            exact_mean_2dp(F.col("trip_distance")).alias("avg_distance"),
            exact_mean_2dp(F.col("fare_amount")).alias("avg_fare"),
            exact_total_2dp(F.col("total_amount")).alias("total_revenue"),
        )
        .orderBy("trip_date")
    )


def late_night(hour: Column) -> Column:
    return (hour >= config.LATE_NIGHT_FROM_HOUR) | (hour <= config.LATE_NIGHT_TO_HOUR)


def tip_percent_1dp(tip: Column, fare: Column) -> Column:
    """Aggregate: 100 * sum(tip) / sum(fare) rounded to 1 decimal; null on a zero fare sum."""
    exact = percent_1dp(F.sum(cents(tip)), F.sum(cents(fare)))
    fallback = F.round(F.try_divide(F.sum(tip) * 100, F.sum(fare)), 1)
    bad = F.count_if(not_in_cents(tip)) + F.count_if(not_in_cents(fare))
    return F.when(bad > 0, fallback).otherwise(exact)


def zone_trip_stats(staged: DataFrame) -> DataFrame:
    """Per pickup zone: trips, mean fare, tip percent, mean distance, late-night trips.

    Unknown and null zone ids keep their own rows.  Tip percent is a ratio of
    sums, not a mean of per-trip percentages.
    """
    return staged.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean_2dp(F.col("fare_amount")).alias("avg_fare"),
        tip_percent_1dp(F.col("tip_amount"), F.col("fare_amount")).alias("avg_tip_pct"),
        exact_mean_2dp(F.col("trip_distance")).alias("avg_distance"),
        F.count_if(late_night(F.hour("pickup_at"))).cast("bigint").alias("late_night_trips"),
    )


def time_spine(start=config.SPINE_START, end=config.SPINE_END, spark=None) -> DataFrame:
    """One row per calendar day, both ends inclusive (``date_day``)."""
    from tripzone.functions.dates import date_lit

    from pyspark.sql import SparkSession

    spark = spark or SparkSession.active()
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date_day")
    )


def daily_trips_on_spine(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily trips and revenue on the spine; days without trips show 0 trips.

    Both sides hold one row per day, so adaptive execution broadcasts one of
    them from runtime statistics.
    """
    d = daily.select(F.col("trip_date").alias("date_day"), "total_trips", "total_revenue")
    return (
        spine.join(d, "date_day", "left")
        .select(
            "date_day",
            F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
            "total_revenue",
        )
        .orderBy("date_day")
    )


def zone_hourly_demand(staged: DataFrame) -> DataFrame:
    """Pickups per pickup zone and hour of day, with the hour's share and rank.

    ``share`` is the hour's fraction of the zone's staged pickups and
    ``hour_rank`` orders a zone's hours by pickups (ties by hour).  The window
    runs over the aggregated rows, at most 24 per zone.
    """
    from pyspark.sql import Window

    counts = staged.groupBy(
        F.col("pickup_zone_id").alias("zone_id"), F.hour("pickup_at").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    per_zone = Window.partitionBy("zone_id")
    ranked = Window.partitionBy("zone_id").orderBy(F.col("trips").desc(), F.col("pickup_hour").asc())
    return counts.select(
        "zone_id",
        "pickup_hour",
        "trips",
        (F.col("trips") / F.sum("trips").over(per_zone)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("hour_rank"),
    )


def zone_pair_fare_per_mile(staged: DataFrame, min_trips: int = 20) -> DataFrame:
    """Fare per mile for each (pickup zone, dropoff zone) pair with at least ``min_trips`` trips.

    Only trips with a positive distance count; the ratio is of exact cent sums,
    rounded half away from zero to 2 decimals.
    """
    from tripzone.functions.rounding import cents, div_round_half_away

    moving = staged.where(F.col("trip_distance") > 0)
    agg = moving.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents(F.col("fare_amount"))).alias("_fare_c"),
        F.sum(cents(F.col("trip_distance"))).alias("_dist_c"),
    )
    return agg.where(F.col("trips") >= min_trips).select(
        "pickup_zone_id",
        "dropoff_zone_id",
        "trips",
        (div_round_half_away(F.col("_fare_c") * 100, F.col("_dist_c")) / F.lit(100)).alias("fare_per_mile"),
    )


def zone_od_matrix(staged: DataFrame) -> DataFrame:
    """Trips, fares and distance per (pickup zone, dropoff zone) pair, unrounded."""
    from tripzone.functions.rounding import exact_sum

    return staged.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("fare_amount")).alias("total_fares"),
        exact_sum(F.col("trip_distance")).alias("total_distance"),
    )
