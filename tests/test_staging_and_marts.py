"""Staging rules, rejection reasons and the trip marts on hand-built rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tripzone.operators import marts, quality, staging
from tripzone.sources.trips import RAW_TRIP_SCHEMA

AS_OF = dt.date(2025, 12, 10)
CUTOFF = dt.datetime(2024, 12, 1)
T = dt.datetime(2025, 3, 3, 12, 0, 0)


def raw(spark, rows):
    """Rows as (pickup, dropoff, fare, distance, tip, total, zone)."""
    full = [
        (1, p, d, 1, dist, z, 2, 1, fare, tip, total, "2025-03")
        for p, d, fare, dist, tip, total, z in rows
    ]
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def test_window_bounds_are_half_open(spark):
    rows = [
        (CUTOFF, CUTOFF, 1.0, 1.0, 0.0, 1.0, 1),
        (CUTOFF - dt.timedelta(microseconds=1), CUTOFF, 1.0, 1.0, 0.0, 1.0, 1),
        (dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 1), 1.0, 1.0, 0.0, 1.0, 1),
        (None, T, 1.0, 1.0, 0.0, 1.0, 1),
    ]
    got = staging.stage_trips(raw(spark, rows), AS_OF).collect()
    assert [r.pickup_at for r in got] == [CUTOFF]


def test_validity_rules(spark):
    rows = [
        (T, T, 0.0, 0.0, -1.0, 1.0, 1),  # zero fare, distance and duration; negative tip: kept
        (T, T, -0.01, 1.0, 0.0, 1.0, 1),  # negative fare: dropped
        (T, T, None, 1.0, 0.0, 1.0, 1),  # null fare: dropped
        (T, T, float("nan"), 1.0, 0.0, 1.0, 1),  # NaN fare: dropped
        (T, T, 1.0, float("nan"), 0.0, 1.0, 1),  # NaN distance: dropped
        (T, T - dt.timedelta(seconds=1), 1.0, 1.0, 0.0, 1.0, 1),  # ends before it starts
        (T, None, 1.0, 1.0, 0.0, 1.0, 1),  # no dropoff
        (T, T, 1.0, 1.0, 0.0, 1.0, 1),
        (T, T, 1.0, 1.0, 0.0, 1.0, 1),  # repeated row stays repeated
    ]
    df = raw(spark, rows)
    staged = staging.stage_trips(df, AS_OF)
    assert staged.count() == 3
    assert staged.where(F.col("tip_amount") < 0).count() == 1


def test_rejected_reasons_and_law(spark):
    rows = [
        (None, T, 1.0, 1.0, 0.0, 1.0, 1),
        (dt.datetime(2030, 1, 1), T, 1.0, 1.0, 0.0, 1.0, 1),
        (T, T, float("nan"), -1.0, 0.0, 1.0, 1),
        (T, T, 1.0, -1.0, 0.0, 1.0, 1),
        (T, None, 1.0, 1.0, 0.0, 1.0, 1),
        (T, T - dt.timedelta(minutes=3), 1.0, 1.0, 0.0, 1.0, 1),
        (T, T, 1.0, 1.0, 0.0, 1.0, 1),
    ]
    df = raw(spark, rows)
    rej = staging.rejected_trips(df, AS_OF)
    assert sorted(r.reason for r in rej.collect()) == sorted(
        ["pickup_missing", "outside_window", "fare_invalid", "distance_invalid", "dropoff_missing",
         "dropoff_before_pickup"]
    )
    assert rej.count() + staging.stage_trips(df, AS_OF).count() == df.count()


def test_minutes_early_rounds_down(spark):
    rows = [(T, T - dt.timedelta(minutes=2, seconds=59), 1.0, 1.0, 0.0, 1.0, 1)]
    got = staging.dropoff_before_pickup_trips(raw(spark, rows), AS_OF).collect()
    assert [r.minutes_early for r in got] == [2]


def test_daily_mart_rounds_exact_decimals(spark):
    day = dt.datetime(2025, 3, 3, 8)
    rows = [(day, day, 1.00, 1.005 - 0.005, 0.0, 10.10, 1), (day, day, 1.01, 2.0, 0.0, 10.20, 1)]
    got = marts.daily_trip_metrics(staging.stage_trips(raw(spark, rows), AS_OF)).collect()
    assert len(got) == 1
    assert got[0].avg_fare == 1.01  # a mean of 1.00 and 1.01 rounds half away from zero
    assert got[0].avg_distance == 1.5
    assert got[0].total_revenue == 20.3
    assert got[0].total_trips == 2


def test_negative_means_round_away_from_zero(spark):
    from tripzone.functions.rounding import mean_2dp

    df = spark.createDataFrame([(-201, 2), (201, 2), (-3, 2)], "s bigint, n bigint")
    got = [r[0] for r in df.select(mean_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [-1.01, 1.01, -0.02]


def test_zone_stats_late_night_and_tip_percent(spark):
    def at(h, m, s):
        return dt.datetime(2025, 3, 3, h, m, s)

    rows = [
        (at(21, 59, 59), at(22, 10, 0), 10.0, 1.0, 5.0, 1.0, 7),
        (at(22, 0, 0), at(22, 10, 0), 90.0, 1.0, 9.0, 1.0, 7),
        (at(4, 59, 59), at(5, 10, 0), 0.0, 1.0, 0.0, 1.0, 8),
        (at(5, 0, 0), at(5, 10, 0), 0.0, 1.0, 1.0, 1.0, 8),
    ]
    got = {r.zone_id: r for r in marts.zone_trip_stats(staging.stage_trips(raw(spark, rows), AS_OF)).collect()}
    assert got[7].late_night_trips == 1 and got[8].late_night_trips == 1
    assert got[7].avg_tip_pct == 14.0  # 100 * 14 / 100, a ratio of sums
    assert got[8].avg_tip_pct is None  # fares sum to zero
    assert got[7].avg_fare == 50.0


def test_spine_fills_missing_days_with_zero(spark):
    daily = spark.createDataFrame([(dt.date(2025, 1, 2), 5, 12.5)], "trip_date date, total_trips bigint, total_revenue double")
    spine = marts.time_spine(dt.date(2025, 1, 1), dt.date(2025, 1, 3), spark)
    got = [(r.date_day.day, r.total_trips, r.total_revenue) for r in marts.daily_trips_on_spine(spine, daily).collect()]
    assert got == [(1, 0, None), (2, 5, 12.5), (3, 0, None)]


def test_time_spine_default_length(spark):
    assert marts.time_spine(spark=spark).count() == 1461


def test_quality_report_one_violation_each(spark):
    # Made-up relations, each holding exactly one violation of each check.
    r = raw(spark, [(None, None, 1.0, 1.0, 0.0, None, 1), (T, T, 1.0, 1.0, 0.0, 1.0, 1)])
    staged = spark.createDataFrame(
        [(None, T, -1.0, -1.0), (T, T - dt.timedelta(seconds=1), 1.0, 1.0)],
        "pickup_at timestamp_ntz, dropoff_at timestamp_ntz, fare_amount double, trip_distance double",
    )
    daily = spark.createDataFrame([(None,), (dt.date(2025, 1, 1),), (dt.date(2025, 1, 1),)], "trip_date date")
    rep = {x.check_name: x for x in quality.quality_report(r, staged, daily).collect()}
    assert len(rep) == 9
    assert all(x.failures == 1 for x in rep.values())
    assert sum(x.status == "fail" for x in rep.values()) == 8
    assert rep["staged_dropoff_after_pickup"].status == "warn"


def test_quality_report_passes_on_clean_input(spark):
    r = raw(spark, [(T, T, 1.0, 1.0, 0.0, 1.0, 1)])
    staged = staging.stage_trips(r, AS_OF)
    rep = quality.quality_report(r, staged, marts.daily_trip_metrics(staged)).collect()
    assert {x.status for x in rep} == {"pass"}


def test_raw_null_checks_emit_one_row_per_failed_check(spark):
    r = raw(spark, [(None, None, 1.0, 1.0, 0.0, float("nan"), 1)])
    got = sorted(x.check_name for x in quality.raw_trip_null_checks(r).collect())
    assert got == ["raw_dropoff_not_null", "raw_pickup_not_null"]  # NaN total is not null


def test_float_helpers_handle_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    got = df.agg(marts.exact_total_2dp(F.col("x"))).first()[0]
    assert math.isnan(got)


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, 5.0), (1, -1.0), (None, None), (2, 0.0)], "k bigint, v double")
    assert quality.check_not_null(df, "k").count() == 1
    assert quality.check_accepted_range(df, "v", 0).count() == 1  # nulls ignored, 0 passes
    assert [(r.k, r.rows) for r in quality.check_unique(df, "k").collect()] == [(1, 2)]
    assert quality.check_rows(df, F.col("v") > 1).count() == 1


def test_row_counts(spark):
    a = spark.range(3)
    b = spark.range(0)
    got = {r.table_name: r.row_count for r in quality.row_counts({"a": a, "b": b}).collect()}
    assert got == {"a": 3, "b": 0}


def test_two_pass_report_equals_generic_report(spark):
    rows = [
        (None, T, 1.0, 1.0, 0.0, None, 1),
        (T, None, 1.0, 1.0, 0.0, 1.0, 1),
        (T, T - dt.timedelta(minutes=1), 1.0, 1.0, 0.0, 1.0, 1),
        (T, T, -1.0, float("nan"), 0.0, 1.0, 1),
        (T, T, 1.0, 1.0, 0.0, 1.0, 1),
        (dt.datetime(2002, 1, 1), T, 1.0, 1.0, 0.0, 1.0, 1),
    ]
    r = raw(spark, rows)
    staged = staging.stage_trips(r, AS_OF)
    generic = sorted(tuple(x) for x in quality.quality_report(r, staged, marts.daily_trip_metrics(staged)).collect())
    two_pass = sorted(tuple(x) for x in quality.trip_quality_report(r, AS_OF, 12).collect())
    assert generic == two_pass
