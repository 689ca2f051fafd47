"""Revenue changes add up, and search precision counts boroughs by name."""

import datetime as dt
import math
import random

from tripzone.operators import traffic, vectors
from tripzone.plans import revenue

ZONED = ("pickup_at timestamp_ntz, payment_type bigint, total_amount double, pickup_zone__zone_name string, "
         "pickup_zone__borough string, pickup_zone__nightlife_tier string")


def test_revenue_change(spark):
    rng = random.Random(2)
    rows = [(dt.datetime(2025, rng.choice((1, 2, 4)), 5, rng.randrange(24)), rng.choice((1, 2)), rng.choice((None, math.nan, 10.01, 7.5)),
             zone, zone and zone[0], zone and "low") for zone in rng.choices(("AB", "AC", "BA", None), k=200)]
    found = revenue.explain_revenue_change(spark.createDataFrame(rows, ZONED), dt.date(2025, 2, 1), dt.date(2025, 5, 1)).collect()
    assert {r.month.month for r in found} == {2, 3, 4, 5}
    by_value = {(r.month.month, r.dimension, r.value): r for r in found}
    assert len(by_value) == len(found)

    def part(month, borough):
        amounts = [r[2] for r in rows if r[0].month == month and r[4] == borough]
        return len(amounts), sum(a for a in amounts if a and not math.isnan(a))

    for month in (2, 3, 4, 5):
        for borough in ("A", "B", None):
            (n0, r0), (n1, r1) = part(month - 1, borough), part(month, borough)
            row = by_value[month, "pickup_zone__borough", borough]
            assert (row.trips_before, row.trips_after) == (n0, n1)
            assert math.isclose(row.revenue_change, r1 - r0, abs_tol=1e-6)
            assert math.isclose(row.volume_effect, (n1 - n0) * r0 / n0 if n0 else r1 - r0, abs_tol=1e-6)
        totals = {d: round(sum(r.revenue_change for r in found if r.month.month == month and r.dimension == d), 4) for d in revenue.REVENUE_DIMENSIONS}
        assert len(set(totals.values())) == 1


def test_occupied_cabs_at_the_edges_of_hours(spark):
    day = dt.datetime(2025, 3, 30)      # local times are not shifted by daylight saving
    trips = [(day - dt.timedelta(hours=1), day + dt.timedelta(hours=2)), (day + dt.timedelta(hours=2), day + dt.timedelta(hours=2, minutes=30)),
             (day + dt.timedelta(hours=23), day + dt.timedelta(days=2)), (day, day)]
    staged = spark.createDataFrame(trips, "pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    found = {r.hour_start.hour: (r.peak_cabs, r.mean_cabs)
             for r in traffic.occupied_cabs_by_hour(staged, day.date(), dt.date(2025, 3, 31)).collect()}
    assert found == {h: (0, 0.0) for h in range(24)} | {0: (1, 1.0), 1: (1, 1.0), 2: (1, 0.5), 23: (1, 1.0)}


def test_borough_precision(spark):
    questions = spark.createDataFrame([(1, "bars in NORTH or south?"), (2, "anywhere"), (3, None), (4, "north")], "query_id long, question string")
    hits = spark.createDataFrame([(1, "North"), (1, "South"), (1, "North"), (1, "East"), (2, "North")], "query_id long, borough string")
    store = spark.createDataFrame([("North",), ("North",), ("East",), (None,)], "borough string")
    boroughs = spark.createDataFrame([("North",), ("South",), ("East",)], "borough string")
    found = {(r.query_id, r.borough): tuple(r)[2:] for r in vectors.borough_precision(questions, hits, store, boroughs).collect()}
    assert found == {(1, "North"): (4, 2, 0.5, 0.5), (1, "South"): (4, 1, 0.25, 0.0), (4, "North"): (0, 0, None, 0.5)}
