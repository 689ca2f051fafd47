"""Queries over the landed tables: SQL specs where they exist, laws elsewhere."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from tripzone.plans import metric_queries as MQ
from tripzone.plans import trip_queries as TQ
from tripzone.plans import zone_queries as ZQ

SQL_QUERIES = [
    (TQ, "read_trip_files"), (TQ, "stage_trips"), (TQ, "rejected_trips"), (TQ, "daily_trip_metrics"),
    (TQ, "zone_trip_stats"), (TQ, "trip_month_census"), (TQ, "pending_trip_months"), (TQ, "stray_trip_rows"),
    (TQ, "exact_duplicate_trips"), (TQ, "raw_trip_null_checks"), (TQ, "trip_quality_report"),
    (TQ, "dropoff_before_pickup_trips"), (TQ, "daily_trips_on_spine"), (TQ, "zone_od_matrix"),
    (TQ, "airport_and_congestion_metrics"), (TQ, "occupied_cabs_by_hour"), (TQ, "zone_hourly_demand"), (TQ, "zone_pair_fare_per_mile"), (TQ, "trip_file_drift"),
    (MQ, "simple_metrics"), (MQ, "ratio_metrics"), (MQ, "metrics_by_day"), (MQ, "metrics_by_month"),
    (MQ, "metrics_by_payment_type"), (MQ, "metrics_by_pickup_hour"), (MQ, "export_metric_csv"), (MQ, "trip_measure_cube"),
    (ZQ, "refresh_venue_snapshot"), (ZQ, "stage_venues"),
    (ZQ, "venue_primary_category_counts"), (ZQ, "flag_venue_categories"), (ZQ, "stage_zones"),
    (ZQ, "parse_zone_shapes"),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", SQL_QUERIES, ids=[n for _, n in SQL_QUERIES])
def test_query_matches_its_sql(spark, duck, module, name, scale):
    df = getattr(module, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), getattr(module, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def odd_dir():
    return data_dir("odd")


def test_fare_quantiles_within_rank_bounds(spark, odd_dir):
    got = {r.pickup_zone_id: r for r in TQ.approx_fare_quantiles_by_zone(spark, odd_dir).collect()}
    fares = {}
    for r in TQ.staged_trips(spark, odd_dir).select("pickup_zone_id", "fare_amount").collect():
        fares.setdefault(r.pickup_zone_id, []).append(r.fare_amount)
    assert set(got) == set(fares)
    for z, vals in fares.items():
        vals.sort()
        n = len(vals)
        assert got[z].trips == n
        for q, v in ((0.5, got[z].fare_p50), (0.9, got[z].fare_p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in vals[lo - 1 : hi]


def test_distinct_routes_within_five_percent(spark, odd_dir):
    got = {r.month_start: r for r in TQ.approx_distinct_routes_by_month(spark, odd_dir).collect()}
    exact = (
        TQ.staged_trips(spark, odd_dir)
        .groupBy(F.trunc(F.to_date("pickup_at"), "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("pickup_zone_id", "dropoff_zone_id")).alias("d"))
        .collect()
    )
    for r in exact:
        assert got[r.m].trips == r.n
        assert abs(got[r.m].routes - r.d) <= 0.05 * r.d


def test_flow_rank_is_the_fixed_point(spark, odd_dir):
    got = {r.zone_id: r.score for r in TQ.zone_flow_rank(spark, odd_dir).collect()}
    edges = (
        TQ.staged_trips(spark, odd_dir)
        .where(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull())
        .groupBy("pickup_zone_id", "dropoff_zone_id").count().collect()
    )
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        s = 0.15 / n + 0.85 * (s @ p + dangling / n)
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert all(abs(got[z] - s[idx[z]]) < 1e-9 for z in nodes)


def test_zone_name_totals_equal_staged_count(spark, odd_dir):
    mart = ZQ.zone_mart(spark, odd_dir)
    unique = mart.groupBy("zone_id").count().where("count > 1").count() == 0
    by_name = MQ.metrics_by_zone_name(spark, odd_dir).agg(F.sum("total_trips")).first()[0]
    if unique:
        assert by_name == TQ.staged_trips(spark, odd_dir).count()


def test_zone_counts_laws(spark, odd_dir):
    for r in ZQ.zone_mart(spark, odd_dir).collect():
        assert r.bar_venues <= r.dining_venues <= r.total_venues
        assert max(r.office_venues, r.retail_venues, r.lodging_venues, r.entertainment_venues) <= r.total_venues


def test_unknown_zone_trips_are_the_null_borough_row(spark, odd_dir):
    unknown = sum(r.trips for r in ZQ.trips_in_unknown_zones(spark, odd_dir).collect())
    null_row = MQ.metrics_by_borough(spark, odd_dir).where(F.col("pickup_zone__borough").isNull()).first()
    assert (null_row.total_trips if null_row else 0) == unknown


def test_top_zones_ranked_by_revenue(spark, odd_dir):
    got = MQ.top_zones_by_revenue(spark, odd_dir).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    revs = [r.total_revenue for r in got]
    assert revs == sorted(revs, reverse=True)


def test_stored_requests_match_single_requests(spark, odd_dir):
    from tripzone.plans import metrics as M
    from tripzone.session import read_table

    staged = TQ.staged_trips(spark, odd_dir)
    tiers = ZQ.zone_tiers(spark, odd_dir)
    requests = read_table(spark, odd_dir, "metric_requests").collect()
    got = {}
    for r in M.answer_metric_requests(read_table(spark, odd_dir, "metric_requests"), staged, lambda: tiers).collect():
        got.setdefault(r.request_id, []).append(r)
    assert set(got) == {r.request_id for r in requests}
    for req in requests:
        rows = sorted(got[req.request_id], key=lambda r: r.row_number)
        try:
            want = M.query_metrics(staged, tiers, req.metrics, req.group_by, req.order_by, req.max_rows).collect()
        except ValueError:
            assert [(r.status, r.row_number, r.dimensions) for r in rows] == [("error", 1, None)]
            continue
        assert [r.status for r in rows] == ["ok"] * len(want)
        dims = [d.strip() for d in req.group_by.split(",") if d.strip()]
        names = list(dict.fromkeys(m.strip() for m in req.metrics.split(",") if m.strip()))
        for w, r in zip(want, rows):
            assert r.dimensions == {d: None if w[d] is None else str(w[d]) for d in dims}
            for n in names:
                assert (w[n] is None and r.metrics[n] is None) or math.isclose(w[n], r.metrics[n], rel_tol=1e-12)
