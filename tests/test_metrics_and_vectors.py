"""Governed metrics, metric requests, the vector store and retrieval."""

import datetime as dt
import itertools
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tripzone.operators import vectors
from tripzone.plans import metrics as M
from tripzone.plans import trip_cube

STAGED = (
    "vendor_id bigint, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pickup_zone_id bigint, "
    "dropoff_zone_id bigint, payment_type bigint, passenger_count bigint, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double"
)


def trips(spark, rows):
    """Rows as (day, hour, zone, payment, fare, tip, total)."""
    return spark.createDataFrame(
        [(1, dt.datetime(2025, 1, d, h), dt.datetime(2025, 1, d, h), z, 1, p, 1, 1.0, f, t, tot)
         for d, h, z, p, f, t, tot in rows],
        STAGED,
    )


@pytest.fixture(scope="module")
def tiers(spark):
    return spark.createDataFrame(
        [(1, "One", "North", 10, "low"), (2, "Two", "North", 60, "medium"), (3, "Three", "South", 200, "high")],
        "zone_id bigint, zone_name string, borough string, bar_venues bigint, nightlife_tier string",
    )


def test_ratio_metric_is_a_fraction_of_sums(spark):
    df = trips(spark, [(1, 1, 1, 1, 10.0, 5.0, 15.0), (1, 1, 1, 1, 90.0, 9.0, 99.0)])
    r = M.metrics_by(df, []).first()
    assert r.total_trips == 2 and r.total_fares == 100.0
    assert math.isclose(r.avg_tip_pct, 0.14) and math.isclose(r.avg_fare, 50.0)


def test_empty_input_gives_null_metrics(spark):
    r = M.metrics_by(trips(spark, []), []).first()
    assert all(v is None for v in r)


def test_zero_fares_give_null_ratio(spark):
    r = M.metrics_by(trips(spark, [(1, 1, 1, 1, 0.0, 1.0, 1.0)]), []).first()
    assert r.avg_tip_pct is None


def test_zone_attributes_keep_every_trip(spark, tiers):
    df = trips(spark, [(1, 1, 1, 1, 1.0, 0.0, 1.0), (1, 1, 99, 1, 1.0, 0.0, 1.0), (1, 1, None, 1, 1.0, 0.0, 1.0)])
    z = M.trips_with_zone_attributes(df, tiers)
    assert z.count() == 3
    unknown = z.where(F.col("pickup_zone_id") == 99).first()
    assert unknown.pickup_zone__nightlife_tier is None  # not 'low'


def test_grouped_totals_equal_grand_total(spark, tiers):
    rows = [(d, h, z, p, 1.0 * d, 0.5, 2.0) for d in (1, 2, 3) for h in (0, 23) for z in (1, 2, 3, 9) for p in (1, 2)]
    df = M.trips_with_zone_attributes(trips(spark, rows), tiers)
    total = M.metrics_by(df, []).first().total_trips
    for dim in M.DIMENSIONS:
        assert M.metrics_by(df, [dim]).agg(F.sum("total_trips")).first()[0] == total


def test_query_metrics_validation_and_order(spark, tiers):
    df = trips(spark, [(1, 1, 1, 1, 5.0, 0.0, 5.0), (2, 1, 1, 1, 5.0, 0.0, 5.0), (3, 1, 1, 1, 9.0, 0.0, 9.0)])
    with pytest.raises(ValueError):
        M.query_metrics(df, tiers, "median_fare")
    with pytest.raises(ValueError):
        M.query_metrics(df, tiers, "total_trips", "metric_time__day", "avg_fare")
    got = M.query_metrics(df, tiers, "total_revenue", " metric_time__day ", "-total_revenue", 2).collect()
    assert [(r.metric_time__day.day, r.total_revenue) for r in got] == [(3, 9.0), (1, 5.0)]  # tie broken by day
    assert M.query_metrics(df, tiers, "total_trips", "metric_time__day", "", 0).count() == 3


def test_answer_metric_requests_matches_single_queries(spark, tiers):
    rows = [(d, h, z, p, 1.0 * d + h, 0.25 * z, 3.0) for d in (1, 2, 3) for h in (1, 5, 22) for z in (1, 2, 3, 9) for p in (1, 2)]
    df = trips(spark, rows)
    reqs = [
        (1, "total_trips", "", "", 0),
        (2, "avg_fare, total_trips", "pickup_zone__borough,trip__pickup_hour", "-avg_fare", 4),
        (3, "total_revenue", "metric_time__day", "metric_time__day", 0),
        (4, "Total_Trips", "", "", 0),
        (5, "total_trips", "pickup_zone__colour", "", 0),
        (6, "total_trips", "trip__payment_type", "avg_fare", 0),
        (7, "avg_tip_pct", "pickup_zone__nightlife_tier,trip__payment_type", "", 0),
    ]
    req_df = spark.createDataFrame(
        [(i, m, g, o, n, dt.datetime(2025, 1, 1)) for i, m, g, o, n in reqs],
        "request_id bigint, metrics string, group_by string, order_by string, max_rows int, requested_at timestamp",
    )
    got = {}
    for r in M.answer_metric_requests(req_df, df, lambda: tiers).collect():
        got.setdefault(r.request_id, []).append(r)
    for rid in (4, 5, 6):
        assert [(r.status, r.row_number, r.metrics) for r in got[rid]] == [("error", 1, None)]
    for rid, m, g, o, n in reqs:
        if rid in (4, 5, 6):
            continue
        want = M.query_metrics(df, tiers, m, g, o, n).collect()
        rows_got = sorted(got[rid], key=lambda r: r.row_number)
        assert [r.row_number for r in rows_got] == list(range(1, len(want) + 1))
        for w, r in zip(want, rows_got):
            dims = [d.strip() for d in g.split(",") if d.strip()]
            assert r.dimensions == {d: (None if w[d] is None else str(w[d])) for d in dims}
            for name in [x.strip() for x in m.split(",")]:
                assert (r.metrics[name] is None and w[name] is None) or math.isclose(r.metrics[name], w[name])


REQUESTS = "request_id bigint, metrics string, group_by string, order_by string, max_rows int"


def test_grand_total_without_trips_is_one_row_beside_grouped_requests(spark):
    requests = spark.createDataFrame([(1, "total_trips,avg_fare", "", "", 0), (2, "total_trips", "metric_time__day", "", 0)], REQUESTS)

    def no_tiers():
        raise AssertionError("no request needs zones")

    rows = M.answer_metric_requests(requests, trips(spark, []), no_tiers).collect()
    assert [(r.request_id, r.dimensions, r.metrics) for r in rows] == [(1, {}, {"total_trips": None, "avg_fare": None})]


def test_dated_requests_equal_requests_over_the_trips_in_range(spark, tiers):
    rng = random.Random(8)
    df = trips(spark, [(rng.choice((2, 3, 5, 8, 9, 13, 21)), rng.randrange(24), rng.choice((1, 2, 3, 9)), rng.choice((1, 2)),
                        rng.randrange(999) / 100, rng.choice((None, 0.1, 2.35)), 3.0) for _ in range(300)])
    cube = trip_cube.store_cube(df, tempfile.mkdtemp(prefix="cube-") + "/cube")
    for dims in ([], ["metric_time__month", "trip__pickup_hour"]):
        assert sorted(map(str, trip_cube.metrics_from_cube(cube, dims).collect())) == sorted(map(str, M.metrics_by(df, dims).collect()))
    shapes = [("total_trips,avg_tip_pct", "", "", 0), ("total_fares,total_fares", "metric_time__month,metric_time__month", "", 0),
              ("total_tip_amount,avg_fare", "pickup_zone__borough,trip__payment_type", "-avg_fare", 3), ("total_trips", "metric_time__day", "", 2),
              ("total_trips", "nowhere", "", 0)]
    days = [None, dt.date(2024, 5, 1), *(dt.date(2025, 1, d) for d in (1, 2, 4, 8, 13, 21, 30)), dt.date(2026, 1, 1)]
    requests = [(i, *shape, low, high) for i, (shape, low, high) in enumerate(itertools.product(shapes, days, days))]
    found = {}
    for r in trip_cube.answer_dated_requests(spark.createDataFrame(requests, REQUESTS + ", pickup_from date, pickup_to date"),
                                             cube, lambda: tiers).collect():
        found.setdefault((r.request_id), []).append((r.row_number, r.status, r.dimensions, r.metrics))
    undated = spark.createDataFrame([r[:5] for r in requests], REQUESTS)
    for low, high in [(None, None), (days[2], days[5]), (days[3], days[3]), (days[4], None), (days[6], days[3]), (days[9], None)]:
        day = F.to_date("pickup_at")
        part = df.where((day >= (low or days[1])) & (day <= (high or days[9])))
        expected = {}
        for r in M.answer_metric_requests(undated, part, lambda: tiers).collect():
            expected.setdefault(r.request_id, []).append((r.row_number, r.status, r.dimensions, r.metrics))
        for r in requests:
            if r[5:] == (low, high):
                assert sorted(found.get(r[0], []), key=str) == sorted(expected.get(r[0], []), key=str), r


def test_embeddings_are_unit_and_deterministic(spark):
    df = spark.createDataFrame([(1, "Bars and pubs"), (2, "bars AND pubs!"), (3, ""), (4, "Café au lait")],
                               "query_id bigint, question string")
    got = {r.query_id: r.embedding for r in vectors.embed_text(df, "question").collect()}
    assert got[1] == got[2]
    assert all(len(v) == 64 for v in got.values())
    assert math.isclose(sum(x * x for x in got[1]), 1.0, rel_tol=1e-5)
    assert sum(abs(x) for x in got[3]) == 0.0


STORE = "id string, document string, zone_name string, borough string, embedding array<float>"


def test_upsert_and_diff(spark):
    store = spark.createDataFrame([("1", "old1", "a", "b", [1.0, 0.0]), ("2", "old2", "a", "b", [0.0, 1.0])], STORE)
    batch = spark.createDataFrame([("2", "new2", "a", "b", [1.0, 0.0]), ("3", "new3", "a", "b", [0.0, 1.0]),
                                   ("3", "new3b", "a", "b", [0.0, 1.0])], STORE)
    got = {r.id: r.document for r in vectors.upsert_vectors(store, batch).collect()}
    assert got["1"] == "old1" and got["2"] == "new2" and got["3"] in ("new3", "new3b") and len(got) == 3
    diff = {r.id: r.change for r in vectors.store_diff(store, batch).collect()}
    assert diff == {"1": "kept", "2": "replaced", "3": "added"}


def test_search_returns_all_when_k_exceeds_store_and_orders_ties_by_id(spark):
    store = spark.createDataFrame(
        [("b", "B", "z", "x", [1.0, 0.0]), ("a", "A", "z", "x", [1.0, 0.0]), ("c", "C", "z", "x", [0.0, 1.0])], STORE
    )
    q = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0])], "query_id bigint, embedding array<float>")
    hits = vectors.search_store(q, store, k=8).collect()
    by_q = {}
    for h in sorted(hits, key=lambda r: (r.query_id, r.rank)):
        by_q.setdefault(h.query_id, []).append(h.id)
    assert by_q[1] == ["a", "b", "c"]
    assert by_q[2] == ["a", "b", "c"]  # equal distances: ordered by id


def test_blocked_search_equals_single_block(spark):
    import random

    rnd = random.Random(3)
    rows = [(str(i), "d", "z", "x", [rnd.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    store = spark.createDataFrame(rows, STORE)
    q = spark.createDataFrame([(i, [rnd.uniform(-1, 1) for _ in range(8)]) for i in range(120)],
                              "query_id bigint, embedding array<float>")
    one = sorted(tuple(r) for r in vectors.nearest_neighbours(q, store, 5).collect())
    many = sorted(tuple(r) for r in vectors.nearest_neighbours(q, store, 5, block_rows=40, query_rows=25).collect())
    assert [r[:3] for r in one] == [r[:3] for r in many]


def test_retrieval_context_in_rank_order(spark):
    hits = spark.createDataFrame([(1, 2, "second"), (1, 1, "first")], "query_id bigint, rank int, document string")
    qs = spark.createDataFrame([(1, "where to eat?"), (2, "unanswered")], "query_id bigint, question string")
    got = vectors.retrieval_context(hits, qs).collect()
    assert len(got) == 1
    assert got[0].context == "first\n\nsecond"
    p = got[0].prompt
    assert p.index("first\n\nsecond") < p.index("where to eat?") and p.endswith("where to eat?")


def test_supplied_encoder_runs_in_arrow_batches(spark):
    # A made-up two-dimensional encoder: text length and count of the letter a.
    def encoder(texts):
        return [[float(len(t)), float(t.count("a"))] for t in texts]

    df = spark.createDataFrame([(1, "banana"), (2, "")], "query_id bigint, question string")
    got = {r.query_id: r.embedding for r in vectors.embed_text(df, "question", encoder=encoder).collect()}
    assert got == {1: [6.0, 3.0], 2: [0.0, 0.0]}
