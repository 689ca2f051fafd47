"""WKT parsing, the grid point-in-polygon join, venue staging, categories and profiles."""

import datetime as dt

import pytest

from tripzone.operators import venues
from tripzone.operators.spatial import points_in_polygons
from tripzone.sources.zones import parse_zone_shapes

# Zone 1: a square with a square hole; zone 2: the island filling the hole;
# zone 3: two parts; zone 4: a concave (L-shaped) zone; zone 5 overlaps zone 4.
ZONES = [
    (1, "Ring", "A", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"),
    (2, "Island", "A", "POLYGON ((4 4, 6 4, 6 6, 4 6, 4 4))"),
    (3, "Pair", "B", "MULTIPOLYGON (((20 0, 22 0, 22 2, 20 2, 20 0)), ((30 0, 32 0, 32 2, 30 2, 30 0)))"),
    (4, "Ell", "B", "POLYGON ((40 0, 46 0, 46 2, 42 2, 42 6, 40 6, 40 0))"),
    (5, "Over", "C", "POLYGON ((45 1, 48 1, 48 3, 45 3, 45 1))"),
    (6, "Empty", "C", None),
]

POINTS = [
    ("in_ring", 1.0, 1.0),
    ("in_hole", 5.0, 5.0),
    ("on_edge", 10.0, 5.0),
    ("on_vertex", 0.0, 0.0),
    ("on_hole_edge", 4.0, 5.0),
    ("second_part", 31.0, 1.0),
    ("concavity", 44.0, 4.0),
    ("in_ell", 41.0, 5.0),
    ("both", 45.5, 1.5),
    ("outside", 100.0, 100.0),
]


@pytest.fixture(scope="module")
def zones(spark):
    df = spark.createDataFrame(ZONES, "zone_id bigint, zone_name string, borough string, zone_geom string")
    return parse_zone_shapes(df)


def _pairs(spark, zones, cell):
    pts = spark.createDataFrame(POINTS, "venue_id string, longitude double, latitude double")
    return sorted((r.venue_id, r.zone_id) for r in points_in_polygons(pts, zones, cell).collect())


def test_wkt_parse_keeps_rings_in_text_order(zones):
    got = {r.zone_id: r.rings for r in zones.collect()}
    assert len(got[1]) == 2 and len(got[3]) == 2
    assert (got[1][1][0].x, got[1][1][0].y) == (4.0, 4.0)
    assert got[6] is None


@pytest.mark.parametrize("cell", [0.5, 1.0, 3.0, 50.0])
def test_containment_rules(spark, zones, cell):
    assert _pairs(spark, zones, cell) == sorted(
        [
            ("in_ring", 1),
            ("in_hole", 2),
            ("second_part", 3),
            ("in_ell", 4),
            ("both", 4),
            ("both", 5),
        ]
    )


def test_one_polygon_in_two_rows_matches_twice(spark):
    rows = [(7, "a", "b", "POLYGON ((0 0, 5 0, 5 5, 0 5, 0 0))"), (7, "a", "b", "POLYGON((0 0,5 0,5 5,0 5,0 0))")]
    twice = parse_zone_shapes(spark.createDataFrame(rows, "zone_id bigint, zone_name string, borough string, zone_geom string"))
    points = spark.createDataFrame([("middle", 2.5, 2.5), ("edge cell", 0.2, 0.2), ("out", 5.5, 1.0)],
                                   "venue_id string, longitude double, latitude double")
    for cell in (0.3, 1.0, 50.0):
        assert sorted(r.venue_id for r in points_in_polygons(points, twice, cell).collect()) == ["edge cell"] * 2 + ["middle"] * 2


def _brute(points, rings_by_zone):
    out = set()
    for vid, px, py in points:
        for zid, rings in rings_by_zone.items():
            crossings, on_edge = 0, False
            for ring in rings:
                n = len(ring)
                for i in range(n):
                    x1, y1 = ring[i]
                    x2, y2 = ring[(i + 1) % n]
                    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                    if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                        on_edge = True
                    if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                        crossings += 1
            if not on_edge and crossings % 2 == 1:
                out.add((vid, zid))
    return out


def test_grid_join_equals_brute_force_on_random_points(spark, zones):
    import random

    rnd = random.Random(7)
    pts = [(f"p{i}", rnd.choice([rnd.uniform(-2, 50), float(rnd.randint(-2, 50))]),
            rnd.choice([rnd.uniform(-2, 12), float(rnd.randint(-2, 12))])) for i in range(400)]
    rings = {r.zone_id: [[(p.x, p.y) for p in ring] for ring in r.rings] for r in zones.collect() if r.rings}
    want = _brute(pts, rings)
    df = spark.createDataFrame(pts, "venue_id string, longitude double, latitude double")
    for cell in (0.7, 2.0, 9.0):
        got = {(r.venue_id, r.zone_id) for r in points_in_polygons(df, zones, cell).collect()}
        assert got == want


def test_spatial_join_plans_hash_joins_not_nested_loops(spark, zones):
    pts = spark.createDataFrame(POINTS, "venue_id string, longitude double, latitude double")
    plan = points_in_polygons(pts, zones, 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


PLACES_SCHEMA = (
    "fsq_place_id string, name string, latitude double, longitude double, address string, locality string, "
    "region string, postcode string, date_refreshed date, date_closed date, fsq_category_ids array<string>, "
    "fsq_category_labels array<string>"
)


def _place(pid, labels, name="n", lat=40.6, lon=-74.0, closed=None):
    return (pid, name, lat, lon, None, None, None, None, None, closed, None, labels)


def test_primary_category_and_staging(spark):
    df = spark.createDataFrame(
        [
            _place("a", None),
            _place("b", []),
            _place("c", ["Retail"]),
            _place("d", ["A > B", "C"]),
            _place("e", [None, "C"]),
            _place("f", ["X"], name=None),
            _place("g", ["X"], lat=None),
        ],
        PLACES_SCHEMA,
    )
    got = {r.venue_id: r.primary_category for r in venues.stage_venues(df).collect()}
    assert got == {"a": None, "b": None, "c": "Retail", "d": "A", "e": None}


def test_bbox_filter_is_inclusive_and_drops_closed(spark):
    df = spark.createDataFrame(
        [
            _place("edge", None, lat=40.49, lon=-74.27),
            _place("corner", None, lat=40.92, lon=-73.68),
            _place("outside", None, lat=40.921, lon=-74.0),
            _place("closed", None, closed=dt.date(2024, 1, 1)),
            _place("nolat", None, lat=None),
        ],
        PLACES_SCHEMA,
    )
    assert sorted(r.fsq_place_id for r in venues.open_places_in_bbox(df).collect()) == ["corner", "edge"]


def test_category_flags(spark):
    df = spark.createDataFrame(
        [
            ("bars", ["Dining and Drinking > Bar > Pub", "Dining and Drinking > Bar"]),
            ("bbq", ["Dining and Drinking > Barbecue Joint"]),
            ("lower", ["retail > Shop"]),
            ("nulls", [None]),
            ("none", None),
        ],
        "venue_id string, category_labels array<string>",
    )
    got = {r.venue_id: r for r in venues.flag_venue_categories(df).collect()}
    assert got["bars"].is_bar and got["bars"].is_dining
    assert got["bbq"].is_bar
    assert not got["lower"].is_retail
    assert not any(got["nulls"][1:]) and not any(got["none"][1:])


def test_zone_counts_count_each_venue_once_per_category(spark):
    vz = spark.createDataFrame(
        [
            ("v1", 1, "Z", "B", ["Dining and Drinking > Bar > Pub", "Dining and Drinking > Bar"]),
            ("v2", 1, "Z", "B", None),
        ],
        "venue_id string, zone_id bigint, zone_name string, borough string, category_labels array<string>",
    )
    r = venues.zone_venue_counts(vz).first()
    assert (r.total_venues, r.bar_venues, r.dining_venues, r.retail_venues) == (2, 1, 1, 0)


def test_nightlife_tiers_thresholds(spark):
    mart = spark.createDataFrame([(i, "z", "b", n) for i, n in enumerate([49, 50, 149, 150])],
                                 "zone_id bigint, zone_name string, borough string, bar_venues bigint")
    got = [r.nightlife_tier for r in venues.zone_nightlife_tiers(mart).orderBy("zone_id").collect()]
    assert got == ["low", "medium", "medium", "high"]


FACT_COLUMNS = (
    "zone_id bigint, zone_name string, borough string, total_venues bigint, dining_venues bigint, "
    "bar_venues bigint, office_venues bigint, retail_venues bigint, lodging_venues bigint, "
    "entertainment_venues bigint, total_trips bigint, avg_fare double, avg_tip_pct double, "
    "avg_distance double, late_night_trips bigint"
)


def test_outside_is_the_complement_of_inside(spark, zones):
    from tripzone.operators.spatial import points_outside_polygons

    pts = spark.createDataFrame(POINTS + [("no_coords", None, None)], "venue_id string, longitude double, latitude double")
    inside = {r.venue_id for r in points_in_polygons(pts, zones, 1.0).collect()}
    outside = {r.venue_id for r in points_outside_polygons(pts, zones, 1.0).collect()}
    assert inside.isdisjoint(outside)
    assert inside | outside == {p[0] for p in POINTS} | {"no_coords"}
    plan = points_outside_polygons(pts, zones, 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_zones_without_venues_and_key_check(spark):
    shapes = spark.createDataFrame(
        [
            (1, "A", "X", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"),
            (2, "B", "X", "POLYGON ((5 5, 6 5, 6 6, 5 6, 5 5))"),
            (2, "B", "X", "POLYGON ((7 7, 8 7, 8 8, 7 8, 7 7))"),
            (3, "C", "Y", None),
        ],
        "zone_id bigint, zone_name string, borough string, zone_geom string",
    )
    pts = spark.createDataFrame([("v1", 0.5, 0.5, None), ("v2", 7.5, 7.5, ["Retail"])],
                                "venue_id string, longitude double, latitude double, category_labels array<string>")
    vz = venues.venues_in_zones(pts, parse_zone_shapes(shapes))
    assert sorted((r.venue_id, r.zone_id) for r in vz.collect()) == [("v1", 1), ("v2", 2)]
    empty = {(r.zone_id, r.has_polygon) for r in venues.zones_without_venues(shapes, vz).collect()}
    assert empty == {(3, False)}
    mart = venues.zone_venue_counts(vz)
    assert venues.check_zone_key_unique(mart).count() == 0
    dup = mart.unionByName(mart.where("zone_id = 2"))
    assert [(r.zone_id, r.rows) for r in venues.check_zone_key_unique(dup).collect()] == [(2, 2)]


def test_zone_facts_keep_zones_without_trips(spark):
    mart = spark.createDataFrame(
        [(1, "A", "X", 3, 1, 0, 0, 1, 0, 0), (2, "B", "X", 1, 0, 0, 0, 0, 0, 0)],
        "zone_id bigint, zone_name string, borough string, total_venues bigint, dining_venues bigint, "
        "bar_venues bigint, office_venues bigint, retail_venues bigint, lodging_venues bigint, entertainment_venues bigint",
    )
    stats = spark.createDataFrame([(1, 10, 12.5, 14.0, 2.1, 3), (9, 4, 10.0, None, 1.0, 0)],
                                  "zone_id bigint, total_trips bigint, avg_fare double, avg_tip_pct double, "
                                  "avg_distance double, late_night_trips bigint")
    got = {r.zone_id: r for r in venues.zone_facts(mart, stats).collect()}
    assert set(got) == {1, 2}
    assert got[1].total_trips == 10 and got[2].total_trips is None and got[2].late_night_trips is None
