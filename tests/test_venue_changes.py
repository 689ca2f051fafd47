"""The monthly venue job reports what changed since the stored snapshot, and replaces it."""

import datetime as dt
import os
import tempfile

from tripzone.operators import venues
from tripzone.plans import jobs
from tripzone.session import table_path
from tripzone.sources.places import PLACE_SCHEMA, SHARD_PLACE_SCHEMA
from tripzone.sources.sinks import replace_table

BAR, SHOP = ["Dining and Drinking > Bar"], ["Retail > Bookstore"]


def place(name, longitude, closed=None):
    return (name, name, 40.6, longitude, None, None, None, None, None, closed, ["1"], BAR)


def test_changes_per_zone(spark):
    schema = "venue_id string, zone_id long, zone_name string, borough string, category_labels array<string>"
    old = [(f"bar{i}", 1, "A", "x", BAR) for i in range(50)] + [("gone", 2, "B", "x", None), ("moved", 1, "A", "x", SHOP)]
    new = [(f"bar{i}", 1, "A", "x", BAR) for i in range(1, 50)] + [("moved", 3, "C", None, SHOP), ("new", 1, "A", "x", SHOP)]
    got = venues.zone_venue_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert {tuple(r) for r in got.collect()} == {
        (1, "A", "x", 51, 1, 2, 50, "medium", "low"), (2, "B", "x", 1, 0, 1, 0, "low", None), (3, "C", None, 0, 1, 0, 1, None, "low")}


def test_job_replaces_snapshot_and_mart(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    shape = "POLYGON((-74.0 40.5, -73.9 40.5, -73.9 40.7, -74.0 40.7, -74.0 40.5))"
    spark.createDataFrame([(1, "A", "x", shape)], "zone_id long, zone_name string, borough string, zone_geom string").write.parquet(
        os.path.join(tables, "zone_shapes.parquet"))
    rows = [place("stays", -73.95), place("new", -73.96), place("closed", -73.97, dt.date(2025, 1, 1)), place("outside", -73.8)]
    spark.createDataFrame([(*r, "places_000000.parquet") for r in rows], SHARD_PLACE_SCHEMA).write.parquet(
        os.path.join(tables, "place_records.parquet"))
    earlier = spark.createDataFrame([place("stays", -73.95), place("closed", -73.97)], PLACE_SCHEMA)
    replace_table(earlier, table_path(spark, "venues/snapshot"))

    first = jobs.monthly_venue_refresh(spark, tables).collect()
    assert [tuple(r) for r in first] == [(1, "A", "x", 2, 1, 1, 2, "low", "low")]
    snapshot = spark.read.parquet(table_path(spark, "venues/snapshot"))
    assert {r.fsq_place_id for r in snapshot.collect()} == {"stays", "new", "outside"}
    assert [r.total_venues for r in spark.read.parquet(table_path(spark, "marts/dim_zone_venues")).collect()] == [2]
    again = jobs.monthly_venue_refresh(spark, tables).collect()
    assert [tuple(r) for r in again] == [(1, "A", "x", 2, 0, 0, 2, "low", "low")]
