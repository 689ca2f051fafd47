"""Physical-plan checks: pruning, pushdown, no needless joins or shuffles."""

import datetime as dt
import uuid

from frames import data_dir
from tripzone.operators import ingest, staging, venues
from tripzone.plans import metrics as M
from tripzone.plans import trip_queries as TQ
from tripzone.session import read_table


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_prunes_fact_table_partitions(spark):
    table = f"facts_{uuid.uuid4().hex[:10]}"
    ingest.append_all(spark, table, TQ.raw_trips(spark, data_dir("sf0.001")))
    staged = staging.stage_trips(spark.table(table), dt.date(2025, 12, 10))
    text = staged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert "pickup_date#" in text and ">= 2024-12-01" in text


def test_place_filters_reach_the_scan(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        places = read_table(spark, data_dir("sf0.001"), "place_records")
        text = venues.open_places_in_bbox(places).select("fsq_place_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    for f in ("GreaterThanOrEqual(latitude,40.49)", "LessThanOrEqual(latitude,40.92)",
              "GreaterThanOrEqual(longitude,-74.27)", "LessThanOrEqual(longitude,-73.68)", "IsNull(date_closed)"):
        assert f in text
    assert "ReadSchema: struct<fsq_place_id:string,latitude:double,longitude:double,date_closed:date>" in text


def test_requests_without_zone_dimensions_do_not_join(spark):
    staged = TQ.staged_trips(spark, data_dir("sf0.001"))
    tiers = spark.createDataFrame([(1, "a", "b", 1, "low")],
                                  "zone_id bigint, zone_name string, borough string, bar_venues bigint, nightlife_tier string")
    plain = plan_of(M.query_metrics(staged, tiers, "total_trips,avg_fare", "trip__payment_type,metric_time__month"))
    assert "Join" not in plain
    zoned = plan_of(M.query_metrics(staged, tiers, "total_trips", "pickup_zone__borough"))
    assert "BroadcastHashJoin" in zoned


def test_marts_aggregate_before_the_shuffle(spark):
    from tripzone.operators import marts

    staged = TQ.staged_trips(spark, data_dir("sf0.001"))
    text = plan_of(marts.zone_trip_stats(staged))
    assert "partial_sum" in text or "partial_count" in text


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark):
    rows = spark.createDataFrame([("a", 1, 0.5), ("a", 1, 0.5), ("a", None, 0.5), ("b", 1, 0.5)],
                                 "source_file string, id int, fare double")
    counted = ingest.exact_duplicate_trips(rows)
    assert "LeftSemi" in plan_of(counted)
    assert {tuple(r) for r in counted.collect()} == {("a", 3, 2, 1), ("b", 1, 1, 0)}
