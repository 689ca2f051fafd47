"""The command line lists and runs named queries."""

import os
import tempfile

import pytest

from frames import data_dir
from tripzone import cli


def test_named_queries_take_spark_and_tables():
    names = cli.named_queries()
    for n in ("daily_trip_metrics", "answer_metric_requests", "venues_in_zones", "search_zone_profiles",
              "materialize_trip_layers"):
        assert n in names


def test_run_writes_csv(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "od")
    cli.main(["run", "zone_od_matrix", "--tables", data_dir("sf0.001"), "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["pickup_zone_id", "dropoff_zone_id", "trips", "total_fares", "total_distance"]
    assert back.count() > 0


def ask(spark, *args):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "answer")
    cli.main(["metrics", *args, "--tables", data_dir("sf0.001"), "--out", out])
    return spark.read.parquet(out).collect()


def test_metric_request(spark, monkeypatch):
    monkeypatch.setenv("TRIPZONE_AS_OF", "2025-12-10")
    by_day = {r.metric_time__day.isoformat(): r.total_trips for r in ask(spark, "total_trips", "--group-by", "metric_time__day")}
    in_march = sum(n for day, n in by_day.items() if "2025-03-02" <= day <= "2025-03-20")
    assert ask(spark, "total_trips", "--from", "2025-03-02", "--to", "2025-03-20")[0].total_trips == in_march > 0
    assert ask(spark, "total_trips", "--as-of", "2020-01-01")[0].total_trips is None
    with pytest.raises(SystemExit):
        ask(spark, "median_fare")


def test_extract_places(spark):
    work = tempfile.mkdtemp(prefix="cli-")
    spark.sql("select 'a' as fsq_place_id, 40.6D as latitude, -74.0D as longitude").write.parquet(f"{work}/landing/places_000000.parquet")
    for rows in (1, 0):
        cli.main(["extract-places", "--landing", f"{work}/landing", "--slices", f"{work}/slices", "--out", f"{work}/out"])
        assert spark.read.parquet(f"{work}/out").count() == rows
