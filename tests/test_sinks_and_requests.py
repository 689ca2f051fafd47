"""Sinks (versions, replacement, CSV) and parsing of metric requests."""

import datetime as dt
import os
import tempfile

from tripzone.plans import metrics as M
from tripzone.sources import sinks


def test_versions_and_latest(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    assert sinks.latest_version(spark, base) is None
    sinks.write_version(spark.createDataFrame([(1,)], "x int"), base, "20250101T000000000000")
    sinks.write_version(spark.createDataFrame([(2,), (3,)], "x int"), base, "20250102T000000000000")
    latest = sinks.latest_version(spark, base)
    assert latest.endswith("v=20250102T000000000000")
    assert spark.read.parquet(latest).count() == 2
    assert spark.read.parquet(base + "/v=20250101T000000000000").count() == 1  # previous stays readable


def test_replace_table_and_csv_round_trip(spark):
    work = tempfile.mkdtemp(prefix="sinks-")
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 3, 1.25), (dt.date(2025, 2, 1), None, None)],
                               "d date, n bigint, v double")
    t = os.path.join(work, "t")
    sinks.replace_table(df, t)
    back = sinks.replace_table(df.where("n is not null"), t)
    assert back.count() == 1
    csv = os.path.join(work, "csv")
    sinks.export_csv(df, csv)
    sinks.export_csv(df, csv)
    again = spark.read.schema(df.schema).option("header", True).csv(csv)
    assert sorted(again.collect()) == sorted(df.collect())


def test_request_parsing_edge_cases(spark):
    rows = [
        (1, " total_trips , , total_trips ", " ", "", 0),
        (2, "total_trips", "trip__pickup_hour", "-", 0),
        (3, "avg_fare", "trip__pickup_hour", " - avg_fare ", 3),
        (4, "avg_fare", "", "trip__pickup_hour", 0),
    ]
    req = spark.createDataFrame([r + (dt.datetime(2025, 1, 1),) for r in rows],
                                "request_id bigint, metrics string, group_by string, order_by string, "
                                "max_rows int, requested_at timestamp")
    got = {r.request_id: r for r in M.parse_requests(req).collect()}
    assert got[1].m == ["total_trips"] and got[1].g == [] and got[1].valid
    assert not got[2].valid  # a bare '-' names nothing
    assert got[3].valid and got[3].desc and got[3].order_name == "avg_fare"
    assert not got[4].valid  # ordering by a dimension that is not grouped
