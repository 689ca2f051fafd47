"""Incremental loading, retention, the place extract and the streaming jobs."""

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from tripzone.operators import ingest, venues
from tripzone.sources import places
from tripzone.sources.trips import RAW_TRIP_SCHEMA, read_trip_files
from tripzone.streaming import trips as ST


def _raw(spark, rows):
    """Rows as (pickup, source_month)."""
    return spark.createDataFrame(
        [(1, p, p, 1, 1.0, 1, 1, 1, 1.0, 0.0, 1.0, m) for p, m in rows], RAW_TRIP_SCHEMA
    )


def _table():
    return f"facts_{uuid.uuid4().hex[:10]}"


def test_census_threshold_and_missing_table(spark):
    rows = [(dt.datetime(2025, 1, 1 + i % 28), "2025-01") for i in range(1000)]
    rows += [(dt.datetime(2025, 2, 1 + i % 28), "2025-02") for i in range(999)]
    rows += [(None, "2025-02")]
    got = {r.month: r.trips for r in ingest.loaded_months(_raw(spark, rows), 1000).collect()}
    assert got == {"2025-01": 1000}
    assert ingest.trip_month_census(spark, _table()).count() == 0


def test_pending_months(spark):
    census = spark.createDataFrame([("2025-01", 5000)], "month string, trips bigint")
    got = [r.month for r in ingest.pending_months(census, dt.date(2025, 3, 15), "2024-11", 12).orderBy("month").collect()]
    assert got == ["2024-11", "2024-12", "2025-02", "2025-03"]
    assert ingest.pending_months(census, dt.date(2025, 3, 15), "2025-04", 12).count() == 0
    assert ingest.candidate_months(dt.date(2025, 12, 10), "2025-01", 12)[-1] == "2025-12"


def test_reload_replaces_only_its_own_rows(spark):
    table = _table()
    jan = [(dt.datetime(2025, 1, 31, 10), "2025-01"), (dt.datetime(2025, 1, 15), "2025-01")]
    feb = [(dt.datetime(2025, 2, 3), "2025-02"), (dt.datetime(2025, 1, 31, 23), "2025-02")]  # one stray
    ingest.append_all(spark, table, _raw(spark, jan))
    for _ in range(2):
        ingest.append_file(spark, table, _raw(spark, feb), "2025-02")
    got = sorted((r.source_month, r.tpep_pickup_datetime) for r in spark.table(table).collect())
    assert got == sorted((m, p) for p, m in jan + feb)


def test_retention_drops_expired_days_only(spark):
    table = _table()
    cutoff = dt.datetime(2024, 12, 1)
    rows = [
        (cutoff, "2024-12"),
        (cutoff - dt.timedelta(microseconds=1), "2024-12"),
        (None, "2024-12"),
        (dt.datetime(2088, 1, 1), "2025-01"),
        (dt.datetime(2002, 5, 5), "2025-01"),
    ]
    ingest.append_all(spark, table, _raw(spark, rows))
    dropped = ingest.apply_retention(spark, table, dt.date(2025, 12, 10), 12)
    assert dropped == 2
    left = sorted(str(r.tpep_pickup_datetime) for r in spark.table(table).collect())
    assert left == sorted([str(cutoff), "None", str(dt.datetime(2088, 1, 1))])


def test_load_missing_months_is_idempotent(spark):
    table = _table()
    landing = tempfile.mkdtemp(prefix="landing-")
    full = [(dt.datetime(2025, 11, 1 + i % 28), "2025-11") for i in range(1200)]
    thin = [(dt.datetime(2025, 12, 2), "2025-12")]
    for month, rows in (("2025-11", full), ("2025-12", thin)):
        _raw(spark, rows).drop("source_month").write.parquet(os.path.join(landing, f"yellow_tripdata_{month}.parquet"))
    first = {r.month: (r.status, r.rows_appended) for r in
             ingest.load_missing_months(spark, table, landing, dt.date(2025, 12, 10), "2025-10", 1000, 12).status.collect()}
    assert first == {"2025-10": ("unavailable", 0), "2025-11": ("loaded", 1200), "2025-12": ("loaded", 1)}
    second = {r.month: r.status for r in
              ingest.load_missing_months(spark, table, landing, dt.date(2025, 12, 10), "2025-10", 1000, 12).status.collect()}
    assert second["2025-11"] == "already_loaded"
    assert spark.table(table).count() == 1201  # the thin month is reloaded, not duplicated


def _land_places(spark, landing, shard, rows, **columns):
    frame = spark.createDataFrame([(i, "n", lat, -74.0, None) for i, lat in rows],
                                  "fsq_place_id string, name string, latitude double, longitude double, date_closed date")
    frame.withColumns({c: F.lit(v) for c, v in columns.items()}).write.parquet(os.path.join(landing, shard))


def test_place_files_are_read_by_name(spark):
    landing = tempfile.mkdtemp(prefix="places-")
    _land_places(spark, landing, "places_000000.parquet", [("a", 40.6), ("a", None)], tel="1", postcode="10001")
    _land_places(spark, landing, "places_000001.parquet", [])
    with open(os.path.join(landing, "places_000002.parquet"), "w") as f:
        f.write("not a place file")     # must not be opened
    rows = places.read_place_files(spark, landing, ["places_000000.parquet", "places_000001.parquet"])
    assert rows.schema.simpleString() == places.SHARD_PLACE_SCHEMA.simpleString()
    assert sorted((r.latitude or 0, r.postcode, r.source_file) for r in rows.collect()) == [
        (0, "10001", "places_000000.parquet"), (40.6, "10001", "places_000000.parquet")]
    assert places.read_place_files(spark, landing + "/none").count() == 0


def test_extract_opens_pending_shards_only_and_resumes(spark):
    landing, out = tempfile.mkdtemp(prefix="places-"), tempfile.mkdtemp(prefix="extract-")
    with open(os.path.join(landing, "places_000000.parquet"), "w") as f:
        f.write("finished elsewhere, must not be opened")
    finished = spark.createDataFrame([("places_000000.parquet",)] * 2, "source_file string")
    _land_places(spark, landing, "places_000001.parquet", [("far", 10.0)])
    first = venues.extract_city_places(spark, landing, finished, out, shards_at_once=1)
    assert (first.pending_shards, first.rows_kept, first.kept.count()) == (1, 0, 0)
    _land_places(spark, landing, "places_000002.parquet", [("b", 40.6), ("b", 40.6), ("c", None)])
    _land_places(spark, landing, "places_000003.parquet", [])
    _land_places(spark, landing, "places_000004.parquet", [("d", 40.7)])
    second = venues.extract_city_places(spark, landing, finished, out, shards_at_once=2)
    assert (second.pending_shards, second.rows_kept) == (3, 3)
    assert sorted(r.fsq_place_id for r in second.kept.collect()) == ["b", "b", "d"]
    slices = {n for n in os.listdir(os.path.join(out, "slices")) if n.startswith("source_file=")}
    assert slices == {f"source_file=places_00000{i}.parquet" for i in range(1, 5)}
    before = {(d, f) for d, _, files in os.walk(out) for f in files}
    again = venues.extract_city_places(spark, landing, finished, out)
    assert (again.pending_shards, again.rows_kept, again.kept.count()) == (0, 0, 0)
    assert {(d, f) for d, _, files in os.walk(out) for f in files} == before


def test_trip_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    a = [(dt.datetime(2025, 3, 1, 10), "2025-03"), (dt.datetime(2025, 3, 1, 10), "2025-03")]
    b = [(dt.datetime(2025, 3, 1, 11), "2025-04"), (dt.datetime(2025, 4, 2), "2025-04")]

    def frame(rows):
        return (
            _raw(spark, rows)
            .drop("source_month")
            .withColumns({c: F.col(c).cast("int") for c in ("VendorID", "PULocationID", "DOLocationID")})
            .withColumn("passenger_count", F.col("passenger_count").cast("double"))
        )

    frame(a).write.parquet(os.path.join(landing, "yellow_tripdata_2025-03.parquet"))
    ST.stream_trip_ingest(spark, landing, os.path.join(work, "fact"), os.path.join(work, "ck1"))
    ST.stream_daily_trip_metrics(spark, landing, os.path.join(work, "daily"), os.path.join(work, "ck2"))
    frame(b).write.parquet(os.path.join(landing, "yellow_tripdata_2025-04.parquet"))
    fact = ST.stream_trip_ingest(spark, landing, os.path.join(work, "fact"), os.path.join(work, "ck1"))
    daily = ST.stream_daily_trip_metrics(spark, landing, os.path.join(work, "daily"), os.path.join(work, "ck2"))
    assert fact.count() == 4
    assert sorted(r.source_month for r in fact.collect()) == ["2025-03", "2025-03", "2025-04", "2025-04"]
    got = {r.trip_date.isoformat(): r.total_trips for r in daily.collect()}
    assert got == {"2025-03-01": 3, "2025-04-02": 1}  # the late row updated its own day
    again = ST.stream_trip_ingest(spark, landing, os.path.join(work, "fact"), os.path.join(work, "ck1"))
    assert again.count() == 4


def test_read_trip_files_absorbs_schema_drift(spark):
    landing = tempfile.mkdtemp(prefix="drift-")
    t = dt.datetime(2025, 1, 5, 9)
    a = spark.createDataFrame(
        [(1, t, t, 2.0, 1.5, 10, 20, 1, 9.5, 1.0, 12.0, 0.75)],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, payment_type bigint, "
        "fare_amount double, tip_amount double, total_amount double, cbd_congestion_fee double",
    )
    b = spark.createDataFrame(
        [(2, t, t, 3, 2.5, 11, 21, 2, 8.0, 0.0, 9.0)],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, PULocationID bigint, DOLocationID bigint, "
        "payment_type int, fare_amount double, tip_amount double, total_amount double",
    )
    pa = os.path.join(landing, "yellow_tripdata_2025-01.parquet")
    pb = os.path.join(landing, "yellow_tripdata_2025-02.parquet")
    a.write.parquet(pa)
    b.write.parquet(pb)
    got = read_trip_files(spark, [pa, pb])
    assert got.schema == RAW_TRIP_SCHEMA
    rows = sorted(got.collect(), key=lambda r: r.VendorID)
    assert [(r.passenger_count, r.source_month) for r in rows] == [(2, "2025-01"), (3, "2025-02")]


def test_exact_duplicates_follow_grouping_equality(spark):
    df = spark.createDataFrame(
        [("f1", -0.0, None), ("f1", 0.0, None), ("f1", float("nan"), 1), ("f1", float("nan"), 1),
         ("f1", 2.5, 1), ("f2", 2.5, 1)],
        "source_file string, x double, y int",
    )
    got = {r.source_file: (r.rows, r.distinct_rows, r.extra_copies) for r in ingest.exact_duplicate_trips(df).collect()}
    want = {r.source_file: (r.rows, r.d, r.rows - r.d) for r in
            df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct(F.struct("x", "y")).alias("d")).collect()}
    assert got == want == {"f1": (5, 3, 2), "f2": (1, 1, 0)}


def test_ids_of_either_width_stream_into_one_table(spark):
    work = tempfile.mkdtemp(prefix="stream-width-")
    for month, kind in (("2025-03", "int"), ("2025-04", "bigint")):
        (_raw(spark, [(dt.datetime(2025, 3, 1), month)]).drop("source_month")
         .withColumns({c: F.col(c).cast(kind) for c in ("VendorID", "PULocationID", "DOLocationID", "payment_type")})
         .withColumn("passenger_count", F.col("passenger_count").cast("double"))
         .write.parquet(f"{work}/landing/yellow_tripdata_{month}.parquet"))
    fact = ST.stream_trip_ingest(spark, f"{work}/landing", f"{work}/fact", f"{work}/ck")
    assert sorted((r.source_month, r.PULocationID) for r in fact.collect()) == [("2025-03", 1), ("2025-04", 1)]


def test_stream_can_keep_running_on_a_trigger(spark):
    work = tempfile.mkdtemp(prefix="stream-live-")
    landing = os.path.join(work, "landing")
    rows = [(dt.datetime(2025, 3, 1, 10), "2025-03")]
    (
        _raw(spark, rows).drop("source_month")
        .withColumns({c: F.col(c).cast("int") for c in ("VendorID", "PULocationID", "DOLocationID")})
        .withColumn("passenger_count", F.col("passenger_count").cast("double"))
        .write.parquet(os.path.join(landing, "yellow_tripdata_2025-03.parquet"))
    )
    raw = ST.trip_file_stream(spark, landing)
    writer = raw.writeStream.format("parquet").option("path", os.path.join(work, "out"))
    q = ST.run_stream(writer, os.path.join(work, "ck"), every="1 second")
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert spark.read.parquet(os.path.join(work, "out")).count() == 1
