"""The trip table is brought back to what the landed files hold, month by month."""

import datetime as dt
import os
import tempfile
import uuid

from tripzone.operators import ingest, reconcile
from tripzone.operators.reconcile import reconcile_trip_table
from tripzone.sources.trips import RAW_TRIP_SCHEMA

AS_OF = dt.date(2025, 6, 10)
NAN = float("nan")


def trip(month, day, total=7.0, pickup=True):
    start = dt.datetime(2025, month, day, 9)
    return (1, start if pickup else None, start, None, NAN, 5, 6, 1, 5.0, 1.0, total, f"2025-{month:02d}")


def files_by_month(spark, table):
    rows = spark.table(table).selectExpr("source_month", "_metadata.file_path as path").distinct().collect()
    return {m: {r.path for r in rows if r.source_month == m} for m in {r.source_month for r in rows}}


def test_only_unlike_months_are_reloaded(spark):
    landing, table = tempfile.mkdtemp(prefix="landing-"), f"facts_{uuid.uuid4().hex[:8]}"
    landed = {1: [trip(1, 1), trip(1, 1), trip(1, 2, None), trip(1, 3, pickup=False)], 2: [trip(2, 1), trip(2, 2)],
              3: [trip(3, 1), trip(3, 2)], 5: [trip(5, 1, NAN)]}
    for month, rows in landed.items():
        (spark.createDataFrame(rows, RAW_TRIP_SCHEMA).drop("source_month")
         .write.parquet(os.path.join(landing, f"yellow_tripdata_2025-{month:02d}.parquet")))
    old = (*trip(1, 1)[:1], dt.datetime(2023, 1, 1), *trip(1, 1)[2:])
    stored = landed[1] + [old] + 2 * landed[2] + [trip(3, 1), trip(3, 2, 8.0)] + [trip(4, 1)] + landed[5]
    ingest.append_all(spark, table, spark.createDataFrame(stored, RAW_TRIP_SCHEMA))
    before = files_by_month(spark, table)

    got = {r.source_month: tuple(r)[1:] for r in reconcile_trip_table(spark, table, landing, AS_OF).collect()}
    assert got == {"2025-01": (4, 4, 0, 0, False), "2025-02": (2, 4, 0, 2, True), "2025-03": (2, 2, 1, 1, True),
                   "2025-04": (0, 1, 0, 1, True), "2025-05": (1, 1, 0, 0, False)}
    after = files_by_month(spark, table)
    assert after["2025-01"] < before["2025-01"] and after["2025-05"] == before["2025-05"]     # January lost its expired day
    rows = sorted(map(str, (tuple(r) for r in spark.table(table).select(RAW_TRIP_SCHEMA.names).collect())))
    assert rows == sorted(str(r) for month in landed.values() for r in month)
    again = reconcile_trip_table(spark, table, landing, AS_OF).collect()
    assert len(again) == 4 and not any(r.reloaded or r.missing_rows or r.extra_rows for r in again)


def test_tasks_that_compare_rows_do_not_grow_with_the_months(spark, monkeypatch):
    landed = spark.createDataFrame([trip(1, 1 + i % 28, float(i)) for i in range(300)] + [trip(2, 1, -0.0), trip(2, 1, NAN)], RAW_TRIP_SCHEMA)
    stored = spark.createDataFrame([trip(1, 1 + i % 28, float(i)) for i in range(1, 300)] + [trip(2, 1, 0.0), trip(2, 1, NAN), trip(2, 1, NAN)], RAW_TRIP_SCHEMA)
    monkeypatch.setattr(reconcile, "ROWS_PER_TASK", 10)
    assert reconcile._surplus(landed, stored, 604).rdd.getNumPartitions() == 61
    assert reconcile._differences(landed, stored, 604) == {"2025-01": (1, 0), "2025-02": (0, 1)}
