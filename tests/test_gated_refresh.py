"""The weekly run publishes a new vector store only if every error-level check passes."""

import datetime as dt
import os
import tempfile
import uuid

import pytest

from tripzone import config
from tripzone.plans import jobs
from tripzone.session import table_path
from tripzone.sources.sinks import latest_version
from tripzone.sources.trips import RAW_TRIP_SCHEMA

ZONE_VENUES = "zone_id bigint, zone_name string, borough string, total_venues bigint, " + ", ".join(
    f"{name}_venues bigint" for name, _ in config.VENUE_CATEGORY_PREFIXES)


@pytest.mark.parametrize("zones, failed", [([1, 2], []), ([1, 1, None], ["zone_venues_zone_id_not_null", "zone_venues_zone_id_unique"])])
def test_store_is_refreshed_only_without_failed_checks(spark, zones, failed):
    landing = tempfile.mkdtemp(prefix="landing-")
    start, end = dt.datetime(2025, 2, 3, 9), dt.datetime(2025, 2, 3, 10)
    trips = [(1, start, end, 1, 1.0, z, 1, 1, 5.0, 1.0, 7.0, "2025-02") for z in (1, 2)]
    spark.createDataFrame(trips, RAW_TRIP_SCHEMA).drop("source_month").write.parquet(
        os.path.join(landing, "yellow_tripdata_2025-02.parquet"))
    venues = spark.createDataFrame([(z, "Zone", "North", *[9] * 7) for z in zones], ZONE_VENUES)
    store = spark.createDataFrame([("1", "stale", "Zone", "North", [1.0]), ("01", "kept", "Zone", "North", [1.0])],
                                  "id string, document string, zone_name string, borough string, embedding array<float>")
    base = table_path(spark, "vector_store")
    before = latest_version(spark, base)
    name = f"report_{uuid.uuid4().hex[:8]}"
    report = jobs.gated_vector_refresh(spark, f"facts_{uuid.uuid4().hex[:8]}", landing, name, venues, store, dt.date(2025, 3, 10)).collect()
    assert len(report) == 14 and {r.store_refreshed for r in report} == {not failed}
    assert sorted(r.check_name for r in report if r.status == "fail") == failed
    assert spark.table(f"{name}_gated").count() == 14
    after = latest_version(spark, base)
    if failed:
        assert after == before
    else:
        documents = {r.id: r.document for r in spark.read.parquet(after).collect()}
        assert after != before and set(documents) == {"1", "2", "01"} and documents["01"] == "kept" and documents["1"] != "stale"
