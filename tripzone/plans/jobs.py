"""Whole jobs: layer materialization, the weekly and monthly refreshes and the row-count audit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.dates import as_date
from tripzone.operators import ingest, marts, quality, staging, venues
from tripzone.plans.search_queries import profiles_of, publish_profiles
from tripzone.plans.trip_queries import raw_trips, staged_trips
from tripzone.plans.zone_queries import parsed_zones, refresh_venue_snapshot, staged_venues, zone_mart
from tripzone.session import cut_lineage, table_path
from tripzone.sources.sinks import path_exists, replace_table

log = logging.getLogger(__name__)


def save_mart(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table whole and return it by name.

    The table's files live under the shared work root, so a new session (with
    an empty catalog) can replace a mart that an earlier one left behind.
    """
    df.write.mode("overwrite").option("path", table_path(df.sparkSession, f"catalog/{name}")).saveAsTable(name)
    return df.sparkSession.table(name)


def materialize_layers(spark: SparkSession, staged: DataFrame, zone_venues: DataFrame,
                       prefix: str = "") -> DataFrame:
    """Expose staging as a view and rebuild the marts as catalog tables.

    Returns one row per layer with its row count.  Staging stays a view, so
    it is never stored; each mart is replaced whole on every run.
    """
    staged.createOrReplaceTempView(f"{prefix}stg_yellow_tripdata")
    stg = spark.table(f"{prefix}stg_yellow_tripdata")
    built = {
        "stg_yellow_tripdata": stg,
        "daily_trip_metrics": save_mart(marts.daily_trip_metrics(stg), f"{prefix}daily_trip_metrics"),
        "zone_trip_stats": save_mart(marts.zone_trip_stats(stg), f"{prefix}zone_trip_stats"),
        "dim_zone_venues": save_mart(zone_venues, f"{prefix}dim_zone_venues"),
    }
    out = quality.row_counts(built)
    return out.select(F.col("table_name").alias("layer"), "row_count")


def materialize_trip_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view plus daily, zone and zone-venue marts as tables, with row counts."""
    return materialize_layers(spark, staged_trips(spark, tables_dir), zone_mart(spark, tables_dir))


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw trip table and the refreshed venue snapshot."""
    return quality.row_counts(
        {"raw_trips": raw_trips(spark, tables_dir), "venue_snapshot": refresh_venue_snapshot(spark, tables_dir)}
    )


def monthly_venue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the venue snapshot and the zone venue mart; report per zone which venues came and went.

    The stored snapshot is replaced last, so a run that breaks off can start
    again and still compares with the earlier one.
    """
    zones, path = parsed_zones(spark, tables_dir), table_path(spark, "venues/snapshot")
    new = cut_lineage(venues.venues_in_zones(staged_venues(spark, tables_dir), zones))
    if path_exists(spark, f"{path}/_SUCCESS"):
        old = venues.venues_in_zones(venues.stage_venues(spark.read.parquet(path)), zones)
    else:
        old = new.limit(0)
    changes = replace_table(venues.zone_venue_changes(old, new), table_path(spark, "reports/zone_venue_changes"))
    replace_table(venues.zone_venue_counts(new), table_path(spark, "marts/dim_zone_venues"))
    refresh_venue_snapshot(spark, tables_dir)
    return changes


def weekly_refresh(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    report_table: str,
    as_of=None,
    start: str = config.LOAD_START_MONTH,
    min_rows: int = config.LOADED_MONTH_MIN_ROWS,
    months: int = config.RETENTION_MONTHS,
) -> DataFrame:
    """Weekly job: load missing months, apply retention, rebuild marts, run the checks.

    The checks run after the build and report; they never stop the run.  The
    report is written as a table (replaced whole) and returned.
    """
    as_of = as_date(as_of)
    result = ingest.load_missing_months(spark, table, landing_dir, as_of, start, min_rows, months)
    log.info("load finished; fact table holds %d rows", result.fact_rows)
    raw = spark.table(table).select(*staging.RAW_COLUMNS)
    # Staged from the whole table, whose day partitions the window then prunes.
    staged = staging.stage_trips(spark.table(table), as_of, months)
    daily = save_mart(marts.daily_trip_metrics(staged), f"{report_table}_daily_trip_metrics")
    save_mart(marts.zone_trip_stats(staged), f"{report_table}_zone_trip_stats")
    report = quality.trip_quality_report(raw, as_of, months, daily)
    return save_mart(report, report_table)


def gated_vector_refresh(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    report_table: str,
    zone_venues: DataFrame,
    store: DataFrame,
    as_of=None,
) -> DataFrame:
    """Weekly run that refreshes the zone vector store only if no error-level check fails.

    After ``weekly_refresh``, ``zone_venues`` is stored as the zone venue mart
    and both zone marts are checked.  Only then does ``store`` get this run's
    profiles, as a new version; with a failed check no version is written.
    Warnings don't block.  The report of all checks is written and returned
    either way, with the outcome in ``store_refreshed``.
    """
    as_of = as_date(as_of)
    trips = weekly_refresh(spark, table, landing_dir, report_table, as_of)
    stats = spark.table(f"{report_table}_zone_trip_stats")
    mart = save_mart(zone_venues, f"{report_table}_dim_zone_venues")
    checks = trips.unionByName(quality.zone_mart_checks(stats, mart)).collect()     # 14 rows
    failed = [r.check_name for r in checks if r.status == "fail"]
    if failed:
        log.warning("vector store left as it is; failed checks: %s", ", ".join(failed))
    else:
        publish_profiles(store, profiles_of(mart, stats))
    report = spark.createDataFrame(checks, trips.schema).withColumn("store_refreshed", F.lit(not failed))
    return save_mart(report, f"{report_table}_gated")
