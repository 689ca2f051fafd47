"""City venues: shard extract, snapshot, staging and the zone venue mart."""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.categories import category_flags, primary_category
from tripzone.operators.spatial import points_in_polygons, points_outside_polygons
from tripzone.sources.places import PLACE_COLUMNS, PLACE_SCHEMA, SHARD_PLACE_SCHEMA, landed_shards, read_place_files
from tripzone.sources.sinks import entry_names, path_exists

log = logging.getLogger(__name__)

# The extract's own list of finished shards.
MANIFEST_SCHEMA = "source_file string, finished_at timestamp_ntz, rows_written bigint"


def open_places_in_bbox(places: DataFrame, bbox: dict = config.CITY_BBOX) -> DataFrame:
    """Open places (no closing date) inside the inclusive city box.

    Written on bare columns so the predicates are pushed into the Parquet scan.
    Null coordinates fail the test.
    """
    return places.where(
        F.col("latitude").between(bbox["lat_min"], bbox["lat_max"])
        & F.col("longitude").between(bbox["lon_min"], bbox["lon_max"])
        & F.col("date_closed").isNull()
    )


@dataclass
class ExtractResult:
    kept: DataFrame
    pending_shards: int
    rows_kept: int


def extract_city_places(
    spark: SparkSession,
    landing_dir: str,
    finished: DataFrame | None,
    out_dir: str,
    bbox: dict = config.CITY_BBOX,
    shards_at_once: int = 32,
) -> ExtractResult:
    """Resumable extract of open city places from the landed shards that are not finished yet.

    ``finished`` lists shards done elsewhere by ``source_file``, any number of
    times; shards finished here are listed in ``{out_dir}/_manifest``.  Only
    pending shards are opened, some at a time.  Each gets one slice,
    ``{out_dir}/slices/source_file=NAME``, even if it holds no row to keep, and is
    listed as finished once its slice is written.  So an interrupted run goes on
    where it stopped, and a run after completion writes nothing.
    """
    manifest, slices = f"{out_dir}/_manifest", f"{out_dir}/slices"
    # One short name per shard file; the rows themselves never reach the driver.
    done = {r.source_file for r in finished.select("source_file").distinct().collect()} if finished is not None else set()
    if path_exists(spark, manifest):
        done |= {r.source_file for r in spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).select("source_file").collect()}
    pending = [name for name in landed_shards(spark, landing_dir) if name not in done]
    written = spark.read.schema(SHARD_PLACE_SCHEMA)
    rows = 0
    for i in range(0, len(pending), shards_at_once):
        names = pending[i:i + shards_at_once]
        (open_places_in_bbox(read_place_files(spark, landing_dir, names), bbox)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(slices))
        filled = set(entry_names(spark, slices))
        for name in names:
            if f"source_file={name}" not in filled:
                spark.createDataFrame([], PLACE_SCHEMA).write.parquet(f"{slices}/source_file={name}")
        counts = dict(written.parquet(slices).where(F.col("source_file").isin(names)).groupBy("source_file").count().collect())
        now = _dt.datetime.now()
        (spark.createDataFrame([(n, now, counts.get(n, 0)) for n in names], MANIFEST_SCHEMA)
         .coalesce(1).write.mode("append").parquet(manifest))
        rows += sum(counts.values())
    kept = written.parquet(slices).where(F.col("source_file").isin(pending)) if pending else spark.createDataFrame([], SHARD_PLACE_SCHEMA)
    log.info("extract kept %d rows from %d pending shards", rows, len(pending))
    return ExtractResult(kept, len(pending), rows)


def consolidate_slices(places_kept: DataFrame) -> DataFrame:
    """All shard slices as one venue dataset (duplicates kept), without the shard column."""
    return places_kept.select(*[c for c, _ in PLACE_COLUMNS])


def stage_venues(snapshot: DataFrame) -> DataFrame:
    """Named, located venues with their point and primary category."""
    return snapshot.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("name").isNotNull()
    ).select(
        F.col("fsq_place_id").alias("venue_id"),
        F.col("name").alias("venue_name"),
        "latitude",
        "longitude",
        F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")).alias("venue_point"),
        "postcode",
        "locality",
        F.col("fsq_category_labels").alias("category_labels"),
        primary_category(F.col("fsq_category_labels")).alias("primary_category"),
    )


def venue_primary_category_counts(staged_venues: DataFrame) -> DataFrame:
    return staged_venues.groupBy("primary_category").agg(F.count(F.lit(1)).alias("venues"))


def stage_zones(zone_shapes: DataFrame) -> DataFrame:
    """Zone rows with a 64-bit id; text copied unchanged."""
    return zone_shapes.select(
        F.col("zone_id").cast("bigint").alias("zone_id"), "zone_name", "borough", "zone_geom"
    )


def venues_in_zones(staged_venues: DataFrame, parsed_zones: DataFrame,
                    cell_deg: float = config.SPATIAL_CELL_DEG) -> DataFrame:
    """One row per (venue, zone row) containing the venue's point."""
    return points_in_polygons(
        staged_venues.select("venue_id", "longitude", "latitude", "category_labels"),
        parsed_zones,
        cell_deg,
    ).select("venue_id", "zone_id", "zone_name", "borough", "category_labels")


def flag_venue_categories(staged_venues: DataFrame, prefixes=config.VENUE_CATEGORY_PREFIXES) -> DataFrame:
    """Each staged venue with one boolean flag per category prefix."""
    return staged_venues.select("venue_id", *category_flags(F.col("category_labels"), prefixes))


def zone_venue_counts(venue_zones: DataFrame, prefixes=config.VENUE_CATEGORY_PREFIXES) -> DataFrame:
    """Zone venue mart: venues per (zone_id, zone_name, borough), total and per category.

    Flags are computed on the joined row's own labels, so no second join to
    the venue table is needed.
    """
    flagged = venue_zones.select(
        "zone_id", "zone_name", "borough", *category_flags(F.col("category_labels"), prefixes)
    )
    return flagged.groupBy("zone_id", "zone_name", "borough").agg(
        F.count(F.lit(1)).alias("total_venues"),
        *[F.count_if(F.col(f"is_{name}")).cast("bigint").alias(f"{name}_venues") for name, _ in prefixes],
    )


def nightlife_tier(bars):
    return (
        F.when(bars >= config.NIGHTLIFE_HIGH_BARS, F.lit("high"))
        .when(bars >= config.NIGHTLIFE_MEDIUM_BARS, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def zone_nightlife_tiers(mart: DataFrame) -> DataFrame:
    return mart.select("zone_id", "zone_name", "borough", "bar_venues",
                       nightlife_tier(F.col("bar_venues")).alias("nightlife_tier"))


def zone_venue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per zone, how many venues came and went between two sets of ``venues_in_zones`` rows.

    The nightlife tier on either side is null where the zone had no venue.
    """
    zone = ["zone_id", "zone_name", "borough"]
    bar = category_flags(F.col("category_labels"), [p for p in config.VENUE_CATEGORY_PREFIXES if p[0] == "bar"])[0]
    sides = reduce(DataFrame.union, [
        rows.select(*zone, "venue_id", F.lit(new).alias("new"), bar.alias("is_bar")) for rows, new in ((before, False), (after, True))])
    venues = sides.groupBy(*zone, "venue_id").agg(
        F.count_if(~F.col("new")).alias("old_rows"), F.count_if("new").alias("new_rows"),
        F.count_if(F.col("is_bar") & ~F.col("new")).alias("old_bars"), F.count_if(F.col("is_bar") & F.col("new")).alias("new_bars"))
    counts = venues.groupBy(*zone).agg(
        F.sum("old_rows").alias("venues_before"),
        F.sum(F.when(F.col("old_rows") == 0, F.col("new_rows")).otherwise(0)).alias("venues_added"),
        F.sum(F.when(F.col("new_rows") == 0, F.col("old_rows")).otherwise(0)).alias("venues_removed"),
        F.sum("new_rows").alias("venues_after"), F.sum("old_bars").alias("old_bars"), F.sum("new_bars").alias("new_bars"))
    return counts.select(
        *zone, "venues_before", "venues_added", "venues_removed", "venues_after",
        F.when(F.col("venues_before") > 0, nightlife_tier(F.col("old_bars"))).alias("tier_before"),
        F.when(F.col("venues_after") > 0, nightlife_tier(F.col("new_bars"))).alias("tier_after"))


def venues_outside_zones(staged_venues: DataFrame, parsed_zones: DataFrame,
                         cell_deg: float = config.SPATIAL_CELL_DEG) -> DataFrame:
    """Staged venues contained in no zone polygon (an anti join; the venues are not shuffled)."""
    return points_outside_polygons(
        staged_venues.select("venue_id", "latitude", "longitude"), parsed_zones, cell_deg
    ).select("venue_id", "latitude", "longitude")


def zones_without_venues(zone_shapes: DataFrame, venue_zones: DataFrame) -> DataFrame:
    """Distinct zones whose id matched no venue, with whether any row has a polygon."""
    has_poly = zone_shapes.groupBy(F.col("zone_id").cast("bigint").alias("zone_id")).agg(
        F.max(F.col("zone_geom").isNotNull()).alias("has_polygon")
    )
    zones = stage_zones(zone_shapes).select("zone_id", "zone_name", "borough").distinct()
    matched = venue_zones.select("zone_id").distinct()
    return (
        zones.join(matched, "zone_id", "left_anti")
        .join(has_poly, "zone_id")
        .select("zone_id", "zone_name", "borough", "has_polygon")
    )


def check_zone_key_unique(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def zone_facts(mart: DataFrame, zone_stats: DataFrame) -> DataFrame:
    """The zone venue mart left-joined with per-zone trip statistics on zone_id.

    Both sides are small aggregates; adaptive execution turns the join into a
    broadcast from their runtime sizes.
    """
    stats = zone_stats.select("zone_id", "total_trips", "avg_fare", "avg_tip_pct", "avg_distance",
                              "late_night_trips")
    return mart.join(stats, "zone_id", "left").select(
        "zone_id", "zone_name", "borough", "total_venues",
        *[f"{name}_venues" for name, _ in config.VENUE_CATEGORY_PREFIXES],
        "total_trips", "avg_fare", "avg_tip_pct", "avg_distance", "late_night_trips",
    )
