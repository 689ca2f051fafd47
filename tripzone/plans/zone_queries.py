"""Named venue and zone queries over a folder of landed tables.

Venues come from ``place_records`` (global shards), zone polygons from
``zone_shapes``.  The zone venue mart built here feeds the zone dimensions of
the metrics and the zone profiles.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone.operators import listings
from tripzone.operators import venues as V
from tripzone.plans.trip_queries import staged_trips
from tripzone.session import maybe_broadcast, new_work_dir, read_table, table_path
from tripzone.sources.places import typed_places
from tripzone.sources.sinks import replace_table
from tripzone.sources.zones import parse_zone_shapes as parse_wkt

log = logging.getLogger(__name__)


def city_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open places inside the city box from every shard (all slices together)."""
    return typed_places(V.open_places_in_bbox(read_table(spark, tables_dir, "place_records")))


def venue_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated city venues of all shards (before staging)."""
    return V.consolidate_slices(city_places(spark, tables_dir))


def staged_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named, located city venues with point and primary category."""
    return V.stage_venues(venue_snapshot(spark, tables_dir))


def parsed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows with their WKT parsed into rings."""
    return parse_wkt(read_table(spark, tables_dir, "zone_shapes"))


def venue_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spatial join of staged venues to zone rows."""
    return V.venues_in_zones(staged_venues(spark, tables_dir), parsed_zones(spark, tables_dir))


def zone_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone venue mart computed from the spatial join (not stored)."""
    return V.zone_venue_counts(venue_zones(spark, tables_dir))


def stored_zone_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone venue mart built and stored as a table, then read back.

    Later steps join it to trips and check its size; reading the stored
    table keeps the spatial join from running again for each of them.
    """
    return replace_table(zone_mart(spark, tables_dir), new_work_dir(spark, "dim_zone_venues"))


def zone_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightlife tier per zone of the stored zone venue mart."""
    return V.zone_nightlife_tiers(stored_zone_mart(spark, tables_dir))


# Open places in the inclusive city box.
CITY_PLACES_FILTER_SQL = """
latitude BETWEEN 40.49 AND 40.92 AND longitude BETWEEN -74.27 AND -73.68 AND date_closed IS NULL
"""

REFRESH_VENUE_SNAPSHOT_SQL = f"""
SELECT fsq_place_id, name, latitude, longitude, address, locality, region, postcode, date_refreshed,
       date_closed, fsq_category_ids, fsq_category_labels
FROM place_records WHERE {CITY_PLACES_FILTER_SQL}
"""


def refresh_venue_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate all shard slices into one dataset and replace the venue snapshot."""
    consolidated = replace_table(
        city_places(spark, tables_dir).hint("rebalance"), table_path(spark, "venues/consolidated")
    )
    snapshot = replace_table(V.consolidate_slices(consolidated), table_path(spark, "venues/snapshot"))
    log.info("venue snapshot holds %d rows", snapshot.count())
    return snapshot


STAGE_VENUES_SQL = f"""
SELECT fsq_place_id AS venue_id, name AS venue_name, latitude, longitude,
       {{'x': longitude, 'y': latitude}} AS venue_point, postcode, locality,
       fsq_category_labels AS category_labels,
       split_part(fsq_category_labels[1], ' > ', 1) AS primary_category
FROM ({REFRESH_VENUE_SNAPSHOT_SQL}) s
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND name IS NOT NULL
"""


def stage_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named, located venues with point and primary category."""
    return staged_venues(spark, tables_dir)


VENUE_PRIMARY_CATEGORY_COUNTS_SQL = f"""
SELECT primary_category, count(*) AS venues FROM ({STAGE_VENUES_SQL}) v GROUP BY 1
"""


def venue_primary_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged venues per primary category."""
    return V.venue_primary_category_counts(staged_venues(spark, tables_dir))


def canonical_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged venue's smallest id among the listings of the same venue, and their number."""
    return listings.canonical_venues(staged_venues(spark, tables_dir))


def _flag_sql(prefix: str) -> str:
    return f"coalesce(len(list_filter(category_labels, lambda l: starts_with(l, '{prefix}'))) > 0, false)"


FLAG_VENUE_CATEGORIES_SQL = f"""
SELECT venue_id,
       {_flag_sql('Dining and Drinking')} AS is_dining,
       {_flag_sql('Dining and Drinking > Bar')} AS is_bar,
       {_flag_sql('Business and Professional Services > Office')} AS is_office,
       {_flag_sql('Retail')} AS is_retail,
       {_flag_sql('Travel and Transportation > Lodging')} AS is_lodging,
       {_flag_sql('Arts and Entertainment')} AS is_entertainment
FROM ({STAGE_VENUES_SQL}) v
"""


def flag_venue_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six category flags per staged venue."""
    return V.flag_venue_categories(staged_venues(spark, tables_dir))


STAGE_ZONES_SQL = """
SELECT CAST(zone_id AS BIGINT) AS zone_id, zone_name, borough, zone_geom FROM zone_shapes
"""


def stage_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows with a 64-bit id, text unchanged."""
    return V.stage_zones(read_table(spark, tables_dir, "zone_shapes"))


PARSE_ZONE_SHAPES_SQL = r"""
SELECT CAST(zone_id AS BIGINT) AS zone_id, zone_name, borough,
  CASE WHEN zone_geom IS NULL THEN NULL ELSE
  list_transform(
    list_filter(regexp_extract_all(zone_geom, '\(([^()]*)\)', 1), lambda r: trim(r) <> ''),
    lambda r: list_transform(regexp_split_to_array(trim(r), '\s*,\s*'),
         lambda p: {'x': CAST(regexp_split_to_array(trim(p), '\s+')[1] AS DOUBLE),
               'y': CAST(regexp_split_to_array(trim(p), '\s+')[2] AS DOUBLE)})) END AS rings
FROM zone_shapes
"""


def parse_zone_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone polygons parsed from WKT into rings of (x, y) points."""
    return parsed_zones(spark, tables_dir)


def venues_in_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (venue, zone row) pair whose polygon contains the venue."""
    return venue_zones(spark, tables_dir)


def venues_outside_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged venues in no zone polygon."""
    return V.venues_outside_zones(staged_venues(spark, tables_dir), parsed_zones(spark, tables_dir))


def zones_without_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones that contain no staged venue, with whether they have a polygon."""
    return V.zones_without_venues(read_table(spark, tables_dir, "zone_shapes"), venue_zones(spark, tables_dir))


def zone_venue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone venue mart, written as a table (replacing the previous one)."""
    return replace_table(zone_mart(spark, tables_dir), table_path(spark, "marts/dim_zone_venues"))


def zone_nightlife_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightlife tier of each mart zone from its bar count."""
    return zone_tiers(spark, tables_dir)


def check_zone_key_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids carried by more than one mart row (empty is a pass)."""
    return V.check_zone_key_unique(zone_mart(spark, tables_dir))


def trips_in_unknown_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips per pickup zone id that has no mart row (null id included)."""
    mart_ids = stored_zone_mart(spark, tables_dir).select(F.col("zone_id").alias("_zid")).distinct()
    staged = staged_trips(spark, tables_dir)
    unmatched = staged.join(
        maybe_broadcast(mart_ids), staged["pickup_zone_id"] == mart_ids["_zid"], "left_anti"
    )
    return unmatched.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("trips"))


def zone_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone venue mart left-joined with per-zone trip statistics."""
    from tripzone.operators.marts import zone_trip_stats

    return V.zone_facts(zone_mart(spark, tables_dir), zone_trip_stats(staged_trips(spark, tables_dir)))


def zone_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered descriptive tags per zone."""
    from tripzone.operators.profiles import zone_tags as tags

    return tags(zone_facts(spark, tables_dir))


def zone_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English text profile per zone."""
    from tripzone.operators.profiles import zone_profiles as profiles

    return profiles(zone_facts(spark, tables_dir))
