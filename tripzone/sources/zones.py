"""Zone polygons as landed: id, name, borough and WKT geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.functions.geometry import wkt_rings


def parse_zone_shapes(zone_shapes: DataFrame) -> DataFrame:
    """One row per zone row with its WKT parsed into rings of (x, y) points."""
    return zone_shapes.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        "zone_name",
        "borough",
        wkt_rings(F.col("zone_geom")).alias("rings"),
    )
