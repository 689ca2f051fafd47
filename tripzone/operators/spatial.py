"""Point-in-polygon join of venues to zone polygons.

Spark has no spatial join, and a bare containment predicate plans a nested
loop.  The join is instead an equi-join on a grid:

1. every zone row's bounding box is cut into grid cells (``cell_deg`` wide),
   and each cell carries the zone's edges that overlap the cell's row band;
2. every venue gets the one cell holding its point;
3. venues and zone cells are equi-joined on ``(cx, cy)`` - a broadcast hash
   join when the cell table is small enough (its size is checked), a shuffle
   join otherwise - with the exact test as the join condition: a bounding-box
   check, then the even-odd ray test (``functions.geometry``) over just the
   band's edges, a few instead of every vertex of a border zone.  Cells that no
   edge touches lie wholly inside or outside: the former need no test, and the
   latter are left out.

A point has exactly one cell, so no pair is produced twice, and the same
broadcast serves an anti join for points in no zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.geometry import bbox, cell_of, point_in_edges, ring_edges
from tripzone.session import cut_lineage, maybe_broadcast


def _zone_rows(zones: DataFrame) -> DataFrame:
    """Zone rows with a key of their own, edges and bounding box; to be stored before use, as keys differ between runs."""
    return (
        zones.where(F.col("rings").isNotNull())
        .select(
            F.monotonically_increasing_id().alias("zone_key"),
            "zone_id",
            "zone_name",
            "borough",
            ring_edges(F.col("rings")).alias("edges"),
            bbox(F.col("rings")).alias("bb"),
        )
        .where(F.size("edges") > 0)
    )


def zone_cells(zone_rows: DataFrame, cell_deg: float) -> DataFrame:
    """(cx, cy, zone_key, bb) for every grid cell a zone's bounding box touches."""
    bb = F.col("bb")
    return zone_rows.select(
        "zone_key",
        "bb",
        F.explode(F.sequence(cell_of(bb.min_x, cell_deg), cell_of(bb.max_x, cell_deg))).alias("cx"),
        F.sequence(cell_of(bb.min_y, cell_deg), cell_of(bb.max_y, cell_deg)).alias("cys"),
    ).select("zone_key", "bb", "cx", F.explode("cys").alias("cy"))


def zone_bands(zone_rows: DataFrame, cell_deg: float, margin: float = 1e-9) -> DataFrame:
    """Edges of each zone row grouped by grid row (``cy``).

    A horizontal ray at height y can only cross, or a point at height y can
    only lie on, an edge whose y-range contains y; so a point in row band
    ``cy`` needs only the edges overlapping that band (widened by ``margin``
    against rounding at the band limits).
    """
    bb = F.col("bb")
    bands = zone_rows.select(
        "zone_key",
        "edges",
        F.explode(F.sequence(cell_of(bb.min_y, cell_deg), cell_of(bb.max_y, cell_deg))).alias("cy"),
    )
    lo = F.col("cy") * F.lit(cell_deg) - F.lit(margin)
    hi = (F.col("cy") + 1) * F.lit(cell_deg) + F.lit(margin)
    return bands.select(
        "zone_key",
        "cy",
        F.filter(
            "edges",
            lambda e: (F.least(e.getField("y1"), e.getField("y2")) <= hi)
            & (F.greatest(e.getField("y1"), e.getField("y2")) >= lo),
        ).alias("edges"),
    )


def zone_cell_edges(zone_rows: DataFrame, cell_deg: float, margin: float = 1e-9) -> DataFrame:
    """(cx, cy) -> zone row, its bounding box and the edges of its row band.

    Built from the zones alone (a small join of cells to bands), so the point
    side needs a single equi-join on the cell.  ``inner`` marks cells wholly
    inside the zone, which carry no edges.
    """
    cells = zone_cells(zone_rows, cell_deg).join(zone_bands(zone_rows, cell_deg), ["zone_key", "cy"])
    left, right = F.col("cx") * cell_deg - margin, (F.col("cx") + 1) * cell_deg + margin
    crossed = F.exists("edges", lambda e: (F.least(e.getField("x1"), e.getField("x2")) <= right)
                       & (F.greatest(e.getField("x1"), e.getField("x2")) >= left))
    centre_inside = point_in_edges((F.col("cx") + 0.5) * cell_deg, (F.col("cy") + 0.5) * cell_deg, F.col("edges"))
    return cells.withColumn("inner", ~crossed).where(~F.col("inner") | centre_inside).select(
        F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), "zone_key", "bb", "inner",
        F.when(~F.col("inner"), F.col("edges")).alias("edges"),
    )


def _contains(px, py) -> "F.Column":
    bb = F.col("bb")
    return F.col("inner") | (
        px.between(bb.min_x, bb.max_x)
        & py.between(bb.min_y, bb.max_y)
        & point_in_edges(px, py, F.col("edges"))
    )


def _cell_join(venues: DataFrame, zones: DataFrame, cell_deg: float, x_col: str, y_col: str, how: str):
    rows = cut_lineage(_zone_rows(zones))
    table = zone_cell_edges(rows, cell_deg)
    # Counted in edges, about 40 bytes each, as a row can carry many.
    edges = table.agg(F.sum(1 + F.coalesce(F.size("edges"), F.lit(0)))).first()[0] or 0
    table = maybe_broadcast(table, known_rows=edges)
    px, py = F.col(x_col), F.col(y_col)
    pts = venues.where(px.isNotNull() & py.isNotNull()) if how == "inner" else venues
    pts = pts.withColumns({"_pcx": cell_of(px, cell_deg), "_pcy": cell_of(py, cell_deg)})
    cond = (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy")) & _contains(px, py)
    return rows, pts.join(table, cond, how)


def points_in_polygons(
    venues: DataFrame,
    zones: DataFrame,
    cell_deg: float = config.SPATIAL_CELL_DEG,
    x_col: str = "longitude",
    y_col: str = "latitude",
) -> DataFrame:
    """Inner spatial join: one row per (venue, zone row) whose polygon contains the point.

    ``zones`` holds ``zone_id, zone_name, borough, rings``.  Points on an edge
    or vertex are outside; a point in a hole is outside the holed zone; a point
    in any part of a multi-part zone is inside; overlapping zones both match.
    Null polygons and null coordinates match nothing.  The parsed zone rows are
    checkpointed once; the zone-side tables derive from them only and are
    broadcast after a count, so the venues are never shuffled.
    """
    rows, joined = _cell_join(venues, zones, cell_deg, x_col, y_col, "inner")
    names = maybe_broadcast(rows.select("zone_key", "zone_id", "zone_name", "borough"))
    inside = joined.drop("_pcx", "_pcy", "_cx", "_cy", "bb", "inner", "edges")
    return inside.join(names, "zone_key").drop("zone_key")


def points_outside_polygons(
    venues: DataFrame,
    zones: DataFrame,
    cell_deg: float = config.SPATIAL_CELL_DEG,
    x_col: str = "longitude",
    y_col: str = "latitude",
) -> DataFrame:
    """Points contained in no zone polygon (the complement of ``points_in_polygons``).

    A left anti join on the same broadcast cell table, so it costs one pass
    over the points and no shuffle.
    """
    _, outside = _cell_join(venues, zones, cell_deg, x_col, y_col, "left_anti")
    return outside.drop("_pcx", "_pcy")
