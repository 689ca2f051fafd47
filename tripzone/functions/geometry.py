"""Planar polygon geometry as Spark column expressions.

Polygons are ``array<array<struct<x:double,y:double>>>``: every ring of every
polygon part, in text order.  Containment uses the even-odd rule over all
rings, so holes and multi-part zones need no special casing, and a point on
any edge or vertex is outside.  Everything is built from higher-order array
functions, so it runs inside the JVM with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One ring inside WKT: the innermost parenthesised coordinate list.
_RING_PATTERN = r"\(([^()]*)\)"


def wkt_rings(wkt: Column) -> Column:
    """Parse WKT POLYGON / MULTIPOLYGON text into rings of (x, y) points.

    Rings keep their text order (outer ring, its holes, then the next part) and
    their vertices keep text order, closing vertex included.  Coordinates are
    parsed from their decimal text, x first.  Null text gives null.
    """
    ring_texts = F.regexp_extract_all(wkt, F.lit(_RING_PATTERN), 1)
    return F.when(
        wkt.isNotNull(),
        F.transform(
            F.filter(ring_texts, lambda r: F.trim(r) != ""),
            lambda r: F.transform(
                F.split(F.trim(r), r"\s*,\s*"),
                lambda p: F.struct(
                    F.split(F.trim(p), r"\s+").getItem(0).cast("double").alias("x"),
                    F.split(F.trim(p), r"\s+").getItem(1).cast("double").alias("y"),
                ),
            ),
        ),
    )


def ring_edges(rings: Column) -> Column:
    """Flatten rings into edges ``struct<x1,y1,x2,y2>``.

    Each vertex is joined to the next, and the last back to the first, so an
    unclosed ring is closed implicitly; a closed ring adds one zero-length edge,
    which can neither be crossed nor change a boundary test.
    """
    return F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(r) - 1, F.lit(0))),
                lambda i: F.struct(
                    F.get(r, i).getField("x").alias("x1"),
                    F.get(r, i).getField("y").alias("y1"),
                    F.get(r, F.pmod(i + 1, F.size(r))).getField("x").alias("x2"),
                    F.get(r, F.pmod(i + 1, F.size(r))).getField("y").alias("y2"),
                ),
            ),
        )
    )


def bbox(rings: Column) -> Column:
    """``struct<min_x,min_y,max_x,max_y>`` of all ring vertices."""
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p.getField("x"))
    ys = F.transform(pts, lambda p: p.getField("y"))
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def point_in_edges(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd containment of (px, py) in the polygon given by its edges.

    A ray cast towards +x crosses an edge when the edge straddles py and the
    point lies strictly on the left of the edge's upward direction.  Both that
    test and the on-edge test use the same cross product, so they agree exactly:
    a point with cross product 0 inside an edge's extent is on the boundary and
    the result is false.  No division is performed.
    """

    def step(acc, e):
        x1, y1, x2, y2 = e.getField("x1"), e.getField("y1"), e.getField("x2"), e.getField("y2")
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = (
            (cross == 0)
            & px.between(F.least(x1, x2), F.greatest(x1, x2))
            & py.between(F.least(y1, y2), F.greatest(y1, y2))
        )
        straddles = (y1 > py) != (y2 > py)
        crosses = straddles & (((y2 > y1) & (cross > 0)) | ((y2 < y1) & (cross < 0)))
        return (
            F.when(acc < 0, acc)
            .when(on_edge, F.lit(-1))
            .when(crosses, acc + 1)
            .otherwise(acc)
        )

    acc = F.aggregate(edges, F.lit(0), step)
    return F.coalesce((acc > 0) & (acc % 2 == 1), F.lit(False))


def cell_of(v: Column, cell_deg: float) -> Column:
    """Integer grid cell index of a coordinate."""
    return F.floor(v / F.lit(cell_deg)).cast("bigint")
