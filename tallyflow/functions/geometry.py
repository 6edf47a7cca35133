"""Planar point-in-polygon tests as Spark higher-order expressions.

Polygons are ``array<array<array<double>>>``: rings of ``[lon, lat]``
points, the first ring the outer boundary and the rest holes.  A point is in
a polygon when the even-odd rule puts it inside the outer ring and outside
every hole.  Edges are half-open in latitude, so a point on a border shared
by two zones is counted in one of them.  NaN or null coordinates are in no
polygon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd ray cast of point (x, y) against one ring (closed or not)."""
    n = F.size(ring)
    # Pair every vertex with the next one, wrapping the last back to the first.
    nxt = F.concat(F.slice(ring, 2, n - 1), F.slice(ring, 1, 1))

    def crosses(a: Column, b: Column) -> Column:
        x1, y1, x2, y2 = a[0], a[1], b[0], b[1]
        straddles = (y1 > y) != (y2 > y)
        # CASE keeps the division away from horizontal edges.
        return F.when(straddles, x < (x2 - x1) * (y - y1) / (y2 - y1) + x1).otherwise(F.lit(False))

    hits = F.filter(F.zip_with(ring, nxt, crosses), lambda c: c)
    return (F.size(hits) % 2) == 1


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Inside the outer ring and outside every hole."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    return ring_contains(polygon[0], x, y) & ~F.exists(holes, lambda r: ring_contains(r, x, y))


def polygons_contain(polygons: Column, x: Column, y: Column) -> Column:
    """True when any polygon of a (multi)polygon contains the point."""
    valid = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return valid & F.coalesce(F.exists(polygons, lambda p: polygon_contains(p, x, y)), F.lit(False))
