"""Plain-Python reference for zone decoding and point tagging, used by the tests."""

from __future__ import annotations

import json
import math


def load_zones(docs: list[tuple[str, str]]):
    zones, rejected = {}, []
    for file_name, text in sorted(docs):
        for f in json.loads(text)["features"]:
            g = f.get("geometry")
            gtype = g.get("type") if g else None
            if g is None:
                rejected.append((file_name, f.get("id"), None, "null_geometry"))
                continue
            if gtype not in ("Polygon", "MultiPolygon"):
                rejected.append((file_name, f.get("id"), gtype, "unsupported_type"))
                continue
            if f["id"] in zones:
                continue
            props = f.get("properties") or {}
            borough = props.get("borough")
            polys = [g["coordinates"]] if gtype == "Polygon" else g["coordinates"]
            pts = [p for poly in polys for ring in poly for p in ring]
            bbox = (min(p[0] for p in pts), min(p[1] for p in pts), max(p[0] for p in pts), max(p[1] for p in pts))
            zones[f["id"]] = dict(borough=borough if borough is not None else "Unknown Borough",
                                  zone=props.get("zone"), polygons=polys, bbox=bbox)
    return zones, rejected


def _in_ring(ring, x, y):
    inside = False
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _in_bbox(z, x, y, eps=0.0):
    a, b, c, d = z["bbox"]
    return a - eps <= x <= c + eps and b - eps <= y <= d + eps


def zone_of(zones, x, y):
    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return None
    for zid in sorted(zones):
        if not _in_bbox(zones[zid], x, y):
            continue
        for poly in zones[zid]["polygons"]:
            if _in_ring(poly[0], x, y) and not any(_in_ring(h, x, y) for h in poly[1:]):
                return zid
    return None


def on_boundary(zones, x, y, eps=1e-12):
    """True when (x, y) lies on some ring edge (where the zone choice is free)."""
    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return False
    for z in zones.values():
        if not _in_bbox(z, x, y, 1e-9):
            continue
        for poly in z["polygons"]:
            for ring in poly:
                for i in range(len(ring)):
                    (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % len(ring)]
                    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                    if abs(cross) <= eps * max(1.0, abs(x2 - x1) + abs(y2 - y1)) and \
                            min(x1, x2) - eps <= x <= max(x1, x2) + eps and min(y1, y2) - eps <= y <= max(y1, y2) + eps:
                        return True
    return False
