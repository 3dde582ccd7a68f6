"""Geometry helpers that operate on nested lists of (x, y) tuples."""

import math
import re
from fractions import Fraction
from collections import defaultdict
from itertools import combinations, pairwise


def format_path(path: list) -> str:
    return "(" + ",".join(f"{x:.3f} {y:.3f}" for x, y in path) + ")"


def format_rings(rings: list) -> str:
    return "(" + ",".join(map(format_path, rings)) + ")"


def format_multipolygon(geom: list | None) -> str | None:
    if geom is None:
        return None
    return "SRID=25833;MULTIPOLYGON" + (
        f"({','.join(map(format_rings, geom))})" if geom else " EMPTY"
    )


def parse_path(text: str) -> list:
    return [(float(x), float(y)) for x, y in re.findall(r"(-?[\d.]+) (-?[\d.]+)", text)]


def parse_multipolygon(text: str) -> list:
    polygons = [] if text.endswith("EMPTY") else text.split(")),((")
    return [[parse_path(ring) for ring in polygon.split("),(")] for polygon in polygons]


def edges(geom: list) -> list:
    return [edge for polygon in geom for ring in polygon for edge in pairwise(ring)]


def orientation(a: tuple, b: tuple, c: tuple) -> float:
    """Return the cross product, positive for a left turn. Near-zero results are recomputed in exact arithmetic."""
    cross = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    if isinstance(cross, float) and 0 < abs(cross) < 1e-6:
        return orientation(*(tuple(map(Fraction, point)) for point in (a, b, c)))
    return cross


def signed_area(ring: list) -> float:
    return float(sum(orientation(ring[0], a, b) for a, b in pairwise(ring))) / 2


def nominal_area(geom: list | None) -> float:
    return float(
        sum(
            abs(signed_area(ring)) * (-1 if i else 1)
            for p in geom or []
            for i, ring in enumerate(p)
        )
    )


def covers(geom: list | None, point: tuple) -> bool:
    x, y = point
    for polygon in geom or []:
        inside = False
        for a, b in edges([polygon]):
            if a[1] <= y <= b[1] or b[1] <= y <= a[1]:
                side = orientation(a, b, point)
                if side == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]):
                    return True
                inside ^= (a[1] <= y < b[1] and side > 0) or (
                    b[1] <= y < a[1] and side < 0
                )
        if inside:
            return True
    return False


def edges_cross(first: tuple, second: tuple) -> bool:
    (a, b), (c, d) = first, second
    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def distance_to_edge(point: tuple, a: tuple, b: tuple) -> float:
    dx = b[0] - a[0]
    dy = b[1] - a[1]
    px = point[0] - a[0]
    py = point[1] - a[1]
    projection = (
        0 if a == b else min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy)))
    )
    return math.hypot(px - projection * dx, py - projection * dy)


def intersection_area(*geoms: list) -> float:
    """Return the area of the intersection of all geometries."""
    return overlay_areas(*geoms)[frozenset(range(len(geoms)))]


def overlay_areas(*geoms: list) -> dict[frozenset, float]:
    """Map each set of geometry indices to the area covered by exactly those geometries.

    Areas are summed over vertical slabs bounded by vertices and edge intersections.
    """
    segments = [
        (min(edge), max(edge), (g, p))
        for g, geom in enumerate(geoms)
        for p, polygon in enumerate(geom)
        for edge in edges([polygon])
    ]
    x_bounds = {x for a, b, _ in segments for x in (a[0], b[0])}
    for (a, b), (c, d) in combinations({edge[:2] for edge in segments}, 2):
        if a[0] < d[0] and c[0] < b[0] and edges_cross((a, b), (c, d)):
            x_bounds.add(
                a[0]
                + (b[0] - a[0])
                * orientation(c, d, a)
                / (orientation(c, d, a) - orientation(c, d, b))
            )
    areas = defaultdict(float)
    for x_min, x_max in pairwise(sorted(x_bounds)):
        x, active_polygons = (x_min + x_max) / 2, set()
        crossings = sorted(
            (a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]), key)
            for a, b, key in segments
            if a[0] <= x < b[0]
        )
        for (y_min, polygon_key), (y_max, _) in pairwise(crossings):
            active_polygons ^= {polygon_key}
            areas[frozenset(g for g, _ in active_polygons)] += (y_max - y_min) * (
                x_max - x_min
            )
    return areas


def simplify(path: list, tolerance: float) -> list:
    distances = [distance_to_edge(vertex, path[0], path[-1]) for vertex in path[1:-1]]
    if max(distances, default=0) <= tolerance:
        return [path[0], path[-1]]
    split_index = distances.index(max(distances)) + 1
    return simplify(path[: split_index + 1], tolerance)[:-1] + simplify(
        path[split_index:], tolerance
    )


def convex_hull(points: set) -> list | None:
    """Return the closed convex hull, or ``None`` if it has no area. Uses gift wrapping on integer millimetres."""
    points_by_mm = {(round(x * 1000), round(y * 1000)): (x, y) for x, y in points}
    ring = [min(points_by_mm)]
    while len(points_by_mm) > 2 and (len(ring) == 1 or ring[-1] != ring[0]):
        vertex, candidate = ring[-1], ring[-1]
        for point in points_by_mm:
            side = orientation(vertex, candidate, point)
            if side < 0 or (
                side == 0 and math.dist(vertex, point) > math.dist(vertex, candidate)
            ):
                candidate = point
        ring.append(candidate)
    return [points_by_mm[vertex] for vertex in ring] if len(ring) > 3 else None
