"""Planar measurements of paths, rings and geometries."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _sum_sql(items: str, variable: str, term: str) -> str:
    return f"aggregate({items}, 0d, ({variable}_sum, {variable}) -> {variable}_sum + {term})"


def _sum_over_edges_sql(path: str, term: str) -> str:
    """Build SQL that sums ``term`` over each pair of consecutive vertices ``_a`` and ``_b``."""
    n_edges = f"greatest(array_size({path}) - 1, 0)"
    return _sum_sql(
        f"zip_with(slice({path}, 1, {n_edges}), slice({path}, 2, {n_edges}), (_a, _b) -> {term})",
        "_t",
        "_t",
    )


def _length_sql(path: str) -> str:
    return _sum_over_edges_sql(path, "hypot(_b.x - _a.x, _b.y - _a.y)")


def _ring_area_sql(ring: str) -> str:
    # Measure relative to the first vertex to avoid losing precision when multiplying large map coordinates.
    return f"abs({_sum_over_edges_sql(ring, f'((_a.x - {ring}[0].x) + (_b.x - {ring}[0].x)) * (_b.y - _a.y)')}) / 2"


def length(path: str) -> Column:
    return expr(_length_sql(path))


def ring_area(ring: str) -> Column:
    """Compute the unsigned area of a closed ring using the shoelace formula."""
    return expr(_ring_area_sql(ring))


def area(geom: str) -> Column:
    """Compute the area of the exterior rings minus the holes, regardless of winding order."""
    signed_areas = f"transform(_polygon, (_ring, _no) -> if(_no = 0, 1, -1) * {_ring_area_sql('_ring')})"
    return expr(
        _sum_sql(
            f"flatten(transform({geom}, _polygon -> {signed_areas}))", "_area", "_area"
        )
    )


def perimeter(geom: str) -> Column:
    """Compute the total length of all rings, including holes."""
    return expr(_sum_sql(f"flatten({geom})", "_ring", _length_sql("_ring")))


def vertex_count(geom: str) -> Column:
    return expr(f"array_size(flatten(flatten({geom})))")


def bounding_box(vertices: str) -> dict[str, Column]:
    """Return the bounding box of a vertex array as ``min_x``, ``min_y``, ``max_x`` and ``max_y`` columns."""
    return {
        f"{bound}_{axis}": expr(f"array_{bound}({vertices}.{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }


def extent_aggregates() -> list[Column]:
    """Return the ``min_x``, ``min_y``, ``max_x`` and ``max_y`` aggregates over a group's ``x`` and ``y`` columns."""
    return [
        expr(f"{bound}({axis}) as {bound}_{axis}")
        for bound in ("min", "max")
        for axis in "xy"
    ]
