"""Douglas-Peucker simplification, vectorised over all rings of an Arrow batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from civicspark.operators.spatial.rings import unpack
from civicspark.schemas import GEOMETRY_TYPE


def simplify_geometry(geom_col: str, tolerance_m: float) -> Column:
    """Simplify ``geom_col`` by dropping vertices while staying within ``tolerance_m`` of the original.

    Each ring keeps its first and last vertex. Rings that would end up with fewer than four vertices are left unchanged.
    """

    def simplify(geometries: pa.Array) -> pa.Array:
        polygons, polygon_offsets = unpack(geometries)
        rings, ring_offsets = unpack(polygons)
        vertices, vertex_offsets = unpack(rings)
        keep_mask = _douglas_peucker(
            *(axis.to_numpy() for axis in vertices.flatten()),
            vertex_offsets,
            tolerance_m,
        )
        keep_mask |= np.repeat(
            np.diff(_prefix_sum(keep_mask)[vertex_offsets]) < 4, np.diff(vertex_offsets)
        )
        rings = pa.ListArray.from_arrays(
            _prefix_sum(keep_mask)[vertex_offsets], vertices.filter(keep_mask)
        )
        return pa.ListArray.from_arrays(
            polygon_offsets,
            pa.ListArray.from_arrays(ring_offsets, rings),
            mask=geometries.is_null(),
        )

    return arrow_udf(simplify, GEOMETRY_TYPE)(geom_col)


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, vertex_offsets: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of vertices to keep, splitting each segment at its farthest vertex until all are within tolerance."""
    keep_mask = np.zeros(len(x), dtype=bool)
    first = vertex_offsets[:-1]
    last = vertex_offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        segment_idx = np.repeat(np.arange(len(first)), last - first - 1)
        offsets = _prefix_sum(last - first - 1)[:-1]
        a, b = first[segment_idx], last[segment_idx]
        interior_idx = a + 1 + np.arange(len(segment_idx)) - offsets[segment_idx]

        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[interior_idx] - x[a]
        py = y[interior_idx] - y[a]
        length_sq = dx * dx + dy * dy
        projection = ((px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1)).clip(
            0, 1
        )
        distance = np.hypot(px - projection * dx, py - projection * dy)

        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[segment_idx], interior_idx, len(x)),
            offsets,
        )
        split = max_distance > tolerance_m
        keep_mask[farthest[split]] = True
        first = np.concatenate([first[split], farthest[split]])
        last = np.concatenate([farthest[split], last[split]])
    return keep_mask
