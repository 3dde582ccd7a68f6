"""Intersection areas between pairs of geometries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, collect_list, inline

from civicspark.functions import geometry
from civicspark.operators.relational import skew_join, with_pushdown_barrier
from civicspark.operators.spatial.edges import (
    explode_edges,
    explode_polygons,
    undirected,
)
from civicspark.operators.spatial.grid import join_overlapping_boxes
from civicspark.operators.spatial.rings import unpack
from civicspark.session import materialize, get_parallelism

_TOLERANCE_M = 1e-7
_EDGES_PER_BAND = 512


def compute_intersection_areas(
    left_df: DataFrame,
    right_df: DataFrame,
    scope_cols: Sequence[str],
    left_id_col: str,
    right_id_col: str,
) -> DataFrame:
    """Compute the left area (``left_m2``) and intersection area (``shared_m2``) of pairs with intersecting boxes.

    Only IDs and bounding boxes go through the spatial join. Each pair is then split into horizontal bands in
    proportion to its edge count, and each band is measured using only the edges that pass through it. The areas are
    exact, even for self-intersecting rings and overlapping polygons.
    """

    def compute_bounding_boxes(shapes_df: DataFrame, id_col: str) -> DataFrame:
        non_empty_df = shapes_df.filter("array_size(geom) > 0").select(
            *scope_cols, id_col, "geom"
        )
        metrics = {
            **geometry.bounding_box("flatten(flatten(geom))"),
            "n_edges": geometry.vertex_count("geom"),
        }
        return with_pushdown_barrier(non_empty_df, metrics).drop("geom")

    pair_keys = [*scope_cols, left_id_col, right_id_col]
    pairs_df = materialize(
        join_overlapping_boxes(
            compute_bounding_boxes(left_df, left_id_col).filter("max_y > min_y"),
            compute_bounding_boxes(right_df, right_id_col),
            scope_cols,
        )
        .selectExpr(
            "*", f"ceil((a.n_edges + b.n_edges) / {_EDGES_PER_BAND}) as n_bands"
        )
        .selectExpr(
            *scope_cols,
            f"a.{left_id_col}",
            f"b.{right_id_col}",
            "n_bands",
            "a.min_y",
            "(a.max_y - a.min_y) / n_bands",
        )
        .toDF(*pair_keys, "n_bands", "base", "height")
    )

    def assign_edges_to_bands(
        shapes_df: DataFrame, id_col: str, is_left: bool
    ) -> DataFrame:
        edges_df = undirected(
            explode_edges(
                explode_polygons(shapes_df.select(*scope_cols, id_col, "geom"))
            )
        ).filter("y1 < y2")
        bands_sql = "sequence(greatest(floor((y1 - base) / height), 0), least(floor((y2 - base) / height), n_bands - 1))"
        return (
            skew_join(edges_df, pairs_df, [*scope_cols, id_col])
            .filter("y2 > base and floor((y1 - base) / height) < n_bands")
            .selectExpr(
                "*",
                f"explode({bands_sql}) as band",
                f"array(x1, y1, x2, y2, polygon_no, {is_left:d}) as edge",
            )
        )

    band_areas_udf = arrow_udf(_measure_bands, "left_m2 double, shared_m2 double")
    return (
        assign_edges_to_bands(left_df, left_id_col, True)
        .unionByName(assign_edges_to_bands(right_df, right_id_col, False))
        .selectExpr(
            *pair_keys,
            "band",
            "base + band * height as south",
            "base + (band + 1) * height as north",
            "edge",
        )
        .repartition(get_parallelism(left_df.sparkSession), *pair_keys, "band")
        .groupBy(*pair_keys, "band", "south", "north")
        .agg(collect_list("edge").alias("edges"))
        .select(*pair_keys, inline(array(band_areas_udf("edges", "south", "north"))))
        .groupBy(*pair_keys)
        .agg(F.sum("left_m2").alias("left_m2"), F.sum("shared_m2").alias("shared_m2"))
    )


def _measure_bands(bands: pa.Array, south: pa.Array, north: pa.Array) -> pa.Array:
    edges, offsets = unpack(bands)
    edges_by_band = np.split(edges.flatten().to_numpy().reshape(-1, 6), offsets[1:-1])
    areas = np.array(
        list(map(_sweep_band, edges_by_band, south.to_numpy(), north.to_numpy()))
    ).reshape(-1, 2)
    return pa.StructArray.from_arrays(list(areas.T), ["left_m2", "shared_m2"])


def _sweep_band(edges: np.ndarray, south: float, north: float) -> tuple[float, float]:
    """Return the left geometry's area and the intersection area within one band.

    The band is split into horizontal slabs with no edge crossings, and the covered trapezoids between edges are
    summed. Each row of ``edges`` is ``(x1, y1, x2, y2, polygon_no, is_left)``, with the lower endpoint first.
    """
    endpoints = edges[:, :4] - np.tile([edges[0, 0], south], 2)
    is_left = edges[:, 5] == 1
    edge_idx, slab_idx, areas = _decompose_into_trapezoids(endpoints, 0, north - south)

    # Sweeping a slab from west to east, a polygon's edges alternate between entry (+1) and exit (-1).
    depth_deltas = np.empty(len(edge_idx), dtype=int)
    depth_deltas[np.lexsort((slab_idx, edges[edge_idx, 4], is_left[edge_idx]))] = (
        np.resize([1, -1], len(edge_idx))
    )
    in_left = np.cumsum(depth_deltas * is_left[edge_idx])[:-1] > 0
    in_right = np.cumsum(depth_deltas * ~is_left[edge_idx])[:-1] > 0
    return areas[in_left].sum(), areas[in_left & in_right].sum()


def _decompose_into_trapezoids(
    endpoints: np.ndarray, south: float, north: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split edges into one segment per slab, ordered by slab and then from west to east.

    Returns the segments' edge indices, their slab indices, and the trapezoid areas between consecutive segments.
    """
    x1, y1, x2, y2 = endpoints.T
    slab_bounds = np.unique(np.concatenate([y1, y2]).clip(south, north))
    while True:
        first_slab, end_slab = np.searchsorted(slab_bounds, [y1, y2]).clip(
            max=len(slab_bounds) - 1
        )
        edge_idx = np.repeat(np.arange(len(endpoints)), end_slab - first_slab)
        slab_idx = (
            np.arange(len(edge_idx))
            + (end_slab - np.cumsum(end_slab - first_slab))[edge_idx]
        )
        bottom_x, top_x = (
            x1[edge_idx]
            + (slab_bounds[[slab_idx, slab_idx + 1]] - y1[edge_idx])
            / (y2 - y1)[edge_idx]
            * (x2 - x1)[edge_idx]
        )

        order = np.lexsort((bottom_x + top_x, slab_idx))
        edge_idx = edge_idx[order]
        slab_idx = slab_idx[order]
        bottom_width = np.diff(bottom_x[order])
        top_width = np.diff(top_x[order])
        height = np.where(
            np.diff(slab_idx) == 0, np.diff(slab_bounds)[slab_idx[:-1]], 0
        )

        # A negative width means that two adjacent edges cross inside the slab, so split it at the crossing.
        has_crossing = (height > 0) & (
            np.minimum(bottom_width, top_width) < -_TOLERANCE_M
        )
        crossing_offsets = (height * bottom_width)[has_crossing] / (
            bottom_width - top_width
        )[has_crossing]
        refined_bounds = np.union1d(
            slab_bounds, slab_bounds[slab_idx[:-1]][has_crossing] + crossing_offsets
        )
        if len(refined_bounds) == len(slab_bounds):
            return edge_idx, slab_idx, height * (bottom_width + top_width) / 2
        slab_bounds = refined_bounds
