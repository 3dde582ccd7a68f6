"""Point-in-polygon joins.

Each point is tested only against nearby polygons, and only against the edges in its own horizontal band. The cost per
point is therefore largely independent of polygon complexity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, greatest, lit, log, sqrt

from civicspark.functions import geometry
from civicspark.operators.relational import skew_join, with_pushdown_barrier
from civicspark.operators.spatial.edges import (
    EDGE,
    explode_edges,
    explode_polygons,
    side_of,
)
from civicspark.session import materialize

_MIN_CELL_HEIGHT_M = 128.0
# Width-to-height ratio of a grid cell.
_CELL_ASPECT = 16


def with_bands(polygons_df: DataFrame) -> DataFrame:
    """Add each polygon's bounding box and a ``band_height`` of about two mean edge lengths, so edges span few bands."""
    mean_edge_length = geometry.perimeter("array(rings)") / geometry.vertex_count(
        "array(rings)"
    )
    return with_pushdown_barrier(
        polygons_df,
        {
            **geometry.bounding_box("flatten(rings)"),
            "band_height": mean_edge_length * 2 + 0.001,
        },
    )


def with_covering_shapes(
    points_df: DataFrame,
    shapes_df: DataFrame,
    scope_cols: Sequence[str],
    shape_col: Column,
) -> DataFrame:
    """Add a ``covering`` array with the ``shape_col`` value of each ``geom`` in the same scope that covers the point.

    The rows of ``points_df`` must be distinct. A geometry covers a point that lies on one of its rings or inside an
    odd number of the rings of any one polygon (even-odd rule). Only the polygons are indexed, so points are shuffled
    for just one join on grid cells and one aggregation.
    """
    cells_df = materialize(
        _group_edges_by_cell(
            shapes_df.select(*scope_cols, shape_col.alias("shape"), "geom"), scope_cols
        )
    )
    # Cell heights scale by powers of 16, so there are only a few distinct values to collect.
    heights = [
        height for (height,) in cells_df.select("_height").distinct().collect()
    ] or [_MIN_CELL_HEIGHT_M]
    probes_df = points_df.withColumn("_height", explode(lit(heights))).selectExpr(
        "*",
        "floor(y / _height) as _band",
        f"floor(x / _height / {_CELL_ASPECT}) as _column",
    )
    side_sql = side_of("x", "y", "e.")
    crossing_count_sql = f"size(filter(edges, e -> (e.y1 > y) != (e.y2 > y) and {side_sql} * (e.y2 - e.y1) > 0))"
    on_boundary_sql = f"exists(edges, e -> {side_sql} = 0 and (x - e.x1) * (x - e.x2) <= 0 and (y - e.y1) * (y - e.y2) <= 0)"
    return (
        skew_join(
            probes_df, cells_df, [*scope_cols, "_height", "_band", "_column"], "left"
        )
        .withColumn(
            "shape",
            expr(
                f"if(x between west and east and ({crossing_count_sql} % 2 = 1 or {on_boundary_sql}), shape, null)"
            ),
        )
        .groupBy(*points_df.columns)
        .agg(collect_set("shape").alias("covering"))
    )


def _group_edges_by_cell(shapes_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return one row per polygon and grid cell it spans, with all its ``edges`` in that cell's band and their extent.

    Cells are about two edge lengths high, and large enough that a polygon has no more cells than edges.
    """
    height_by_area = sqrt(
        expr("(max_x - min_x) * (max_y - min_y)")
        / geometry.vertex_count("array(rings)")
        / _CELL_ASPECT
    )
    level = greatest(
        F.round(
            log(16.0, greatest("band_height", height_by_area) / _MIN_CELL_HEIGHT_M)
        ),
        lit(0),
    )
    polygons_df = with_pushdown_barrier(
        with_bands(explode_polygons(shapes_df)),
        {"_height": _MIN_CELL_HEIGHT_M * F.pow(16, level)},
    )
    bands_sql = "explode(sequence(floor(least(y1, y2) / _height), floor(greatest(y1, y2) / _height))) as _band"
    grid_columns_sql = f"explode(sequence(floor(west / _height / {_CELL_ASPECT}), floor(east / _height / {_CELL_ASPECT})))"
    return (
        explode_edges(
            polygons_df.select(*scope_cols, "shape", "polygon_no", "_height", "rings")
        )
        .selectExpr("*", bands_sql)
        .groupBy(*scope_cols, "shape", "polygon_no", "_height", "_band")
        .agg(
            expr(f"collect_list(struct({', '.join(EDGE)})) as edges"),
            expr("min(least(x1, x2)) as west"),
            expr("max(greatest(x1, x2)) as east"),
        )
        .selectExpr("* except (polygon_no)", f"{grid_columns_sql} as _column")
    )
