"""Exact nearest-neighbour joins.

Targets are grouped into grid cells, which form a tree with 8x8 child cells per parent. Each probe descends from the
coarsest level, one join per level, pruning cells that cannot contain anything nearer than its best target so far.
Cells over capacity are subdivided 8x8 over the extent of their own targets, so a dense area adds a level only for the
probes that reach it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from civicspark.operators.relational import keep_first, skew_join
from civicspark.operators.spatial.edges import EDGE, with_edge_box
from civicspark.operators.spatial.grid import BBOX_COLUMNS
from civicspark.session import materialize, get_parallelism

LEAF_CAPACITY = 128

_CELL_KEYS = ["cell_x", "cell_y"]
_CHILDREN_SQL = f"collect_list(struct(cell_x, cell_y, crowded, x, y, {', '.join(BBOX_COLUMNS)})) as children"
# The search uses squared distances. Pad the bound to allow for floating-point error.
_PADDED_BOUND_SQL = "bound * 1.000001d + 1e-9d"
_SQUARED_POINT_DISTANCE_SQL = "(t.x - x) * (t.x - x) + (t.y - y) * (t.y - y)"
_SQUARED_BOX_DISTANCE_SQL = "pow(greatest(t.min_x - x, x - t.max_x, 0d), 2) + pow(greatest(t.min_y - y, y - t.max_y, 0d), 2)"
_EDGE_PROJECTION_SQL = """greatest(0d, least(1d, try_divide(
    (x - t.x1) * (t.x2 - t.x1) + (y - t.y1) * (t.y2 - t.y1), pow(t.x2 - t.x1, 2) + pow(t.y2 - t.y1, 2))))"""
_SQUARED_EDGE_DISTANCE_SQL = f"pow(x - t.x1 - {_EDGE_PROJECTION_SQL} * (t.x2 - t.x1), 2) + pow(y - t.y1 - {_EDGE_PROJECTION_SQL} * (t.y2 - t.y1), 2)"


def find_nearest_point(
    probes_df: DataFrame,
    points_df: DataFrame,
    probe_id_col: str,
    point_id_col: str,
    max_distance_m: float,
) -> DataFrame:
    """Find each probe's nearest point within ``max_distance_m``, dropping probes that have none.

    Returns the probe ID, the point's columns except x and y, and ``distance_m``. Ties are broken by the lowest
    ``point_id_col``.
    """
    tile_size_m = 2.5 * max_distance_m
    value_cols = [
        point_id_col,
        *(name for name in points_df.columns if name not in (point_id_col, "x", "y")),
    ]
    targets_df = keep_first(points_df, ["x", "y"], [point_id_col]).selectExpr(
        *(f"floor({axis} / {tile_size_m}) as tile_{axis}" for axis in "xy"),
        *(f"{name[-1]} as {name}" for name in ("x", "y", *BBOX_COLUMNS)),
        f"struct({', '.join(value_cols)}, x, y) as target",
    )
    for axis in "xy":
        tiles_sql = f"sequence(floor(({axis} - {max_distance_m}) / {tile_size_m}), floor(({axis} + {max_distance_m}) / {tile_size_m}))"
        probes_df = probes_df.selectExpr("*", f"explode({tiles_sql}) as tile_{axis}")
    nearest_df = _search_nearest(
        probes_df,
        targets_df,
        ["tile_x", "tile_y"],
        [probe_id_col],
        _SQUARED_POINT_DISTANCE_SQL,
        tile_size_m / 8,
        max_distance_m,
    )
    return (
        nearest_df.filter(f"distance_m <= {max_distance_m}")
        .select(probe_id_col, "target.*", "distance_m")
        .drop("x", "y")
    )


def distance_to_edges(
    probes_df: DataFrame,
    edges_df: DataFrame,
    scope_cols: Sequence[str],
    probe_id_col: str,
    cell_size_m: float = 2048.0,
) -> DataFrame:
    """Compute each probe's ``distance_m`` to the nearest edge in its scope, with no distance limit."""
    targets_df = with_edge_box(
        edges_df.select(*scope_cols, *EDGE).distinct()
    ).selectExpr(
        *scope_cols,
        *BBOX_COLUMNS,
        "(x1 + x2) / 2 as x",
        "(y1 + y2) / 2 as y",
        f"struct({', '.join(EDGE)}) as target",
    )
    return _search_nearest(
        probes_df,
        targets_df,
        scope_cols,
        [probe_id_col, *scope_cols],
        _SQUARED_EDGE_DISTANCE_SQL,
        cell_size_m,
        float("inf"),
    ).drop("target")


def _search_nearest(
    probes_df: DataFrame,
    targets_df: DataFrame,
    scope_cols: Sequence[str],
    probe_keys: Sequence[str],
    squared_distance_sql: str,
    cell_size_m: float,
    max_distance_m: float,
) -> DataFrame:
    """Find each probe's nearest target with a branch-and-bound tree search.

    Each target needs a bounding box, a point ``x``, ``y`` that lies on it, and a ``target`` struct, which
    ``squared_distance_sql`` references as ``t``.
    """
    indexed_df = materialize(
        targets_df.selectExpr(
            "*", *(f"floor({axis} / {cell_size_m}d) as cell_{axis}" for axis in "xy")
        )
    )
    cells_df = _summarise_cells(indexed_df, scope_cols)
    width_sql = "greatest(double(max(cell_x)) - min(cell_x), double(max(cell_y)) - min(cell_y)) as width"
    span = (
        cells_df.groupBy(*scope_cols)
        .agg(expr(width_sql))
        .selectExpr("coalesce(max(width), 0)")
        .first()[0]
    )
    probe_cols = [*dict.fromkeys([*probe_keys, *scope_cols]), "x", "y"]
    cell_keys = [*scope_cols, *_CELL_KEYS]

    def descend(
        frontier_df: DataFrame, parents_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return (
            skew_join(
                frontier_df,
                parents_df.select(*join_keys, "children"),
                join_keys,
                "left",
            )
            .withColumn(
                "bound",
                expr(
                    f"least(bound, array_min(transform(children, t -> {_SQUARED_POINT_DISTANCE_SQL})))"
                ),
            )
            .selectExpr(*probe_cols, "bound", "explode(children) as t")
            .filter(f"{_SQUARED_BOX_DISTANCE_SQL} <= {_PADDED_BOUND_SQL}")
            .select(*probe_cols, "bound", "t.cell_x", "t.cell_y", "t.crowded")
        )

    frontier_df = probes_df.selectExpr(
        *probe_cols, f"pow(double('{max_distance_m}'), 2) as bound"
    )
    frontier_df = frontier_df.repartition(
        get_parallelism(probes_df.sparkSession), *probe_keys
    )
    for depth, level_df in enumerate(_build_tree_levels(cells_df, scope_cols, span)):
        frontier_df = descend(frontier_df, level_df, cell_keys if depth else scope_cols)

    leaf_probe_dfs, leaf_target_dfs = [], []
    while not cells_df.filter("crowded").isEmpty():
        frontier_df = materialize(frontier_df)
        leaf_probe_dfs.append(frontier_df.filter("not crowded"))
        leaf_target_dfs.append(indexed_df)
        indexed_df = materialize(
            _subdivide_cells(indexed_df, cells_df.filter("crowded"), scope_cols)
        )
        cells_df = _summarise_cells(indexed_df, [*scope_cols, "parent"])
        parents_df = cells_df.groupBy(
            *scope_cols, *(col("parent")[name].alias(name) for name in _CELL_KEYS)
        ).agg(expr(_CHILDREN_SQL))
        frontier_df = descend(frontier_df.filter("crowded"), parents_df, cell_keys)

    cell_targets_df = reduce(
        DataFrame.union,
        (
            level_df.selectExpr(*cell_keys, "target as t")
            for level_df in (*leaf_target_dfs, indexed_df)
        ),
    )
    return (
        skew_join(
            reduce(DataFrame.union, leaf_probe_dfs, frontier_df),
            cell_targets_df.hint("merge"),
            cell_keys,
        )
        .filter(f"{squared_distance_sql} <= {_PADDED_BOUND_SQL}")
        .groupBy(*probe_keys)
        .agg(
            expr(f"min(struct({squared_distance_sql} as squared, t as target)) as best")
        )
        .selectExpr(*probe_keys, "best.target", "sqrt(best.squared) as distance_m")
    )


def _summary_aggregates() -> list[Column]:
    """Return aggregates for the bounding box of a group of targets or cells and a point ``x``, ``y`` on one of them."""
    bbox_exprs = [
        "min(min_x) as min_x",
        "min(min_y) as min_y",
        "max(max_x) as max_x",
        "max(max_y) as max_y",
    ]
    return [
        expr(aggregate)
        for aggregate in (*bbox_exprs, "min(x) as x", "min_by(y, x) as y")
    ]


def _summarise_cells(indexed_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Compute each cell's summary aggregates, the ``extent`` of its targets' points, and its ``crowded`` flag."""
    extent_sql = "greatest(max(x) - min(x), max(y) - min(y))"
    # Require a non-zero extent, since subdividing cannot separate targets that share the same point.
    crowded_sql = f"count(*) > {LEAF_CAPACITY} and {extent_sql} > 0 as crowded"
    return materialize(
        indexed_df.groupBy(*scope_cols, *_CELL_KEYS).agg(
            expr(f"{extent_sql} as extent"), expr(crowded_sql), *_summary_aggregates()
        )
    )


def _subdivide_cells(
    indexed_df: DataFrame, crowded: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Assign the targets in ``crowded`` cells to child cells, keyed by a hash of their ``parent`` and position."""
    frames_df = crowded.selectExpr(
        *scope_cols, *_CELL_KEYS, "struct(x, y, extent) as frame"
    )
    child_key_exprs = (
        f"xxhash64(cell_{axis}, floor(({axis} - frame.{axis}) * 8 / frame.extent)) as cell_{axis}"
        for axis in "xy"
    )
    return skew_join(indexed_df, frames_df, [*scope_cols, *_CELL_KEYS]).selectExpr(
        *scope_cols,
        *BBOX_COLUMNS,
        "x",
        "y",
        "target",
        "struct(cell_x, cell_y) as parent",
        *child_key_exprs,
    )


def _build_tree_levels(
    cells_df: DataFrame, scope_cols: Sequence[str], span: float
) -> list[DataFrame]:
    """Build the tree levels from one root per scope to the parents of ``cells_df``. Each row lists its ``children``."""
    children = expr(_CHILDREN_SQL)
    if span <= 8:
        return [cells_df.groupBy(*scope_cols).agg(children)]
    parent_key_exprs = (expr(f"shiftright({name}, 3) as {name}") for name in _CELL_KEYS)
    parents_df = cells_df.groupBy(*scope_cols, *parent_key_exprs).agg(
        children, expr("false as crowded"), *_summary_aggregates()
    )
    return [*_build_tree_levels(parents_df, scope_cols, span / 8), parents_df]
