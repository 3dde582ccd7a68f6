"""Fixed-radius proximity search that links grid cells instead of individual pairs of points.

A cell's diagonal is shorter than the radius, so its points are all linked. Two nearby cells are linked if any pair
of points between them is. Points are shuffled once into blocks of cells with a small overlap, and sparse blocks are
self-joined directly. In dense blocks, bounding boxes and sample points resolve most cell pairs; of the remaining pairs,
small ones are compared point by point and large ones are subdivided first.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.functions import geometry
from civicspark.operators.relational import skew_join, split_by_group_size
from civicspark.session import materialize

COMPARISONS_PER_PAIR = 4096

_SIDE_PER_RADIUS = 0.7
_CELLS_PER_COLUMN = 2**32
# Block width and height, in cells.
_BLOCK_CELLS = 16

# Squared distances between the bounding boxes of ``p`` and ``q``, and between their points.
_SQUARED_BOX_DISTANCE_SQL = """pow(greatest(p.min_x - q.max_x, q.min_x - p.max_x, 0d), 2)
                  + pow(greatest(p.min_y - q.max_y, q.min_y - p.max_y, 0d), 2)"""
_SQUARED_DISTANCE_SQL = "pow(p.x - q.x, 2) + pow(p.y - q.y, 2)"


def with_cell(points: DataFrame, radius: float) -> DataFrame:
    """Add a ``cell`` column with the ID of the grid cell containing each point."""
    cell_size = radius * _SIDE_PER_RADIUS
    return points.selectExpr(
        "*",
        f"floor(x / {cell_size}d) * {_CELLS_PER_COLUMN} + floor(y / {cell_size}d) as cell",
    )


def find_linked_cells(
    points: DataFrame,
    group_keys: Sequence[str],
    radius: float,
    comparisons: int = COMPARISONS_PER_PAIR,
) -> DataFrame:
    """Return the cell pairs ``a``, ``b`` in each group that have points at most ``radius`` apart.

    ``points`` must come from ``with_cell``.
    """
    blocked_points = points.select(*group_keys, "cell", "x", "y")
    block_keys = [*group_keys, "block_x", "block_y"]
    # Replicate each point to the blocks of all cells within the radius that have a higher ID than its own.
    for axis, offsets in ("x", (0, 2)), ("y", (-2, 2)):
        bounds = (
            f"floor((floor({axis} / {radius * _SIDE_PER_RADIUS}d) + {offset}) / {_BLOCK_CELLS})"
            for offset in offsets
        )
        blocked_points = blocked_points.selectExpr(
            "*", f"explode(sequence({', '.join(bounds)})) as block_{axis}"
        )
    sparse, dense = split_by_group_size(blocked_points, block_keys, comparisons // 4)
    links = (
        sparse.alias("p")
        .join(sparse.alias("q").hint("merge"), block_keys)
        .filter(f"p.cell < q.cell and {_SQUARED_DISTANCE_SQL} <= {radius * radius}d")
        .selectExpr(*group_keys, "p.cell as a", "q.cell as b")
    )
    if dense is None:
        return links
    dense_points = materialize(dense.select(*group_keys, "cell", "x", "y").distinct())
    return links.union(
        _link_by_summaries(dense_points, group_keys, radius, comparisons)
    )


def _link_by_summaries(
    points: DataFrame, group_keys: Sequence[str], radius: float, comparisons: int
) -> DataFrame:
    radius_sq = f"{radius * radius}d"
    subcell_size = radius * _SIDE_PER_RADIUS
    subcell_points = _with_subcell(points, group_keys, subcell_size)
    pairs = _pair_neighbouring_cells(
        materialize(_summarise_subcells(subcell_points, group_keys)), group_keys
    )
    links = []
    while True:
        candidates = materialize(
            pairs.filter(f"{_SQUARED_BOX_DISTANCE_SQL} <= {radius_sq}").selectExpr(
                "*",
                f"{_SQUARED_DISTANCE_SQL} <= {radius_sq} as linked",
                f"double(p.n) * q.n > {comparisons} as crowded",
            )
        )
        confirmed = candidates.filter("linked").select(*group_keys, "a", "b")
        point_pairs = _expand_to_point_pairs(
            candidates.filter("not linked and not crowded"), subcell_points, group_keys
        )
        links += [
            confirmed,
            point_pairs.filter(f"{_SQUARED_DISTANCE_SQL} <= {radius_sq}").select(
                *group_keys, "a", "b"
            ),
        ]

        large_pairs = candidates.filter("not linked and crowded").drop(
            "linked", "crowded"
        )
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, links)
        subcell_size /= 4
        subcell_points = _with_subcell(points, group_keys, subcell_size)
        pairs = _subdivide_pairs(
            large_pairs.join(confirmed, [*group_keys, "a", "b"], "left_anti"),
            subcell_points,
            group_keys,
        )


def _pair_neighbouring_cells(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return candidate cell pairs ``a`` < ``b`` with summaries ``p`` and ``q``, covering all pairs within the radius.

    The radius extends up to two cells in each direction, and twelve of those neighbours have a higher ID.
    """
    offsets = [
        i * _CELLS_PER_COLUMN + j
        for i in range(3)
        for j in range(-2, 3)
        if (i, j) > (0, 0)
    ]
    neighbours_sql = (
        f"explode(array({', '.join(f'cell + {offset}' for offset in offsets)})) as b"
    )
    candidates = cells.selectExpr(
        *group_keys, "cell as a", "summary as p", neighbours_sql
    )
    return candidates.join(
        cells.selectExpr(*group_keys, "cell as b", "summary as q"), ["b", *group_keys]
    )


def _expand_to_point_pairs(
    pairs: DataFrame, subcell_points: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Expand the summaries ``p`` and ``q`` of small subcells into all pairs of their points."""
    pairs = pairs.selectExpr(*group_keys, "a", "b", "p.part as p", "q.part as q")
    for side in "pq":
        side_points = subcell_points.selectExpr(
            *group_keys, "part", f"struct(x, y) as {side}"
        )
        pairs = skew_join(
            pairs.withColumnRenamed(side, "part"), side_points, [*group_keys, "part"]
        ).drop("part")
    return pairs


def _subdivide_pairs(
    pairs: DataFrame, subcell_points: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Replace the summaries ``p`` and ``q`` with those of their 4 x 4 subcells in ``subcell_points``."""
    cells = pairs.selectExpr(*group_keys, "explode(array(a, b)) as cell").distinct()
    subcells = materialize(
        _summarise_subcells(
            skew_join(subcell_points, cells, [*group_keys, "cell"], "left_semi"),
            group_keys,
        )
    )
    parent_sql = "named_struct('i', shiftright(summary.part.i, 2), 'j', shiftright(summary.part.j, 2))"
    for side in "pq":
        children = subcells.selectExpr(
            *group_keys, f"{parent_sql} as whole", f"summary as {side}"
        )
        parents = pairs.selectExpr("*", f"{side}.part as whole").drop(side)
        pairs = skew_join(parents, children, [*group_keys, "whole"]).drop("whole")
    return pairs


def _with_subcell(
    points: DataFrame, group_keys: Sequence[str], subcell_size: float
) -> DataFrame:
    """Add each point's square subcell index as ``part``. In the first iteration, a subcell is a whole cell."""
    subcell_sql = f"named_struct('i', floor(x / {subcell_size}d), 'j', floor(y / {subcell_size}d))"
    return points.selectExpr(*group_keys, "cell", "x", "y", f"{subcell_sql} as part")


def _summarise_subcells(
    subcell_points: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate each subcell into a point count, a bounding box and one sample point."""
    return (
        subcell_points.groupBy(*group_keys, "cell", "part")
        .agg(
            expr("count(*) as n"),
            expr("min_by(y, x) as y"),
            *geometry.extent_aggregates(),
        )
        .selectExpr(
            *group_keys,
            "cell",
            "struct(part, n, min_x as x, y, min_x, min_y, max_x, max_y) as summary",
        )
    )
