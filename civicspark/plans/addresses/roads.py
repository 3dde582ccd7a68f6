"""Street geometry model for building centre lines and detecting misplaced addresses.

One street name can cover several separate roads, so a street's points are first clustered into *roads*: clusters with
no gap much wider than the street's typical spacing. Clusters with only one or two house numbers are treated as outliers
(``stray``) and assigned to the street's largest road. Within each road, a robust local regression (Theil-Sen) is then
fitted at every house number, using the positions of the preceding and following numbers. Outliers are excluded from
the fit.

A typical street is shuffled once and processed within a single partition. Streets with very many points use a
join-based version of the same steps, which distributes the work across tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
)

from civicspark.operators.graphs import connected_components, with_component
from civicspark.operators.lines import trace_lines
from civicspark.operators.ordering import with_row_number, with_window_columns
from civicspark.operators.relational import (
    skew_join,
    split_by_group_size,
    with_pushdown_barrier,
)
from civicspark.plans.addresses.points import STREET_KEYS, filter_numbered_points
from civicspark.session import materialize

MISPLACED_THRESHOLD_M = 150

_ROAD_KEY = [*STREET_KEYS, "road"]
_HOUSE_NUMBER_KEY = [*_ROAD_KEY, "house_number"]
_MIN_HOUSE_NUMBERS_PER_ROAD = 3
# Points in the same or adjacent grid cells form a cluster. Cell width is twice the house spacing, with this minimum.
_MIN_CELL_M = 75
_CELLS_PER_COLUMN = 2**32
_ADJACENT_CELL_OFFSETS = [1, *(_CELLS_PER_COLUMN + row for row in (-1, 0, 1))]
# Each local fit uses this many preceding and following house numbers on the same road.
_NEIGHBOURS = 3
_RANKS_PER_WINDOW = 4096
# Streets with more points than this are distributed across tasks.
_MAX_SINGLE_PARTITION_POINTS = 1000
_HOUSE_STRUCT = "struct(bigint(house_number) as house_number, x, y)"


def flag_misplaced_addresses(
    addresses: DataFrame, min_house_numbers: int = 8
) -> DataFrame:
    """Compute each address's distance from its fitted position (``residual_m``) and flag those above the threshold.

    Streets with fewer than ``min_house_numbers`` distinct house numbers are skipped.
    """
    points = materialize(
        filter_numbered_points(addresses).select(
            "line_id", *STREET_KEYS, "house_number", "x", "y"
        )
    )
    small_streets, large_streets = split_by_group_size(
        points, STREET_KEYS, _MAX_SINGLE_PARTITION_POINTS
    )
    fits = _fit_local_lines_within_partitions(
        _assign_roads_within_partitions(small_streets, min_house_numbers)
    )
    fitted_points = fits.selectExpr(
        "site_id", "expected_x", "expected_y", "inline(houses)"
    )
    if large_streets is not None:
        eligible_streets = (
            large_streets.groupBy(*STREET_KEYS)
            .agg(F.expr("count(distinct house_number) as n"))
            .filter(f"n >= {min_house_numbers}")
        )
        road_points = _assign_roads(
            materialize(
                skew_join(large_streets, eligible_streets.drop("n"), STREET_KEYS)
            )
        )
        expected = _fit_local_lines(road_points).select(
            *_HOUSE_NUMBER_KEY, "expected_x", "expected_y"
        )
        fitted_points = fitted_points.union(
            skew_join(road_points, expected, _HOUSE_NUMBER_KEY).select(
                *fitted_points.columns
            )
        )
    residuals = fitted_points.selectExpr(
        "line_id", "site_id", "hypot(x - expected_x, y - expected_y) as residual_m"
    )
    return residuals.withColumn("flagged", col("residual_m") > MISPLACED_THRESHOLD_M)


def build_centre_lines(addresses: DataFrame) -> DataFrame:
    """Build a centre line for each road of each street: ``road_no``, ``n_vertices``, ``line_ewkt``, ``length_m``.

    Each house number contributes a vertex. Vertices are shifted only perpendicular to the road, to the midpoint
    between the odd and even sides, so the line spans the first to the last house. A road with houses on only one side
    is traced along that side, and misplaced outliers are excluded. Roads are numbered from 1 per street, longest first.
    """

    def median_side_offset(parity: int) -> Column:
        houses = f"filter(around, n -> pmod(n.house_number, 2) = {parity})"
        return _array_median(
            f"transform({houses}, n -> (n.x - x) * across_x + (n.y - y) * across_y)"
        )

    points = materialize(
        filter_numbered_points(addresses).select(*STREET_KEYS, "house_number", "x", "y")
    )
    small_streets, large_streets = split_by_group_size(
        points, STREET_KEYS, _MAX_SINGLE_PARTITION_POINTS
    )
    fits = _fit_local_lines_within_partitions(
        _assign_roads_within_partitions(small_streets)
    ).drop("houses")
    if large_streets is not None:
        fits = fits.unionByName(_fit_local_lines(_assign_roads(large_streets)))
    fits_with_normals = with_pushdown_barrier(
        fits.filter(
            f"not stray or hypot(x - expected_x, y - expected_y) <= {MISPLACED_THRESHOLD_M}"
        ),
        {
            "across_x": F.expr(
                "coalesce(try_divide(-slope_y, hypot(slope_x, slope_y)), 0)"
            ),
            "across_y": F.expr(
                "coalesce(try_divide(slope_x, hypot(slope_x, slope_y)), 0)"
            ),
        },
    )
    vertices = with_pushdown_barrier(
        fits_with_normals, {"odd": median_side_offset(1), "even": median_side_offset(0)}
    ).selectExpr(
        *_HOUSE_NUMBER_KEY,
        *(
            f"{axis} + across_{axis} * coalesce((odd + even) / 2, odd, even) as {axis}"
            for axis in "xy"
        ),
    )
    centre_lines = materialize(trace_lines(vertices, _ROAD_KEY, suffix="''"))
    return with_row_number(
        centre_lines, STREET_KEYS, [desc("length_m"), "line_ewkt"], "road_no"
    ).selectExpr(
        *STREET_KEYS,
        "int(road_no) as road_no",
        "int(n_addresses) as n_vertices",
        "line_ewkt",
        "length_m",
    )


def _assign_roads_within_partitions(
    points: DataFrame, min_house_numbers: int = 1
) -> DataFrame:
    """Assign roads like ``_assign_roads``, but for small streets, keeping each street in one partition.

    Streets with fewer than ``min_house_numbers`` distinct house numbers are dropped.
    """
    house_columns = ["house_number", "x", "y"]
    house_columns += points.drop(*STREET_KEYS, *house_columns).columns
    distances = ", ".join(
        f"hypot(p.x - get(numbers, {i}).x, p.y - get(numbers, {i}).y)"
        for i in ("i", "i - 1")
    )
    is_adjacent = f"arrays_overlap(patch, array({', '.join(f'cell - {offset}' for offset in _ADJACENT_CELL_OFFSETS)}))"
    column_exprs = {
        "numbers": "filter(houses, (h, i) -> i = 0 or h.house_number != get(houses, i - 1).house_number)",
        "spacings": f"sort_array(transform(slice(numbers, 2, size(numbers)), (p, i) -> least({distances})))",
        "cell_m": f"greatest(2 * get(spacings, int((size(spacings) - 1) div 4)), {_MIN_CELL_M})",
        "cells": f"transform(houses, h -> floor(h.x / cell_m) * {_CELLS_PER_COLUMN} + floor(h.y / cell_m))",
        # Build connected components incrementally: each cell merges the existing components adjacent to it.
        "patches": f"""aggregate(sort_array(array_distinct(cells)), cast(array() as array<array<bigint>>),
            (found, cell) -> array_append(
                filter(found, patch -> not {is_adjacent}),
                array_append(flatten(filter(found, patch -> {is_adjacent})), cell)))""",
        "members": "transform(patches, patch -> filter(houses, (h, i) -> array_contains(patch, cells[i])))",
        "clusters": """zip_with(patches, members, (patch, own) ->
            struct(size(array_distinct(own.house_number)) as n, array_min(patch) as component, own as own))""",
        "largest": "array_max(clusters).component",
    }
    streets = points.repartition(*STREET_KEYS).groupBy(*STREET_KEYS)
    streets = streets.agg(
        sort_array(collect_list(struct(*house_columns))).alias("houses")
    )
    for name, expr in column_exprs.items():
        streets = with_pushdown_barrier(streets, {name: F.expr(expr)})
    return (
        streets.filter(f"size(numbers) >= {min_house_numbers}")
        .selectExpr(*STREET_KEYS, "largest", "inline(clusters)")
        .selectExpr(
            *STREET_KEYS,
            "component",
            f"if(n < {_MIN_HOUSE_NUMBERS_PER_ROAD}, largest, component) as road",
            "inline(own)",
        )
        .selectExpr(*points.columns, "road", "road != component as stray")
    )


def _assign_roads(points: DataFrame) -> DataFrame:
    """Cluster points into roads, adding the ``road`` ID and the ``stray`` outlier flag."""
    cell_expr = f"floor(x / cell_m) * {_CELLS_PER_COLUMN} + floor(y / cell_m) as cell"
    gridded_points = materialize(
        skew_join(points, _compute_cell_sizes(points), STREET_KEYS).selectExpr(
            *points.columns, cell_expr
        )
    )
    cells = gridded_points.select(*STREET_KEYS, "cell").distinct()
    forward_neighbours = ", ".join(
        f"cell + {offset}" for offset in _ADJACENT_CELL_OFFSETS
    )
    edges = cells.selectExpr(
        *STREET_KEYS, "cell as a", f"explode(array({forward_neighbours})) as b"
    )
    edges = edges.join(cells.withColumnRenamed("cell", "b"), [*STREET_KEYS, "b"])
    clustered = materialize(
        with_component(
            gridded_points,
            connected_components(edges, STREET_KEYS),
            STREET_KEYS,
            "cell",
        )
    )

    clusters = clustered.groupBy(*STREET_KEYS, "component").agg(
        F.expr("count(distinct house_number) as n"), F.expr("min(cell) as corner")
    )
    largest_clusters = clusters.groupBy(*STREET_KEYS).agg(
        F.expr("max_by(component, struct(n, corner)) as largest")
    )
    roads = skew_join(clusters, largest_clusters, STREET_KEYS).selectExpr(
        *STREET_KEYS,
        "component",
        f"if(n < {_MIN_HOUSE_NUMBERS_PER_ROAD}, largest, component) as road",
    )
    road_points = skew_join(clustered, roads, [*STREET_KEYS, "component"])
    return materialize(
        road_points.selectExpr(*points.columns, "road", "road != component as stray")
    )


def _compute_cell_sizes(points: DataFrame) -> DataFrame:
    """Compute each street's grid cell size from its house spacing.

    Spacing is the lower quartile of the distances from each house number to the nearer of the two preceding numbers.
    """
    house_numbers = points.groupBy(*STREET_KEYS, "house_number").agg(
        F.expr("min(struct(x, y)) as p")
    )
    ranked = _with_neighbours(
        with_row_number(house_numbers, STREET_KEYS, ["house_number"], "rank"),
        STREET_KEYS,
        "p",
        before=2,
        after=-1,
    )
    spacing = "percentile_approx(array_min(transform(around, q -> hypot(p.x - q.x, p.y - q.y))), 0.25)"
    return ranked.groupBy(*STREET_KEYS).agg(
        F.expr(f"greatest(2 * {spacing}, {_MIN_CELL_M}) as cell_m")
    )


def _with_neighbours(
    ranked: DataFrame, group_keys: list[str], value_expr: str, before: int, after: int
) -> DataFrame:
    """Collect ``value_expr`` from the ``before`` preceding to the ``after`` following ranks into the array ``around``.

    Large groups are split into rank ranges, each padded with the few neighbouring rows that its window frames need.
    """
    partition_ids = f"sequence((rank - {max(after, 0)}) div {_RANKS_PER_WINDOW}, (rank + {before}) div {_RANKS_PER_WINDOW})"
    window_spec = f"partition by {', '.join(group_keys)}, part order by rank rows between {before} preceding and {after} following"
    return (
        ranked.selectExpr("*", f"explode({partition_ids}) as part")
        .selectExpr("*", f"collect_list({value_expr}) over ({window_spec}) as around")
        .filter(f"part = rank div {_RANKS_PER_WINDOW}")
    )


def _fit_local_lines(road_points: DataFrame) -> DataFrame:
    """Return the mean position, neighbours (``around``) and local linear fit for each road and house number.

    ``slope_x`` and ``slope_y`` are the change per house number; ``expected_x``, ``expected_y`` is the fitted position.
    """
    ranked = with_window_columns(
        _aggregate_by_house_number(road_points),
        _ROAD_KEY,
        ["house_number"],
        totals={"rank": "int(not stray)"},
    )
    inliers = _with_neighbours(
        ranked.filter("not stray"), _ROAD_KEY, _HOUSE_STRUCT, _NEIGHBOURS, _NEIGHBOURS
    )
    rank_clamped = ranked.withColumn("rank", F.expr("greatest(rank, 1)"))
    return _with_linear_fit(
        skew_join(
            rank_clamped,
            inliers.select(*_ROAD_KEY, "rank", "around"),
            [*_ROAD_KEY, "rank"],
        )
    )


def _fit_local_lines_within_partitions(road_points: DataFrame) -> DataFrame:
    """Fit lines like ``_fit_local_lines`` for single-partition streets, also collecting each number's ``houses``."""
    partition_clause = f"partition by {', '.join(_ROAD_KEY)}"
    frame = f"order by house_number rows between {_NEIGHBOURS} preceding and {_NEIGHBOURS} following"
    return _with_linear_fit(
        _aggregate_by_house_number(
            road_points,
            collect_list(
                struct(*road_points.drop(*_HOUSE_NUMBER_KEY, "stray").columns)
            ).alias("houses"),
        )
        .withColumn(
            "rank",
            F.expr(
                f"greatest(sum(int(not stray)) over ({partition_clause} order by house_number), 1)"
            ),
        )
        .withColumn(
            "around",
            F.expr(
                f"collect_list({_HOUSE_STRUCT}) over ({partition_clause}, stray {frame})"
            ),
        )
        .withColumn(
            "around",
            F.expr(
                f"first(if(stray, null, around), true) over ({partition_clause}, rank)"
            ),
        )
    )


def _aggregate_by_house_number(
    road_points: DataFrame, *aggregates: Column
) -> DataFrame:
    means = (
        F.expr(f"coalesce(avg({axis}) filter (where not stray), avg({axis})) as {axis}")
        for axis in "xy"
    )
    return road_points.groupBy(*_HOUSE_NUMBER_KEY).agg(
        F.expr("bool_and(stray) as stray"), *means, *aggregates
    )


def _with_linear_fit(house_numbers: DataFrame) -> DataFrame:
    """Add the Theil-Sen slopes and fitted position for each house number, using its neighbours in ``around``."""

    def estimate_slope(axis: str) -> Column:
        """Return the median pairwise slope, preferring same-side pairs to avoid zigzagging across the road."""

        def median_pairwise_slope(condition: str) -> Column:
            following_houses = (
                f"filter(around, b -> b.house_number > a.house_number and {condition})"
            )
            pair_slope = f"(b.{axis} - a.{axis}) / (b.house_number - a.house_number)"
            return _array_median(
                f"flatten(transform(around, a -> transform({following_houses}, b -> {pair_slope})))"
            )

        return coalesce(
            median_pairwise_slope("(b.house_number - a.house_number) % 2 = 0"),
            median_pairwise_slope("true"),
            lit(0.0),
        )

    fits = with_pushdown_barrier(
        house_numbers, {f"slope_{axis}": estimate_slope(axis) for axis in "xy"}
    )
    expected = {
        f"expected_{axis}": _array_median(
            f"transform(around, n -> n.{axis} + slope_{axis} * (house_number - n.house_number))"
        )
        for axis in "xy"
    }
    return with_pushdown_barrier(fits, expected)


def _array_median(array_expr: str) -> Column:
    """Return the median of a short array, or null if it is empty."""
    median_expr = "(get(s, int((size(s) - 1) div 2)) + get(s, int(size(s) div 2))) / 2"
    return F.expr(f"transform(array(sort_array({array_expr})), s -> {median_expr})[0]")
