"""k-means for many groups at once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.operators.relational import broadcast_if_small, skew_join
from civicspark.session import materialize, get_parallelism

_POINTS_PER_SHARD = 10_000


def with_nearest_centre(
    points: DataFrame, centres: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Add the 1-based index (``cluster``) and coordinates (``centre``) of the nearest centre in each point's group."""
    return _assign_clusters(skew_join(points, centres, group_cols), k)


def _assign_clusters(points: DataFrame, k: int) -> DataFrame:
    sq_distances = ", ".join(
        f"pow(x - get(centres, {i}).x, 2) + pow(y - get(centres, {i}).y, 2)"
        for i in range(k)
    )
    nearest = f"int(array_position(array({sq_distances}), array_min(array({sq_distances})))) as cluster"
    return points.selectExpr("*", nearest).selectExpr(
        "*", "element_at(centres, cluster) as centre"
    )


def k_means(
    points: DataFrame, group_cols: Sequence[str], k: int, tolerance: float = 0.005
) -> DataFrame:
    """Return an array of ``k`` ``centres`` per group (fewer if it has fewer distinct points), with no empty clusters.

    Lloyd iterations run over all points as joins and aggregations. Each group starts as one cluster. Until it has
    ``k``, each iteration also splits its most dispersed cluster at the mean of the higher-variance axis. A group has
    converged once another iteration would reduce its cost by less than the relative ``tolerance``.

    Points are shuffled once, with large groups salted into several shards, and then cached. Each iteration shuffles
    the centres to the cached partitions. ``points`` is read twice.
    """
    shard_counts = points.groupBy(*group_cols).agg(
        expr(f"int(ceil(count(*) / {_POINTS_PER_SHARD})) as _shares")
    )
    sharded_groups = broadcast_if_small(materialize(shard_counts.filter("_shares > 1")))
    weighted_points = (
        points.join(sharded_groups, list(group_cols), "left")
        .selectExpr(
            *group_cols, "pmod(hash(x, y), coalesce(_shares, 1)) as _share", "x", "y"
        )
        .repartition(get_parallelism(points.sparkSession), *group_cols, "_share")
        .groupBy(*group_cols, "_share", "x", "y")
        .agg(expr("double(count(*)) as weight"))
        .persist()
    )
    try:
        # Materialize the cache so the planner knows its partitioning.
        weighted_points.count()
        return _iterate_until_converged(
            weighted_points, sharded_groups, group_cols, k, tolerance
        )
    finally:
        weighted_points.unpersist()


def _iterate_until_converged(
    weighted_points: DataFrame,
    sharded_groups: DataFrame,
    group_cols: Sequence[str],
    k: int,
    tolerance: float,
) -> DataFrame:
    active = weighted_points.groupBy(*group_cols).agg(
        expr("array(named_struct('x', min(x), 'y', min_by(y, x))) as centres")
    )
    split_centres = ", ".join(
        f"named_struct('x', widest.mean.x {sign} widest.nudge_x, 'y', widest.mean.y {sign} widest.nudge_y)"
        for sign in "-+"
    )
    # Keep centres sorted so that distance ties are broken the same way in every iteration.
    next_centres = f"sort_array(if(splits, concat(array_remove(means, widest.mean), array({split_centres})), means)) as centres"

    converged = []
    while True:
        shard_centres = active.join(
            sharded_groups, list(group_cols), "left"
        ).selectExpr(
            *group_cols,
            "centres",
            "explode(sequence(0, coalesce(_shares, 1) - 1)) as _share",
        )
        step_results = materialize(
            _lloyd_step(weighted_points, shard_centres, group_cols, k)
            .selectExpr("*", f"size(means) < {k} and widest is not null as splits")
            .selectExpr(
                "*", f"not splits and gain <= {tolerance} * cost + 0.01 as settled"
            )
        )
        converged.append(step_results.filter("settled").select(*group_cols, "centres"))
        active = step_results.filter("not settled").selectExpr(
            *group_cols, next_centres
        )
        if active.isEmpty():
            return reduce(DataFrame.union, converged)


def _lloyd_step(
    weighted_points: DataFrame, centres: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Compute each group's ``cost``, cluster ``means`` and the cost reduction (``gain``) from updating the centres.

    ``widest`` is the most dispersed cluster with multiple distinct points, along with a small offset on its
    higher-variance axis for splitting it.
    """

    def build_split_expr(axis: str) -> str:
        scatter = f"sum(weight * d{axis} * d{axis}) - pow(sum(weight * d{axis}), 2) / sum(weight)"
        offsets = ", ".join(
            f"{f'(max({v}) - min({v})) / 1000' if v == axis else '0d'} as nudge_{v}"
            for v in "xy"
        )
        return f"if(max({axis}) > min({axis}), struct({scatter} as scatter, {offsets}), null)"

    widest = "max(if(split is null, null, struct(split.scatter, mean, split.nudge_x, split.nudge_y))) as widest"
    return (
        _assign_clusters(
            weighted_points.join(centres.hint("shuffle_hash"), [*group_cols, "_share"]),
            k,
        )
        .selectExpr("*", "x - centre.x as dx", "y - centre.y as dy")
        .groupBy(
            *group_cols, expr("centre.x as centre_x"), expr("centre.y as centre_y")
        )
        .agg(
            expr(
                "named_struct('x', sum(weight * x) / sum(weight), 'y', sum(weight * y) / sum(weight)) as mean"
            ),
            expr("sum(weight * (dx * dx + dy * dy)) as cost"),
            expr(
                "(pow(sum(weight * dx), 2) + pow(sum(weight * dy), 2)) / sum(weight) as gain"
            ),
            expr(
                f"greatest({build_split_expr('x')}, {build_split_expr('y')}) as split"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            expr(
                "sort_array(collect_list(named_struct('x', centre_x, 'y', centre_y))) as centres"
            ),
            expr("collect_list(mean) as means"),
            expr("sum(cost) as cost"),
            expr("sum(gain) as gain"),
            expr(widest),
        )
    )
