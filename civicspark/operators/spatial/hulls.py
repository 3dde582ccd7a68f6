"""Convex hulls of groups of points."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from civicspark.operators.relational import skew_join
from civicspark.operators.spatial.rings import unpack
from civicspark.schemas import VERTEX_TYPE
from civicspark.session import materialize

# Orientation tests use integer micrometres so that floating-point error does not break collinearity.
_UNITS_PER_METRE = 1_000_000
# Projections of a point onto eight directions, counter-clockwise from east.
_DIRECTIONS = ["x", "x + y", "y", "y - x", "-x", "-x - y", "-y", "x - y"]


def compute_convex_hulls(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's distinct point count (``n_points``) and convex hull vertices (``corners``).

    Vertices are ordered counter-clockwise from the lowest x, y. Points well inside the octagon of a group's extreme
    points cannot be hull vertices, which prunes nearly all of them (Akl-Toussaint heuristic). The rest are reduced to
    partial hulls within each partition and then merged, since the hull of the partial hulls is the overall hull.
    """
    distinct_df = materialize(points_df.select(*group_cols, "x", "y").distinct())
    extremes_sql = ", ".join(
        f"struct(max_by(x, {projection}) as x, max_by(y, {projection}) as y)"
        for projection in _DIRECTIONS
    )
    octagons_df = distinct_df.groupBy(*group_cols).agg(
        expr("count(*) as n_points"), expr(f"array({extremes_sql}) as o")
    )
    octagons_df = materialize(octagons_df)
    candidates_df = skew_join(distinct_df, octagons_df, group_cols).filter(
        f"not ({_inside_octagon_sql()})"
    )

    schema = distinct_df.selectExpr(
        *group_cols, f"cast(null as array<{VERTEX_TYPE}>) as corners"
    ).schema
    hulls_df = (
        candidates_df.select(*group_cols, "x", "y")
        .sortWithinPartitions(*group_cols, "x", "y")
        .mapInArrow(_compute_partial_hulls, schema)
        .groupBy(*group_cols)
        .agg(expr("sort_array(flatten(collect_list(corners))) as corners"))
        .withColumn(
            "corners", arrow_udf(_monotone_chain, f"array<{VERTEX_TYPE}>")("corners")
        )
    )
    return octagons_df.drop("o").join(hulls_df, list(group_cols))


def _inside_octagon_sql() -> str:
    """Return a SQL predicate: octagon ``o`` is not a single point, and ``x``, ``y`` is at least 1 mm inside it."""
    conditions = ["(o[0] != o[4] or o[2] != o[6])"]
    for a, b in ((f"o[{i}]", f"o[{(i + 1) % 8}]") for i in range(8)):
        dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
        conditions.append(
            f"{dx} * (y - {a}.y) - {dy} * (x - {a}.x) >= 0.001 * (abs{dx} + abs{dy})"
        )
    return " and ".join(conditions)


def _compute_partial_hulls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_cols = batch.schema.names[:-2]
        grouped = (
            pa.table(batch)
            .group_by(group_cols, use_threads=False)
            .aggregate([("x", "list"), ("y", "list")])
        )
        x = grouped["x_list"].combine_chunks()
        y = grouped["y_list"].combine_chunks()
        points = pa.ListArray.from_arrays(
            x.offsets, pa.StructArray.from_arrays([x.values, y.values], ["x", "y"])
        )
        yield from grouped.select(group_cols).append_column(
            "corners", _monotone_chain(points)
        ).to_batches()


def _monotone_chain(sorted_points: pa.Array) -> pa.Array:
    """Compute each list's convex hull with Andrew's monotone chain. Points must be distinct and sorted by x, y."""
    vertices, input_offsets = unpack(sorted_points)
    x, y = (
        (axis.to_numpy() * _UNITS_PER_METRE).round().astype("int64").tolist()
        for axis in vertices.flatten()
    )

    def build_half_hull(indices: range) -> list[int]:
        stack = []
        for c in indices:
            while len(stack) > 1:
                a, b = stack[-2:]
                if (x[b] - x[a]) * (y[c] - y[a]) > (y[b] - y[a]) * (x[c] - x[a]):
                    break
                stack.pop()
            stack.append(c)
        return stack

    hull_indices, hull_offsets = [], [0]
    for start, end in zip(input_offsets, input_offsets[1:]):
        hull_indices += (
            build_half_hull(range(start, end))
            + build_half_hull(range(start, end)[::-1])[1:-1]
        )
        hull_offsets.append(len(hull_indices))
    return pa.ListArray.from_arrays(
        pa.array(hull_offsets, pa.int32()),
        vertices.take(pa.array(hull_indices, pa.int64())),
    )
