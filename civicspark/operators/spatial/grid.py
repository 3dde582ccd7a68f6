"""Spatial joins on bounding boxes (``min_x``, ``min_y``, ``max_x``, ``max_y``).

Each box is indexed at the grid level whose cells are about its own size, so it occupies at most nine cells regardless
of scale. The other side of the join probes every grid level used in its scope. A scope is one or more additional
join key columns, such as the site.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.operators.relational import skew_join

BBOX_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]

_CELL_KEYS = ["_side", "_cell_x", "_cell_y"]
# The cell size is the power of four between half and twice the size of the box.
_CELL_SIZE_SQL = (
    "pow(4, ceil(log(4, greatest(max_x - min_x, max_y - min_y, 0.001d) / 2)))"
)


def _explode_to_cells(boxes_df: DataFrame) -> DataFrame:
    for axis in "xy":
        cells_sql = f"sequence(floor(min_{axis} / _side), floor(max_{axis} / _side))"
        boxes_df = boxes_df.selectExpr("*", f"explode({cells_sql}) as _cell_{axis}")
    return boxes_df


def _meet(
    small_boxes_df: DataFrame,
    large_boxes_df: DataFrame,
    scope_cols: Sequence[str],
    comparison_op: str,
) -> DataFrame:
    """Join overlapping boxes at the larger box's grid level, returning the structs ``small`` and ``large``."""

    def pack_as_struct(boxes_df: DataFrame, alias: str) -> DataFrame:
        fields_sql = ", ".join(
            column for column in boxes_df.columns if column not in scope_cols
        )
        return boxes_df.selectExpr(
            *scope_cols, *BBOX_COLUMNS, f"struct({fields_sql}) as {alias}"
        )

    index_df = pack_as_struct(large_boxes_df, "large").withColumn(
        "_side", expr(_CELL_SIZE_SQL)
    )
    probes_df = skew_join(
        pack_as_struct(small_boxes_df, "small"),
        index_df.select(*scope_cols, "_side").distinct(),
        scope_cols,
    )
    probes_df = probes_df.filter(f"{_CELL_SIZE_SQL} {comparison_op} _side")
    # Two boxes can share several cells. Deduplicate by keeping the cell with the lower-left corner of their overlap.
    overlap_condition = " and ".join(
        f"small.min_{axis} <= large.max_{axis} and large.min_{axis} <= small.max_{axis}"
        f" and floor(greatest(small.min_{axis}, large.min_{axis}) / _side) = _cell_{axis}"
        for axis in "xy"
    )
    return (
        skew_join(
            _explode_to_cells(probes_df).drop(*BBOX_COLUMNS),
            _explode_to_cells(index_df).drop(*BBOX_COLUMNS).hint("merge"),
            [*_CELL_KEYS, *scope_cols],
        )
        .filter(overlap_condition)
        .drop(*_CELL_KEYS)
    )


def join_overlapping_boxes(
    left_df: DataFrame, right_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Join rows whose bounding boxes overlap or touch, returning the structs ``a`` (left) and ``b`` (right)."""
    left_smaller_df = _meet(left_df, right_df, scope_cols, "<=").selectExpr(
        *scope_cols, "small as a", "large as b"
    )
    right_smaller_df = _meet(right_df, left_df, scope_cols, "<").selectExpr(
        *scope_cols, "large as a", "small as b"
    )
    return left_smaller_df.union(right_smaller_df)


def self_join_overlapping_boxes(
    boxes_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return row pairs ``a``, ``b`` whose bounding boxes overlap or touch. Each pair appears in at least one order."""
    return _meet(boxes_df, boxes_df, scope_cols, "<=").selectExpr(
        *scope_cols, "small as a", "large as b"
    )
