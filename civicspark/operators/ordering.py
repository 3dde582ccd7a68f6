"""Row numbers, running totals and lag/lead values that scale to arbitrarily large groups.

A window partitioned by group sorts each group in a single task. These operators instead range-partition on both the
group and sort columns, which splits a large group into blocks. Each block is scanned independently, and the results
are then adjusted using one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from civicspark.operators.relational import skew_join
from civicspark.session import materialize

_CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, str] | None = None,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns computed from the preceding or following rows of the same group.

    Each mapping is from output column name to SQL expression. ``totals`` computes a running sum that includes the
    current row. ``before`` and ``after`` take the nearest non-null value from the preceding and following rows,
    respectively. If ``group_cols`` is empty, all rows form a single group.
    """
    if not group_cols:
        single_group_df = df.withColumn("_whole", lit(0))
        return with_window_columns(
            single_group_df,
            ["_whole"],
            order_by,
            totals=totals,
            before=before,
            after=after,
        ).drop("_whole")

    # Materialize so that block IDs and row positions stay stable across task retries.
    blocks_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() as _block",
            "monotonically_increasing_id() as _position",
        )
    )

    def cross_block_window_sql(direction: str) -> str:
        return f"over (partition by {', '.join(group_cols)} order by _block {direction} {_PRECEDING_FRAME})"

    def block_window_sql(direction: str, frame: str = _PRECEDING_FRAME) -> str:
        return f"over (partition by {', '.join(group_cols)}, _block order by _position {direction} {frame})"

    summary_exprs = []
    carry_exprs = []
    output_exprs = []
    for name, expr in (totals or {}).items():
        summary_exprs.append(f"sum({expr}) as _{name}")
        carry_exprs.append(f"sum(_{name}) {cross_block_window_sql('asc')} as _{name}")
        output_exprs.append(
            f"sum({expr}) {block_window_sql('asc', _CUMULATIVE_FRAME)} + coalesce(_{name}, 0) as {name}"
        )
    for exprs, agg_func, direction in (
        (before, "max_by", "asc"),
        (after, "min_by", "desc"),
    ):
        for name, expr in (exprs or {}).items():
            summary_exprs.append(
                f"{agg_func}({expr}, _position) filter (where ({expr}) is not null) as _{name}"
            )
            carry_exprs.append(
                f"last(_{name}, true) {cross_block_window_sql(direction)} as _{name}"
            )
            output_exprs.append(
                f"coalesce(last({expr}, true) {block_window_sql(direction)}, _{name}) as {name}"
            )

    # Only a block's first and last groups can span other blocks, so this has at most two rows per partition.
    join_key_sql = f"struct({', '.join(group_cols)}, _block) as _part"
    carry_df = (
        blocks_df.groupBy(*group_cols, "_block")
        .agg(*map(F.expr, summary_exprs))
        .selectExpr(
            join_key_sql,
            f"count(*) over (partition by {', '.join(group_cols)}) as _blocks",
            *carry_exprs,
        )
        .filter("_blocks > 1")
    )
    return (
        blocks_df.selectExpr("*", join_key_sql)
        .join(broadcast(carry_df), "_part", "left")
        .selectExpr(*df.columns, *output_exprs)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the bigint column ``output_col`` with consecutive row numbers per group, starting at 1."""
    return with_window_columns(df, group_cols, order_by, totals={output_col: "1"})


def assign_next_ids(
    df: DataFrame,
    existing_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    id_col: str,
) -> DataFrame:
    """Assign sequential IDs per group, continuing from the maximum ``id_col`` in ``existing_df`` or starting at 1."""
    max_ids_df = existing_df.groupBy(*group_cols).agg(F.max(id_col).alias("_highest"))
    numbered_df = skew_join(
        with_row_number(df, group_cols, order_by, id_col),
        max_ids_df,
        group_cols,
        "left",
    )
    return numbered_df.withColumn(
        id_col, F.expr(f"{id_col} + coalesce(_highest, 0)")
    ).drop("_highest")
