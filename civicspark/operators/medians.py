"""Exact grouped medians that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from civicspark.operators.ordering import with_window_columns
from civicspark.operators.relational import skew_join, split_by_group_size

# Groups above this row count are never collected into a single task.
_MAX_SMALL_GROUP_ROWS = 10_000


def compute_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket_width: float,
) -> DataFrame:
    """Compute the median of each of ``value_cols`` per group, averaging the two middle values for even counts.

    Small groups are shuffled once and sorted. The built-in aggregate would also collect a large group into a single
    task, so large groups instead use a histogram to locate the one or two buckets containing the middle ranks, and
    only those buckets are sorted. Choose ``bucket_width`` so that the value range spans at most roughly ten thousand
    buckets. Group and value columns must be non-null, and ``df`` is scanned multiple times.
    """

    def median_sql(name: str) -> str:
        low, high = (
            f"double({name}[int((size({name}) - {offset}) div 2)])" for offset in (1, 0)
        )
        return f"({low} + {high}) / 2 as {name}"

    small_groups_df, large_groups_df = split_by_group_size(
        df, group_cols, _MAX_SMALL_GROUP_ROWS
    )
    sorted_df = small_groups_df.groupBy(*group_cols).agg(
        *(sort_array(collect_list(name)).alias(name) for name in value_cols)
    )
    small_medians_df = sorted_df.selectExpr(*group_cols, *map(median_sql, value_cols))
    if large_groups_df is None:
        return small_medians_df
    unpivoted_df = large_groups_df.unpivot(
        list(group_cols), list(value_cols), "_column", "_value"
    )
    return small_medians_df.union(
        _find_middle_values(unpivoted_df, [*group_cols, "_column"], bucket_width)
        .groupBy(*group_cols)
        .agg(
            *(
                expr(f"avg(_value) filter (where _column = '{name}') as {name}")
                for name in value_cols
            )
        )
    )


def _find_middle_values(
    df: DataFrame, group_cols: Sequence[str], bucket_width: float
) -> DataFrame:
    """Return the one or two distinct values at each group's middle ranks."""
    bucketed_df = df.withColumn("_bucket", expr(f"floor(_value / {bucket_width})"))
    group_window = Window.partitionBy(*group_cols)
    middle_buckets_df = (
        bucketed_df.groupBy(*group_cols, "_bucket")
        .count()
        .withColumns(
            {
                "_total": F.sum("count").over(group_window),
                "_through": F.sum("count").over(group_window.orderBy("_bucket")),
            }
        )
        # Compute the middle ranks relative to the start of the bucket.
        .selectExpr(
            "*",
            "(_total + 1) div 2 - (_through - count) as _low",
            "(_total + 2) div 2 - (_through - count) as _high",
        )
        .filter("_high >= 1 and _low <= count")
        .select(*group_cols, "_bucket", "_low", "_high")
    )
    candidates_df = skew_join(bucketed_df, middle_buckets_df, [*group_cols, "_bucket"])
    value_counts_df = candidates_df.groupBy(*candidates_df.columns).count()
    ranked_df = with_window_columns(
        value_counts_df,
        [*group_cols, "_bucket"],
        ["_value"],
        totals={"_through": "count"},
    )
    return ranked_df.filter("_high > _through - count and _low <= _through")
