"""Joins, projections and deduplication that stay efficient under key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    expr,
    inline,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from civicspark.session import materialize


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark does not split a skewed partition if the join shares its partitioning with an upstream or downstream
    aggregate. Adding a hash of the keys as an extra join key prevents this by forcing a dedicated shuffle. The join
    keys must have the same types on both sides.
    """
    key_hash = F.hash(*join_keys)
    joined_df = left_df.withColumn("_route", key_hash).join(
        right_df.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined_df.drop("_route")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows. Assumes narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= max_rows else df


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (``None`` if there are none).

    The small groups are safe to collect into a single task. Counting scans ``df`` once and shuffles only key hashes.
    Keys may be null.
    """
    hashed_df = df.withColumn("_group", xxhash64(*keys))
    large_groups_df = materialize(
        hashed_df.groupBy("_group")
        .count()
        .filter(f"count > {max_rows}")
        .select("_group")
    )
    if large_groups_df.isEmpty():
        return df, None
    large_groups_df = broadcast_if_small(large_groups_df)
    return tuple(
        hashed_df.join(large_groups_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a potentially small ``df`` to a large ``lookup_df``.

    The preserved side of an outer join cannot be broadcast, so even a tiny batch would shuffle the whole lookup
    table. A semi-join, which can broadcast the batch, filters the table first.
    """
    return df.join(
        lookup_df.join(df, list(join_keys), "left_semi"), list(join_keys), "left"
    )


def keep_newer(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key if the key is new or the row sorts after its match in ``existing_df``."""
    sort_key_sql = f"struct({', '.join(order_by)})"
    joined_df = lookup_join(
        keep_last(df, keys, order_by),
        existing_df.selectExpr(*keys, f"{sort_key_sql} as _stored"),
        keys,
    )
    return joined_df.filter(f"_stored is null or {sort_key_sql} > _stored").drop(
        "_stored"
    )


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so that filters do not recompute them.

    Catalyst inlines a projected expression into every predicate that it pushes down. It does not push predicates
    through a generator, so wrapping the expressions in one evaluates each of them once per row.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def _deduplicate_by_key(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Rows are partially aggregated before the shuffle."""
    return _deduplicate_by_key(min_by, df, keys, order_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order. Rows are partially aggregated before the shuffle."""
    return _deduplicate_by_key(max_by, df, keys, order_by)


def violated_rules(rules: Mapping[str, Column | str]) -> Column:
    """Return an array column with the names of the ``rules`` whose condition is true."""
    conditions = {
        name: expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
