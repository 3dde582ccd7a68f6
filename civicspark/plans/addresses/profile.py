"""Data profiling for an extract: counts, frequent names and density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from civicspark.plans.addresses.points import filter_valid_points
from civicspark.session import materialize

# 2^14 registers give a standard error of 0.8%. Sketches of small sites stay sparse.
_SKETCH_BITS = 14


def profile_extract(lines: DataFrame) -> DataFrame:
    """Compute exact line counts and approximate distinct counts of objects, street names and streets.

    Returns one row per site and an overall row with a null ``site_id``. The input is scanned once; the overall row
    merges the per-site HyperLogLog sketches.
    """
    metric_cols = {
        "n_objects": ["oi"],
        "n_street_names": ["stn"],
        "n_streets": ["site_id", "pot", "stn"],
    }
    sketches = []
    for name, columns in metric_cols.items():
        not_null_sql = " and ".join(f"{column} is not null" for column in columns)
        hash_sql = f"if({not_null_sql}, xxhash64({', '.join(columns)}), null)"
        sketches.append(expr(f"hll_sketch_agg({hash_sql}, {_SKETCH_BITS}) as {name}"))
    per_site = lines.groupBy("site_id").agg(count("*").alias("n_lines"), *sketches)
    overall = per_site.selectExpr(
        "bigint(null)",
        "coalesce(sum(n_lines), 0)",
        *(f"hll_union_agg({name})" for name in metric_cols),
    )
    return per_site.union(overall).selectExpr(
        "site_id",
        "n_lines",
        *(f"hll_sketch_estimate({name}) as {name}" for name in metric_cols),
    )


def find_frequent_names(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return street names on at least ``min_share`` of the lines that have one, with exact line and site counts."""
    name_counts = materialize(
        lines.filter("stn is not null")
        .groupBy("stn")
        .agg(expr("count(*) as n_lines"), expr("count(distinct site_id) as n_sites"))
    )
    return name_counts.filter(
        col("n_lines") / name_counts.select(F.sum("n_lines")).scalar() >= min_share
    )


def build_density_grid(
    lines: DataFrame, cell_sizes_m: Sequence[int] = (100, 1000, 10000)
) -> DataFrame:
    """Count lines, distinct points and distinct sites per non-empty cell of each grid.

    Every cell size must be a multiple of the first. Only the finest grid is aggregated from the lines; the others are
    rolled up from it.
    """
    base_size = cell_sizes_m[0]
    if any(size % base_size for size in cell_sizes_m):
        raise ValueError(f"cell sizes must be multiples of the first: {cell_sizes_m}")
    cells = filter_valid_points(lines).selectExpr(
        "site_id",
        "x",
        "y",
        f"floor(x / {base_size}) as i",
        f"floor(y / {base_size}) as j",
    )
    # Rows with a null ``site_id`` represent distinct points; the others represent distinct sites.
    partial_counts = (
        cells.groupingSets(
            [["i", "j", "x", "y"], ["i", "j", "site_id"]], "i", "j", "x", "y", "site_id"
        )
        .count()
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, cell_sizes_m))})) as cell_m"
        )
    )
    return partial_counts.groupBy(
        "cell_m",
        expr(f"i * {base_size} div cell_m as cell_x"),
        expr(f"j * {base_size} div cell_m as cell_y"),
    ).agg(
        expr("sum(if(site_id is null, count, 0)) as n_lines"),
        expr("count(x) as n_points"),
        expr("count(distinct site_id) as n_sites"),
    )
