"""Metrics, validation, adjacency and simplification for stored geometries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from civicspark.functions import ewkt, geometry
from civicspark.operators.relational import violated_rules, skew_join
from civicspark.operators.spatial.containment import with_covering_shapes
from civicspark.operators.spatial.edges import (
    EDGE,
    crossings,
    explode_edges,
    explode_polygons,
    undirected,
)
from civicspark.operators.spatial.overlap import compute_intersection_areas
from civicspark.operators.spatial.simplify import simplify_geometry
from civicspark.session import materialize

DISTRICT_KEY = ["site_id", "district_id"]
FLAT_RING_M2 = 0.01


def compute_district_metrics(districts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute each district's polygon and hole counts, area, perimeter and address density (joined by name)."""
    address_counts = addresses.groupBy("site_id", expr("pot as district_name")).count()
    metrics = districts.select(
        *DISTRICT_KEY,
        "district_name",
        expr("array_size(geom) as n_polygons"),
        expr("array_size(flatten(geom)) - array_size(geom) as n_holes"),
        geometry.area("geom").alias("area_m2"),
        geometry.perimeter("geom").alias("perimeter_m"),
    )
    return skew_join(
        metrics, address_counts, ["site_id", "district_name"], "left"
    ).selectExpr(
        "* except (district_name, count)",
        "coalesce(count, 0) as n_lines",
        "if(area_m2 >= 1, coalesce(count, 0) * 1e6 / area_m2, null) as lines_per_km2",
    )


def validate_geometries(geometries: DataFrame) -> DataFrame:
    """Return one row per geometry and violated ``rule``. All columns other than ``geom`` form the key.

    The rules are ``no_geometry``, ``repeated_vertex``, ``flat_ring``, ``self_crossing`` and ``stray_hole`` (a hole
    that extends outside its shell).
    """
    key_cols = [name for name in geometries.columns if name != "geom"]
    rings = geometries.selectExpr(
        *key_cols, "posexplode_outer(flatten(geom)) as (ring_no, ring)"
    )
    ring_rules = {
        "no_geometry": "ring is null",
        "repeated_vertex": "array_contains(zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> a = b), true)",
        "flat_ring": geometry.ring_area("ring") < FLAT_RING_M2,
    }

    shell_key = [*key_cols, "shell_no"]
    holed_polygons = geometries.selectExpr(
        *key_cols, "posexplode(geom) as (shell_no, rings)"
    ).filter("size(rings) > 1")
    hole_vertices = holed_polygons.selectExpr(
        *shell_key, "inline(flatten(slice(rings, 2, size(rings))))"
    ).distinct()
    shells = holed_polygons.selectExpr(*shell_key, "array(slice(rings, 1, 1)) as geom")
    uncovered = with_covering_shapes(
        hole_vertices, shells, shell_key, col("shell_no")
    ).filter("size(covering) = 0")

    violations = [
        rings.select(*key_cols, explode(violated_rules(ring_rules)).alias("rule")),
        crossings(rings.filter("ring is not null"), [*key_cols, "ring_no"]).selectExpr(
            *key_cols, "'self_crossing'"
        ),
        uncovered.selectExpr(*key_cols, "'stray_hole'"),
    ]
    return reduce(DataFrame.union, violations).distinct()


def find_neighbours(districts: DataFrame) -> DataFrame:
    """Return pairs of districts that share edges, within or across sites, with the length of the shared border."""
    edges = undirected(
        explode_edges(explode_polygons(districts.select(*DISTRICT_KEY, "geom")))
    )
    district_edges = materialize(
        edges.selectExpr(*EDGE, "struct(site_id, district_id) as own").distinct()
    )
    return (
        skew_join(
            district_edges,
            district_edges.withColumnRenamed("own", "other").hint("merge"),
            EDGE,
        )
        .filter("own < other")
        .groupBy("own", "other")
        .agg(
            expr("count(*) as n_edges"),
            expr("sum(hypot(x2 - x1, y2 - y1)) as border_m"),
        )
        .selectExpr(
            "own.*",
            "other.site_id as other_site_id",
            "other.district_id as other_district_id",
            "n_edges",
            "border_m",
        )
    )


def compute_area_overlap(
    districts: DataFrame, areas: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Compute the share of each district covered by each management area of the same site.

    Overlaps below ``min_share`` are dropped as slivers caused by digitising the same border twice. Districts
    smaller than one square metre are also excluded.
    """
    return (
        compute_intersection_areas(
            districts, areas, ["site_id"], "district_id", "area_id"
        )
        .filter(f"left_m2 >= 1 and shared_m2 >= {min_share} * left_m2")
        .selectExpr(
            *DISTRICT_KEY, "area_id", "least(shared_m2 / left_m2, 1d) as overlap_share"
        )
    )


def simplify_outlines(districts: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    """Simplify each district's geometry, staying within ``tolerance_m`` of the original."""
    return districts.withColumn(
        "simple", simplify_geometry("geom", tolerance_m)
    ).select(
        *DISTRICT_KEY,
        geometry.vertex_count("geom").alias("n_before"),
        geometry.vertex_count("simple").alias("n_after"),
        ewkt.format_multipolygon("simple").alias("geom_ewkt"),
    )
