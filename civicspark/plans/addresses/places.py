"""Areas derived from address points: settlements, postcode areas and service zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from civicspark.functions import ewkt, geometry
from civicspark.operators.clustering import k_means, with_nearest_centre
from civicspark.operators.graphs import connected_components, with_component
from civicspark.operators.spatial.hulls import compute_convex_hulls
from civicspark.operators.spatial.proximity import find_linked_cells, with_cell
from civicspark.plans.addresses.points import filter_valid_points
from civicspark.session import materialize


def find_settlements(lines: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Cluster lines across all sites into settlements: connected components of points at most ``radius_m`` apart."""
    by_point = filter_valid_points(lines).groupBy("x", "y", "site_id")
    points = materialize(
        with_cell(
            by_point.agg(expr("min(line_id) as line_id"), expr("count(*) as n")),
            radius_m,
        )
    )
    components = connected_components(find_linked_cells(points, [], radius_m), [])
    return (
        with_component(points, components, [], "cell")
        .groupBy("component")
        .agg(
            expr("min(line_id) as settlement_id"),
            expr("sum(n) as n_lines"),
            expr("count(distinct site_id) as n_sites"),
            *geometry.extent_aggregates(),
        )
        .drop("component")
    )


def compute_postcode_hulls(lines: DataFrame) -> DataFrame:
    """Compute the convex hull per site and five-digit postcode. The hull is null if the points are collinear."""
    postcode_points = filter_valid_points(
        lines.filter(col("plz").rlike(r"\A[0-9]{5}\z"))
    )
    return (
        compute_convex_hulls(postcode_points, ["site_id", "plz"])
        .withColumn(
            "rings",
            expr(
                "if(size(corners) < 3, null, array(array_append(corners, corners[0])))"
            ),
        )
        .select(
            "site_id",
            "plz",
            "n_points",
            ewkt.polygon("rings").alias("geom_ewkt"),
            geometry.length("rings[0]").alias("perimeter_m"),
        )
    )


def assign_service_zones(lines: DataFrame, n_zones: int = 4) -> DataFrame:
    """Cluster each site's valid points into compact zones with k-means, returning each line's zone and its centroid."""
    points = materialize(
        filter_valid_points(lines).select("line_id", "site_id", "x", "y")
    )
    return with_nearest_centre(
        points, k_means(points, ["site_id"], n_zones), ["site_id"], n_zones
    ).selectExpr(
        "line_id",
        "site_id",
        "cluster as zone_no",
        "centre.x as centre_x",
        "centre.y as centre_y",
    )
