"""Street geometry derived from house numbers and address points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from civicspark.functions.addresses import in_zone
from civicspark.operators.graphs import connected_components, with_component
from civicspark.operators.lines import trace_lines
from civicspark.operators.ordering import with_window_columns
from civicspark.operators.relational import skew_join
from civicspark.operators.spatial.proximity import find_linked_cells, with_cell
from civicspark.plans.addresses.points import (
    STREET_KEYS,
    filter_valid_points,
    filter_numbered_points,
    filter_named_streets,
    with_parsed_numbers,
)
from civicspark.session import materialize

_HOUSE_NUMBER_KEY = [*STREET_KEYS, "house_number"]


def compute_side_ranges(addresses: DataFrame) -> DataFrame:
    """Compute the house number range, missing number count and linestring for each street's odd and even sides."""
    house_numbers = materialize(
        filter_numbered_points(addresses)
        .filter("house_number > 0")
        .groupBy(*_HOUSE_NUMBER_KEY)
        .agg(expr("min_by(x, line_id) as x"), expr("min_by(y, line_id) as y"))
        .selectExpr("*", "if(house_number % 2 = 1, 'odd', 'even') as side")
    )
    side_keys = [*STREET_KEYS, "side"]
    ranges = house_numbers.groupBy(*side_keys).agg(
        expr("min(house_number) as first_number"),
        expr("max(house_number) as last_number"),
        expr("count(*) as n_numbers"),
        expr(
            "(max(house_number) - min(house_number)) div 2 + 1 - count(*) as n_missing"
        ),
    )
    return ranges.join(
        trace_lines(house_numbers, side_keys, suffix="''").select(
            *side_keys, "line_ewkt"
        ),
        side_keys,
    )


def interpolate_points(addresses: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates of numbered addresses from others on the same side of the street.

    ``basis`` is ``same_number`` if other addresses with that house number have valid coordinates, ``interpolated`` if
    the nearest lower and higher numbers with valid coordinates are used, and otherwise ``none``. Positions are never
    extrapolated.
    """
    side_keys = [*STREET_KEYS, "parity"]
    valid_coordinates = {axis: when(in_zone(), col(axis)) for axis in "xy"}
    numbered_addresses = materialize(
        with_parsed_numbers(filter_named_streets(addresses))
        .filter("house_number is not null")
        .withColumns(valid_coordinates)
        .selectExpr(
            "line_id", *_HOUSE_NUMBER_KEY, "pmod(house_number, 2) as parity", "x", "y"
        )
    )
    sides_with_gaps = (
        numbered_addresses.filter("x is null").select(*side_keys).distinct()
    )
    # Average the valid points into one anchor per house number. Its null gap_id sorts before that number's gaps.
    anchors_and_gaps = (
        skew_join(numbered_addresses, sides_with_gaps, side_keys)
        .groupBy(
            *side_keys, "house_number", expr("if(x is null, line_id, null) as gap_id")
        )
        .agg(expr("avg(x) as x"), expr("avg(y) as y"))
    )
    anchor_expr = (
        "if(gap_id is null, struct(bigint(house_number) as number, x, y), null)"
    )
    gaps = with_window_columns(
        anchors_and_gaps,
        side_keys,
        ["house_number", "gap_id"],
        before={"below": anchor_expr},
        after={"above": anchor_expr},
    ).filter("gap_id is not null")
    basis_expr = """case when below.number = house_number then 'same_number'
                    when below is not null and above is not null then 'interpolated' else 'none' end"""
    fraction = "(house_number - below.number) / (above.number - below.number)"
    coordinate_exprs = (
        f"if(below.number = house_number, below.{axis}, below.{axis} + (above.{axis} - below.{axis}) * {fraction}) as {axis}"
        for axis in "xy"
    )
    return gaps.selectExpr(
        "gap_id as line_id", "site_id", f"{basis_expr} as basis", *coordinate_exprs
    )


def compute_spacing_quantiles(addresses: DataFrame) -> DataFrame:
    """Compute the number of street line segments and approximate quantiles of their lengths for each site."""
    points = filter_numbered_points(addresses).select(
        *_HOUSE_NUMBER_KEY, "adz", "x", "y", "line_id"
    )
    order_by = ["house_number", "adz", "x", "y", "line_id"]
    return (
        with_window_columns(
            points, STREET_KEYS, order_by, before={"previous_x": "x", "previous_y": "y"}
        )
        .filter("previous_x is not null")
        .groupBy("site_id")
        .agg(
            expr("count(*) as n_segments"),
            expr(
                "percentile_approx(hypot(x - previous_x, y - previous_y), array(0.5, 0.9, 0.99), 2000) as q"
            ),
        )
        .selectExpr(
            "site_id", "n_segments", "q[0] as p50_m", "q[1] as p90_m", "q[2] as p99_m"
        )
    )


def find_street_components(
    addresses: DataFrame, max_distance_m: float = 100.0
) -> DataFrame:
    """Distinguish streets that cross district boundaries from separate streets with the same name.

    A section is a street name within one district. Sections form one connected component if they are linked by a chain
    of sections, each within ``max_distance_m`` of the next. ``first_pot`` is the component's first district by name.
    """
    name_keys = ["site_id", "stn"]
    points = materialize(
        filter_valid_points(filter_named_streets(addresses))
        .select(*STREET_KEYS, "x", "y")
        .distinct()
    )
    sections = points.select(*STREET_KEYS).distinct()
    multi_district_names = (
        sections.groupBy(*name_keys).count().filter("count > 1").select(*name_keys)
    )
    gridded_points = materialize(
        with_cell(skew_join(points, multi_district_names, name_keys), max_distance_m)
    )

    # Sections in the same grid cell are connected, so one representative per cell is enough.
    representatives = gridded_points.groupBy(*name_keys, "cell").agg(
        F.min("pot").alias("host")
    )
    same_cell_edges = skew_join(
        gridded_points, representatives, [*name_keys, "cell"]
    ).selectExpr(*name_keys, "pot as a", "host as b")
    cross_cell_edges = find_linked_cells(gridded_points, name_keys, max_distance_m)
    for endpoint in "ab":
        cross_cell_edges = (
            cross_cell_edges.withColumnRenamed(endpoint, "cell")
            .join(representatives, [*name_keys, "cell"])
            .drop("cell")
        )
        cross_cell_edges = cross_cell_edges.withColumnRenamed("host", endpoint)

    labels = connected_components(
        same_cell_edges.unionByName(cross_cell_edges), name_keys
    )
    labelled_sections = materialize(with_component(sections, labels, name_keys, "pot"))
    components = labelled_sections.groupBy(*name_keys, "component").agg(
        expr("min(pot) as first_pot"), expr("count(*) as n_sections")
    )
    same_name_counts = components.groupBy(*name_keys).agg(
        expr("count(*) - 1 as n_namesakes")
    )
    return skew_join(
        skew_join(labelled_sections, components, [*name_keys, "component"]),
        same_name_counts,
        name_keys,
    ).select(*name_keys, "pot", "first_pot", "n_sections", "n_namesakes")
