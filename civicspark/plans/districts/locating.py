"""Point-in-polygon joins between addresses and stored district or area geometries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from civicspark.operators.relational import broadcast_if_small, skew_join
from civicspark.operators.spatial.containment import with_covering_shapes
from civicspark.plans.addresses.points import with_parsed_numbers


def check_districts(addresses: DataFrame, districts: DataFrame) -> DataFrame:
    """Compare each address's district name with the districts that cover its point.

    The verdict is ``agrees``, ``differs`` or ``uncovered``. Addresses without coordinates are excluded.
    """
    points = (
        with_parsed_numbers(addresses)
        .filter("x is not null")
        .select("line_id", "site_id", "pot", "x", "y")
    )
    verdict = "case when agreeing is not null then 'agrees' when size(covering) = 0 then 'uncovered' else 'differs' end"
    return (
        with_covering_shapes(
            points, districts, ["site_id"], struct("district_id", "district_name")
        )
        .withColumn(
            "agreeing",
            expr("array_min(filter(covering, d -> d.district_name = pot).district_id)"),
        )
        .selectExpr(
            "line_id",
            "site_id",
            f"{verdict} as verdict",
            "coalesce(agreeing, array_min(covering.district_id)) as district_id",
            "size(covering) as n_covering",
        )
    )


def assign_areas(addresses: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per address and covering management area, or one row with a null area if none covers it.

    Addresses without coordinates and sites without any areas are excluded.
    """
    eligible_addresses = skew_join(
        addresses, broadcast_if_small(areas.select("site_id").distinct()), ["site_id"]
    )
    points = (
        with_parsed_numbers(eligible_addresses)
        .filter("x is not null")
        .select("line_id", "site_id", "x", "y")
    )
    return (
        with_covering_shapes(
            points, areas, ["site_id"], struct("area_id", "area_key", "area_name")
        )
        .selectExpr(
            "line_id", "site_id", "size(covering) as n_areas", "inline_outer(covering)"
        )
        .select("line_id", "area_id", "site_id", "area_key", "area_name", "n_areas")
    )
