"""District reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civicspark.plans.districts import locating, outlines
from civicspark.session import materialize, repartition_evenly
from civicspark.sources.tables import load


def district_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geometry metrics and address density for every stored district."""
    return outlines.compute_district_metrics(
        load(spark, data_dir, "districts"), load(spark, data_dir, "raw_addresses")
    )


def geometry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored district and area geometries that are missing or invalid."""

    def load_geoms(table: str, id_col: str) -> DataFrame:
        df = load(spark, data_dir, table)
        return df.selectExpr(
            f"'{table}' as source_table", "site_id", f"{id_col} as object_id", "geom"
        )

    return outlines.validate_geometries(
        load_geoms("districts", "district_id").union(load_geoms("areas", "area_id"))
    )


def district_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent districts and the length of their shared border."""
    return outlines.find_neighbours(load(spark, data_dir, "districts"))


def district_area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each district covered by each management area."""
    return outlines.compute_area_overlap(
        load(spark, data_dir, "districts"), load(spark, data_dir, "areas")
    )


def simplify_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify district geometries for web maps."""
    return outlines.simplify_outlines(
        repartition_evenly(load(spark, data_dir, "districts"))
    )


def address_district_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each address's district name against the district geometry that contains the address."""
    addresses = load(spark, data_dir, "raw_addresses")
    return locating.check_districts(addresses, load(spark, data_dir, "districts"))


def address_area_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to the management areas that cover it."""
    return locating.assign_areas(
        load(spark, data_dir, "raw_addresses"), load(spark, data_dir, "areas")
    )
