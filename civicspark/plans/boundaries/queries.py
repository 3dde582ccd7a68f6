"""Boundary and area jobs and reports over the tables in a data directory. Jobs that write use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions import ewkt
from civicspark.plans.boundaries import features
from civicspark.session import repartition_evenly
from civicspark.sinks.warehouse import Warehouse
from civicspark.sources.tables import load, table_path


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_evenly(load(spark, data_dir, "wfs_responses"))


def service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved responses that contain errors and must not be imported."""
    return features.find_service_errors(_load_responses(spark, data_dir))


def feature_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feature's GML into one row per polygon."""
    return features.build_polygon_table(_load_responses(spark, data_dir))


def select_features_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by each site's keys, apply the WFS feature limit and report how many are dropped."""
    return features.select_features_with_limit(
        load(spark, data_dir, "wfs_responses"), load(spark, data_dir, "sites")
    )


def site_settings_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site settings that are missing or match no features."""
    return features.validate_site_settings(
        load(spark, data_dir, "wfs_responses"), load(spark, data_dir, "sites")
    )


def admin_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the administrative hierarchy of municipalities, associations and counties."""
    return features.build_admin_hierarchy(_load_responses(spark, data_dir))
