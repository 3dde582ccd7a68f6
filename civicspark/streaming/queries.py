"""Queries that run each streaming job to completion on a table in ``data_dir``, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from civicspark.functions import ewkt
from civicspark.plans.addresses.points import with_parsed_numbers
from civicspark.sinks.warehouse import Warehouse
from civicspark.sources.tables import load, stream_parquet, table_path
from civicspark.streaming import addresses, boundaries, categories


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), name)


def stream_address_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current addresses from the change feed alone."""
    warehouse = Warehouse.scratch(spark)
    addresses.start_address_upsert(
        _read_stream(spark, data_dir, "address_changes"), warehouse
    ).awaitTermination()
    return with_parsed_numbers(warehouse.read("address_objects")).select(
        "site_id",
        "oi",
        "change_id",
        "changed_at",
        "deleted",
        "stn",
        "house_number",
        "adz",
        "pot",
        "x",
        "y",
    )


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's daily volume and late arrivals."""
    warehouse = Warehouse.scratch(spark)
    addresses.start_change_counts(
        _read_stream(spark, data_dir, "address_changes"), warehouse
    ).awaitTermination()
    return warehouse.read("change_counts")


def stream_boundary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the service boundaries from all responses, keeping the latest valid one per site."""
    warehouse = Warehouse.scratch(spark)
    responses = _read_stream(spark, data_dir, "wfs_responses")
    boundaries.start_boundary_refresh(
        responses, warehouse, load(spark, data_dir, "sites")
    ).awaitTermination()
    return boundaries.get_boundary_status(warehouse)


def stream_area_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all responses into a copy of the management areas."""
    warehouse = Warehouse.scratch(spark, areas=load(spark, data_dir, "areas"))
    responses = _read_stream(spark, data_dir, "wfs_responses")
    boundaries.start_area_sync(
        responses, warehouse, load(spark, data_dir, "sites")
    ).awaitTermination()
    return warehouse.read("areas").select(
        "site_id",
        "area_id",
        "area_key",
        "area_name",
        "response_id",
        ewkt.format_multipolygon("geom").alias("geom_ewkt"),
    )


def stream_category_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync copies of the category tables with all uploads and return the final catalogue."""
    initial_tables = {
        name: load(spark, data_dir, name) for name in ("categories", "responsibilities")
    }
    warehouse = Warehouse.scratch(spark, **initial_tables)
    lookups = load(spark, data_dir, "sites"), load(
        spark, data_dir, "directory_responses"
    )
    categories.start_category_sync(
        _read_stream(spark, data_dir, "category_sheets"), warehouse, *lookups
    ).awaitTermination()
    return warehouse.read("category_catalogue")
