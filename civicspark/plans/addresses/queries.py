"""Address jobs and reports over the tables in a data directory. Those that write output use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from civicspark.plans.addresses import (
    changes,
    places,
    profile,
    quality,
    roads,
    search,
    streets,
)
from civicspark.plans.addresses.district_model import predict_districts
from civicspark.plans.predictions import publish_predictions
from civicspark.sinks.warehouse import Warehouse
from civicspark.sources.tables import load


def _load_raw_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_addresses")


def address_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged values that the address import would reject."""
    return quality.violations(
        _load_raw_addresses(spark, data_dir), load(spark, data_dir, "districts")
    )


def address_import_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged lines by import outcome: loaded, rejected or dropped, with the reason."""
    return quality.summarise_import_outcomes(
        _load_raw_addresses(spark, data_dir), load(spark, data_dir, "districts")
    )


def street_name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street names whose addresses the import would duplicate through join fan-out."""
    return quality.compute_name_fanout(
        _load_raw_addresses(spark, data_dir), load(spark, data_dir, "districts")
    )


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate addresses in the extract."""
    return quality.find_duplicates(_load_raw_addresses(spark, data_dir))


def unmatched_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown district names with their best fuzzy match."""
    return quality.find_unmatched_districts(
        _load_raw_addresses(spark, data_dir), load(spark, data_dir, "districts")
    )


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt street names that would be imported as separate streets."""
    return quality.find_spelling_variants(_load_raw_addresses(spark, data_dir))


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of objects, street names and streets per site and overall."""
    return profile.profile_extract(_load_raw_addresses(spark, data_dir))


def frequent_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent street names across all sites."""
    return profile.find_frequent_names(_load_raw_addresses(spark, data_dir))


def address_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses on map grids of 100 m, 1 km and 10 km."""
    return profile.build_density_grid(_load_raw_addresses(spark, data_dir))


def location_search_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write location search entries for localities, districts and streets."""
    entries = search.build_search_entries(_load_raw_addresses(spark, data_dir))
    return Warehouse.scratch(spark, search_entries=entries).read("search_entries")


def geocode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode incoming addresses by street and house number."""
    return search.geocode(
        load(spark, data_dir, "address_changes"), _load_raw_addresses(spark, data_dir)
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known address for every incoming position."""
    return search.reverse_geocode(
        load(spark, data_dir, "address_changes"), _load_raw_addresses(spark, data_dir)
    )


def street_side_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive house number ranges and a line geometry for each side of every street."""
    return streets.compute_side_ranges(_load_raw_addresses(spark, data_dir))


def interpolate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate positions for addresses without valid coordinates."""
    return streets.interpolate_points(_load_raw_addresses(spark, data_dir))


def approx_spacing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of street segment length per site to assess street line quality."""
    return streets.compute_spacing_quantiles(_load_raw_addresses(spark, data_dir))


def misplaced_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier address points that would distort their street's line geometry."""
    return roads.flag_misplaced_addresses(_load_raw_addresses(spark, data_dir))


def street_centre_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed centre line for every street."""
    return roads.build_centre_lines(_load_raw_addresses(spark, data_dir))


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish streets that cross district boundaries from unrelated streets with the same name."""
    return streets.find_street_components(_load_raw_addresses(spark, data_dir))


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into contiguous settlements."""
    return places.find_settlements(_load_raw_addresses(spark, data_dir))


def postcode_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each postcode per site."""
    return places.compute_postcode_hulls(_load_raw_addresses(spark, data_dir))


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site's addresses into four compact management zones."""
    return places.assign_service_zones(_load_raw_addresses(spark, data_dir))


def predict_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a district for the addresses that the import would drop, and report the holdout accuracy."""
    warehouse = Warehouse.scratch(spark)
    predictions = predict_districts(
        _load_raw_addresses(spark, data_dir), load(spark, data_dir, "districts")
    )
    publish_predictions(predictions, warehouse, "predicted_districts")
    return warehouse.read("predicted_districts")


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of every address version in the change feed."""
    return changes.build_version_history(load(spark, data_dir, "address_changes"))
