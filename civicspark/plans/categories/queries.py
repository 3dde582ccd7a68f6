"""Category jobs and reports over the tables in a data directory. Jobs that write use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from civicspark.plans.categories import recovery, tree
from civicspark.plans.predictions import publish_predictions
from civicspark.session import materialize, repartition_evenly
from civicspark.sinks.warehouse import Warehouse
from civicspark.sources.tables import load, table_path


def _load_lookup_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "sites"), load(spark, data_dir, "directory_responses")


def _load_category_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: load(spark, data_dir, name) for name in ("categories", "responsibilities")
    }


def resume_category_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart of the category sync on copies of the stored tables."""
    warehouse = Warehouse.scratch(spark, **_load_category_tables(spark, data_dir))
    return recovery.simulate_restart(
        table_path(data_dir, "category_sheets"),
        warehouse,
        *_load_lookup_tables(spark, data_dir)
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored category trees into a routing catalogue."""
    return tree.build_routing_catalogue(**_load_category_tables(spark, data_dir))


def category_tree_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored categories and responsibilities."""
    return tree.validate_categories(**_load_category_tables(spark, data_dir))


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored category to its root category, reporting broken parent references and cycles."""
    return tree.resolve_ancestry(load(spark, data_dir, "categories"))


def similar_category_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sites whose category trees are similar enough to share a category sheet."""
    return tree.find_similar_trees(load(spark, data_dir, "categories"))
