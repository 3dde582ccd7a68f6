"""Batch and streaming readers for the Parquet tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from civicspark import filesystem
from civicspark.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table at ``path`` using the schema registered under ``name``."""
    filesystem.require_exists(spark, path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), name)


def stream_parquet(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the schema registered under ``name``."""
    filesystem.require_exists(spark, path)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    pattern = (
        path if filesystem.is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
