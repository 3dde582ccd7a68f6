"""Standard corpus columns, and helpers that filter the source rows by operator results."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, replace, struct, xxhash64

from civicspark.operators.relational import skew_join
from civicspark.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("row_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), text())


def keep_rows(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` in ``keys_to_keep``."""
    return (
        _to_keyed_structs(docs)
        .dropDuplicates(["row_key"])
        .join(keys_to_keep.select("row_key"), "row_key", "semi")
        .select("row.*")
    )


def drop_rows(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``row_key`` is not in ``keys_to_drop``."""
    return skew_join(
        _to_keyed_structs(docs),
        keys_to_drop.select("row_key").distinct(),
        ["row_key"],
        "anti",
    ).select("row.*")


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), struct("*").alias("row"))


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only. These byte-wise replacements take half the time of a single ``translate``."""
    for letter in string.ascii_uppercase:
        value = replace(value, lit(letter), lit(letter.lower()))
    return value


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
