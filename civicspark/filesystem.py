"""Small-file utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# HDFS rejects a rename onto an existing file, but local disks and object stores do not, so renames need a lock.
_RENAME_LOCK = threading.Lock()


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise ``FileNotFoundError`` unless ``location`` exists."""
    if not exists(spark, location):
        raise FileNotFoundError(f"input not found: {location}")


def is_directory(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.isDirectory(path)


def count_files(spark: SparkSession, location: str) -> int:
    """Count the files at ``location`` recursively."""
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getFileCount()


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan. Unlike ``inputFiles``, this keeps the list in the JVM."""
    spark = scan_df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob pattern, fetching them from the JVM one at a time."""
    fs, path = _resolve_path(spark, pattern)
    matches = fs.globStatus(path) or ()
    return (matches[index].getPath().toString() for index in range(len(matches)))


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
    fs, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    with _RENAME_LOCK:
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise (
                FileExistsError(location)
                if fs.exists(path)
                else OSError(f"could not create {location}")
            )
