"""Readers for landing folders, which contain one subfolder of input files per site::

    <folder>/site_id=7/town/addresses.txt

``file_path`` is relative to the site's folder. Spark cannot read names that begin with ``_`` or ``.``, so such files
fail the import instead of being silently skipped. Spark also rejects names containing ``:``. To use these names,
percent-encode the paths and indicate this by naming the folder ``site_id=7.encoded``.

Inputs for which only the latest version is used are named ``<UTC time>_<id>.<extension>``, for example
``20240131T120000_42.csv``. The timestamp may include fractional seconds.

Instead of a folder, every reader also accepts an *archive*: a Parquet table with one row per file, identified by a
path that ends in ``.parquet``. Archives handle millions of small files better than a file system does.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from civicspark import filesystem
from civicspark.session import temporary_default_conf, get_parallelism

ENCODED_SUFFIX = ".encoded"

_SITE_FOLDER_PATTERN = rf"/site_id=(-?[0-9]+)(\Q{ENCODED_SUFFIX}\E)?/(.*)"
# Marker and metadata files that tools create when copying or writing data.
_MARKER_FILE_SUFFIXES = ("/_SUCCESS", "/.DS_Store", ".crc")
_TIMESTAMPED_NAME_PATTERN = (
    r"(?:\A|/)([0-9]{8}T[0-9]{6}(?:\.[0-9]+)?)_(-?[0-9]+)\.[^./]+\z"
)


def is_archive(location: str) -> bool:
    return str(location).rstrip("/").endswith(".parquet")


def _extract_or_raise(expr: str, pattern: str, group: int, error_message: str) -> str:
    match_expr = f"nullif(regexp_extract({expr}, r'{pattern}', {group}), '')"
    return f"coalesce({match_expr}, raise_error('{error_message}: ' || {expr}))"


def percent_decode(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def select_with_file_metadata(df: DataFrame, uri: str, *columns: str) -> DataFrame:
    """Select ``file_path`` and ``site_id``, parsed from the ``uri`` column, followed by ``columns``."""
    site_id, path = (
        _extract_or_raise(
            uri, _SITE_FOLDER_PATTERN, group, "file is not in a site_id=<id> folder"
        )
        for group in (1, 3)
    )
    is_encoded = (
        f"contains({uri}, '/site_id=' || {site_id} || '{ENCODED_SUFFIX}/') as encoded"
    )
    # Decode once for the URI encoding, and again for paths that were delivered percent-encoded.
    parsed_df = df.selectExpr(
        f"{percent_decode(path)} as name",
        is_encoded,
        f"bigint({site_id}) as site_id",
        *columns,
    )
    return parsed_df.selectExpr(
        f"if(encoded, {percent_decode('name')}, name) as file_path",
        "* except (name, encoded)",
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism in this context, so Spark does not launch one task per site folder."""
    return temporary_default_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_parallelism(spark),
    )


def scan_folder(
    spark: SparkSession, folder: str, file_format: str, **options: str
) -> DataFrame:
    """Recursively scan ``folder``. Raise ``ValueError`` if it contains hidden files that Spark would skip."""
    filesystem.require_exists(spark, folder)
    n_files = filesystem.count_files(spark, folder)
    with limit_listing_parallelism(spark):
        files = spark.read.load(
            folder, file_format, recursiveFileLookup=True, **options
        )
    if filesystem.list_scanned_files(files).count() < n_files and (
        examples := list(islice(find_hidden_files(spark, folder), 10))
    ):
        raise ValueError(
            f"names that begin with _ or . cannot be read; rename or encode: {', '.join(examples)}"
        )
    return files


def find_hidden_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the hidden files and folders under ``folder`` that Spark skips, excluding known marker files."""
    for depth in count():
        pattern = folder + "/*" * depth
        if not any(filesystem.glob(spark, f"{pattern}/*")):
            return
        yield from (
            path
            for path in filesystem.glob(spark, f"{pattern}/[_.]*")
            if not path.endswith(_MARKER_FILE_SUFFIXES)
        )


def read_files(spark: SparkSession, folder: str, *extensions: str) -> DataFrame:
    """Read each file matching ``extensions`` into a row of ``file_path``, ``site_id`` and ``file_bytes``."""
    files = scan_folder(spark, folder, "binaryFile")

    def select_matching_files(df: DataFrame, uri: str, content: str) -> DataFrame:
        return select_with_file_metadata(
            df.filter(substring_index(uri, ".", -1).isin(*extensions)),
            uri,
            f"{content} as file_bytes",
        )

    # Coalesce to avoid small output files: a scan packs at most 32 files into a task, however small they are.
    non_empty_files = select_matching_files(
        files, "_metadata.file_path", "content"
    ).coalesce(2 * get_parallelism(spark))
    # Scans skip zero-byte files, but empty inputs must be detected, so recover them from the file listing.
    listed_files = select_matching_files(
        filesystem.list_scanned_files(files), "uri", "binary('')"
    )
    return non_empty_files.unionByName(
        listed_files.join(non_empty_files, ["file_path", "site_id"], "left_anti")
    )


def with_file_timestamp_and_id(
    files: DataFrame, timestamp_col: str, id_col: str
) -> DataFrame:
    """Add timestamp and id columns parsed from each file name."""
    timestamp, file_id = (
        _extract_or_raise(
            "file_path",
            _TIMESTAMPED_NAME_PATTERN,
            group,
            "file is not named <time>_<id>",
        )
        for group in (1, 2)
    )
    return files.selectExpr(
        "*",
        f"""to_timestamp_ltz({timestamp} || 'Z', "yyyyMMdd'T'HHmmss[.SSSSSS]X") as {timestamp_col}""",
        f"bigint({file_id}) as {id_col}",
    )
