"""Atomic commits across multiple tables.

Spark has no multi-table transactions and cannot overwrite a table that it is reading. Jobs therefore write plain
Parquet to new folders and then publish a *release*, a small manifest that lists the folders of every table::

    warehouse/streets/5f1c.../_bucket=3/part-00000.parquet
    warehouse/_releases/0000000007.json

Readers use the latest release, so they see either all of a job's changes or none, and a job that fails midway leaves
only orphan folders. Nothing is ever overwritten or deleted.

A table that is updated by key is hash-partitioned into *buckets* on its ``bucket_by`` columns. A change rewrites
only the buckets containing its keys, and reads by key are pruned the same way. Unaffected rows in a rewritten
bucket are copied to the new files without a shuffle.
"""

import copy
import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import partial
from posixpath import basename
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from civicspark import filesystem
from civicspark.operators.relational import skew_join
from civicspark.operators.sifting import split_by_bloom_filter
from civicspark.session import (
    temporary_default_conf,
    run_in_parallel,
    materialize,
    new_scratch_path,
    get_parallelism,
)

# The columns that ``Warehouse.placed`` adds.
PARTITION_COLUMNS = ["_bucket", "_share"]

_SPLITS_PER_TASK = 4
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 2**20)}
# A task that writes to at most this many buckets skips the sort before writing.
_MAX_OPEN_FILES = 8
# Every change adds files to its buckets. Compact them above this many files per bucket, not counting full-size files.
_SMALL_FILES_PER_BUCKET = 6
_ROWS_PER_FULL_FILE = 100_000


@dataclass(frozen=True)
class Change:
    """Base class for operations that write ``rows`` to a table."""

    table: str
    rows: DataFrame
    bucket_by: Sequence[str] = field(default=(), kw_only=True)


@dataclass(frozen=True)
class Replace(Change):
    """Overwrite the table with ``rows``. ``notes`` maps the names of small sidecar files to their text."""

    file_format: str = "parquet"
    notes: Mapping[str, str] = field(default_factory=dict)


class Append(Change):
    """Append ``rows`` to the table."""


@dataclass(frozen=True)
class ReplaceGroups(Change):
    """Replace all stored rows that match ``rows`` on ``keys``, and delete stored rows whose keys are in ``cleared``.

    The table is bucketed by ``keys``, unless ``bucket_by`` specifies a subset of them.
    """

    keys: Sequence[str]
    cleared: DataFrame | None = None

    def touched_keys(self) -> DataFrame:
        keys_df = self.rows.select(*self.keys)
        return (
            keys_df
            if self.cleared is None
            else keys_df.union(self.cleared.select(*self.keys))
        ).distinct()


class Upsert(ReplaceGroups):
    """Insert or update rows by unique ``keys``. Columns missing from ``rows`` keep their stored values."""


class ConflictError(RuntimeError):
    """Another job published a table after this one had read it, or while this one was writing it."""


class Warehouse:
    """A folder of tables that are committed atomically. Jobs may write concurrently to different tables.

    ``buckets`` is the bucket count for new tables and defaults to the session's parallelism.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        if not folder:
            raise ValueError("a warehouse needs a folder")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.buckets = buckets or get_parallelism(spark)
        self._pinned = None

    @classmethod
    def scratch(cls, spark: SparkSession, **tables: DataFrame) -> Self:
        """Create a warehouse in the session's shared directory, populated with copies of ``tables``."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        if tables:
            warehouse.publish([Replace(name, df) for name, df in tables.items()])
        return warehouse

    def pinned(self) -> Self:
        """Return a snapshot pinned to the current release, for read-modify-write jobs.

        All reads see the same release, and publishing fails if a target table has been modified since then.
        """
        snapshot = copy.copy(self)
        snapshot._pinned = self._release()
        return snapshot

    def has(self, table: str) -> bool:
        return table in self._release()["tables"]

    def read(
        self,
        table: str,
        empty_schema: StructType | str | None = None,
        for_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a published table. If it does not exist and ``empty_schema`` is given, return an empty DataFrame.

        ``for_keys`` prunes the scan to the buckets for those keys. The result may still include other keys.
        """
        if entry := self._release()["tables"].get(table):
            return self._load(
                entry,
                (
                    entry["folders"]
                    if for_keys is None
                    else _get_folders_for_keys(entry, for_keys)
                ),
            )
        if empty_schema is None:
            raise LookupError(f"{self.folder} has no table {table}")
        return self._no_rows(empty_schema)

    def read_together(
        self, *tables: str, empty_schema: StructType | str | None = None
    ) -> list[DataFrame]:
        """Read several tables from the same release."""
        snapshot = self.pinned()
        return [snapshot.read(table, empty_schema) for table in tables]

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders in the current release, excluding those used only by earlier releases."""
        return [
            f"{self.folder}/{name}"
            for name in self._release()["tables"][table]["folders"]
        ]

    def mark(self, name: str) -> str | int | None:
        """Return the latest progress marker published under ``name``, which lets a restarted job resume."""
        return self._release()["marks"].get(name)

    def placed(self, df: DataFrame, bucket_by: Sequence[str]) -> DataFrame:
        """Add ``PARTITION_COLUMNS`` to ``df`` and repartition on them to match a new table's bucket layout.

        This avoids another shuffle when grouping by those columns and the keys, or when writing a ``Replace`` that is
        bucketed by the same keys and whose rows still have the columns. The columns are not part of the stored schema.
        """
        bucket = _bucket_expr(
            {
                "bucket_by": bucket_by,
                "buckets": self.buckets,
                "schema": df.schema.json(),
            }
        )
        splits_per_bucket = max(
            1, _SPLITS_PER_TASK * get_parallelism(self.spark) // self.buckets
        )
        split_id = pmod(F.hash(*bucket_by), lit(splits_per_bucket))
        return df.withColumns({"_bucket": bucket, "_share": split_id}).repartition(
            *PARTITION_COLUMNS
        )

    def publish(
        self, changes: Sequence[Change], marks: Mapping[str, str | int] | None = None
    ) -> None:
        """Write the changes, one per table, and commit them atomically with the progress markers in ``marks``."""
        names = [change.table for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"a release can change a table only once: {names}")
        base_entries = self._release()["tables"]
        writes = [
            partial(self.stage, change, base_entries.get(change.table))
            for change in changes
        ]
        with temporary_default_conf(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        ):
            staged_entries = dict(zip(names, run_in_parallel(self.spark, writes)))
        while True:
            latest = self._newest_release()
            if conflicts := [
                name
                for name in names
                if latest["tables"].get(name) != base_entries.get(name)
            ]:
                raise ConflictError(
                    f"published meanwhile by another job: {', '.join(conflicts)}"
                )
            release = {
                "number": latest["number"] + 1,
                "tables": {**latest["tables"], **staged_entries},
                "marks": {**latest["marks"], **(marks or {})},
            }
            with suppress(FileExistsError):
                path = self._release_path(release["number"])
                return filesystem.create_text_atomically(
                    self.spark, path, json.dumps(release, indent=1)
                )

    def stage(self, change: Change, entry: dict | None) -> dict:
        """Write one change without committing it, and return the table's manifest entry for the next release."""
        bucket_by = list(
            change.bucket_by
            or (change.keys if isinstance(change, ReplaceGroups) else ())
        )
        layout = {"format": "parquet", "bucket_by": bucket_by, "buckets": self.buckets}
        if isinstance(change, Replace):
            return self._write(
                change.table,
                change.rows,
                layout | {"format": change.file_format},
                [],
                change.notes,
            )
        if entry is None:
            return self._write(change.table, change.rows, layout, [])

        _check_types(change, entry)
        if isinstance(change, ReplaceGroups):
            change = replace(change, rows=materialize(change.rows))
        if entry["bucket_by"] != bucket_by:
            to_rewrite = entry["folders"]
        else:
            layout = entry
            to_rewrite = (
                _get_folders_for_keys(entry, change.touched_keys())
                if isinstance(change, ReplaceGroups)
                else []
            )
        existing_df = self._load(entry, to_rewrite)
        retained_folders = sorted({*entry["folders"]} - {*to_rewrite})
        if (
            layout is entry
            and to_rewrite
            and not _is_fragmented(existing_df, len(to_rewrite))
        ):
            affected, unchanged = split_by_bloom_filter(
                existing_df, change.touched_keys(), change.keys
            )
            return self._write(
                change.table,
                _apply_change(affected, change),
                layout,
                retained_folders,
                copied=unchanged,
            )
        return self._write(
            change.table, _apply_change(existing_df, change), layout, retained_folders
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        layout: dict,
        retained_folders: list[str],
        sidecar_files: Mapping[str, str] | None = None,
        copied: DataFrame | None = None,
    ) -> dict:
        """Write ``df`` to a new folder, and return a manifest entry covering the new data and ``retained_folders``.

        ``copied`` holds additional rows that are read directly from their bucket files and written without a shuffle.
        """
        entry = layout | {"schema": df.drop(*PARTITION_COLUMNS).schema.json()}
        subdir = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.folder}/{subdir}"
        options = _PARQUET_OPTIONS if entry["format"] == "parquet" else {}
        if entry["bucket_by"]:
            if "_share" in df.columns:
                df = df.drop("_share")
            else:
                # Rebalancing writes a small bucket as one file and splits a large one across many tasks.
                df = df.withColumn("_bucket", _bucket_expr(entry)).hint(
                    "rebalance", "_bucket"
                )
            if copied is not None:
                df = df.unionByName(
                    copied.withColumn("_bucket", _bucket_expr(entry)),
                    allowMissingColumns=True,
                )
            df.write.save(path, entry["format"], partitionBy="_bucket", **options)
            new_folders = [
                f"{subdir}/{basename(bucket)}"
                for bucket in filesystem.glob(self.spark, f"{path}/_bucket=*")
            ]
        else:
            df.write.save(path, entry["format"], **options)
            new_folders = [subdir]
        for file_name, text in (sidecar_files or {}).items():
            filesystem.create_text_atomically(self.spark, f"{path}/{file_name}", text)
        return entry | {"folders": retained_folders + new_folders}

    def _load(self, entry: dict, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in folders]
        return (
            self.spark.read.load(paths, entry["format"], _parse_schema(entry))
            if paths
            else self._no_rows(_parse_schema(entry))
        )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], schema).limit(0)

    def _release(self) -> dict:
        return self._pinned or self._newest_release()

    def _newest_release(self) -> dict:
        """Find the latest release by exponential search, which relies on release numbers having no gaps."""
        version, step = 0, 1
        while filesystem.exists(self.spark, self._release_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * filesystem.exists(
                self.spark, self._release_path(version + step)
            )
        if version == 0:
            return {"number": 0, "tables": {}, "marks": {}}
        return json.loads(filesystem.read_text(self.spark, self._release_path(version)))

    def _release_path(self, version: int) -> str:
        return f"{self.folder}/_releases/{version:010d}.json"


def _parse_schema(entry: dict) -> StructType:
    return StructType.fromJson(json.loads(entry["schema"]))


def _bucket_expr(entry: dict) -> Column:
    key_cols = (
        col(name).cast(_parse_schema(entry)[name].dataType)
        for name in entry["bucket_by"]
    )
    return pmod(xxhash64(*key_cols), lit(entry["buckets"]))


def _get_folders_for_keys(entry: dict, keys_df: DataFrame) -> list[str]:
    if not entry["bucket_by"]:
        return entry["folders"]
    bucket_folders = {
        f"_bucket={bucket}"
        for (bucket,) in keys_df.select(_bucket_expr(entry)).distinct().collect()
    }
    return [name for name in entry["folders"] if basename(name) in bucket_folders]


def _is_fragmented(df: DataFrame, n_buckets: int) -> bool:
    n_excess_files = len(df.inputFiles()) - _SMALL_FILES_PER_BUCKET * n_buckets
    return n_excess_files > 0 and n_excess_files * _ROWS_PER_FULL_FILE > df.count()


def _apply_change(df: DataFrame, change: Change) -> DataFrame:
    """Apply ``change`` to the existing rows in ``df``. Columns missing from either side of the union become null."""
    new_df = change.rows
    if isinstance(change, Upsert) and (
        missing_cols := [name for name in df.columns if name not in new_df.columns]
    ):
        new_df = new_df.join(
            df.select(*change.keys, *missing_cols), list(change.keys), "left"
        )
    if isinstance(change, ReplaceGroups):
        df = skew_join(df, change.touched_keys(), change.keys, "left_anti").select(
            *df.columns
        )
    return df.unionByName(new_df, allowMissingColumns=True)


def _check_types(change: Change, entry: dict) -> None:
    """Validate schema compatibility: a change may add or omit columns, but may not alter their types."""
    if entry["format"] != "parquet":
        raise ValueError(
            f"{change.table} is stored as {entry['format']} and can only be replaced"
        )
    new_types = dict(change.rows.dtypes)
    for column in _parse_schema(entry):
        if new_types.get(column.name) not in (None, column.dataType.simpleString()):
            raise ValueError(
                f"{change.table}.{column.name} is stored as {column.dataType.simpleString()}"
            )
