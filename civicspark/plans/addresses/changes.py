"""Change data capture (CDC) for the address register: current state and version history.

An *objects* table has one row per site and object ID. Each row records the change that wrote it, and deleted objects
are kept as tombstones, so merging changes is idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicspark.operators.ordering import with_window_columns
from civicspark.operators.relational import keep_last, lookup_join
from civicspark.operators.sifting import split_by_bloom_filter
from civicspark.schemas import CHANGEABLE_FIELDS

OBJECT_KEYS = ["site_id", "oi"]
OBJECTS_SCHEMA = (
    f"site_id bigint, oi string, {', '.join(f'{name} string' for name in CHANGEABLE_FIELDS)}, "
    "change_id bigint, changed_at timestamp, deleted boolean, in_extract boolean"
)

# ``nba`` is the operation flag: N for insert, A for update, L for delete.
_REJECTION_REASON_SQL = """case when oi is null then 'no_object_id'
                when changed_at is null then 'no_change_time'
                when (nba in ('N', 'A', 'L')) is not true then 'unknown_flag' end"""


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have an object ID, a timestamp and a known operation flag."""
    return changes.filter(f"{_REJECTION_REASON_SQL} is null")


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with the rejection ``reason``."""
    return changes.selectExpr("*", f"{_REJECTION_REASON_SQL} as reason").filter(
        "reason is not null"
    )


def extract_objects(lines: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Build the objects table from an extract, keeping the last line for each object.

    If ``lines`` is already partitioned by columns that depend only on the object, pass them as ``partition_cols``
    to keep them in the output and avoid a shuffle.
    """
    keys = [*partition_cols, *OBJECT_KEYS]
    keyed_lines = lines.filter("oi is not null").select(
        *keys, "line_id", *CHANGEABLE_FIELDS
    )
    return keep_last(keyed_lines, keys, ["line_id"]).selectExpr(
        *keys,
        *CHANGEABLE_FIELDS,
        "bigint(null) as change_id",
        "timestamp(null) as changed_at",
        "false as deleted",
        "true as in_extract",
    )


def get_changed_objects(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``objects``: each object's latest valid change, if newer than any already applied."""
    latest_changes = keep_last(
        filter_valid_changes(changes).drop("received_at"),
        OBJECT_KEYS,
        ["changed_at", "change_id"],
    )
    candidates, _ = split_by_bloom_filter(objects, changes, OBJECT_KEYS)
    current_state = candidates.selectExpr(
        *OBJECT_KEYS, "struct(changed_at, change_id) as applied", "in_extract"
    )
    return (
        lookup_join(latest_changes, current_state, OBJECT_KEYS)
        .filter("applied.change_id is null or struct(changed_at, change_id) > applied")
        .selectExpr(
            *OBJECT_KEYS,
            *CHANGEABLE_FIELDS,
            "change_id",
            "changed_at",
            "nba = 'L' as deleted",
            "in_extract is true as in_extract",
        )
    )


def get_current_addresses(objects: DataFrame) -> DataFrame:
    """Return the non-deleted objects, each marked as ``kept`` from the extract, ``updated`` or ``inserted``."""
    outcome_sql = "case when change_id is null then 'kept' when in_extract then 'updated' else 'inserted' end"
    return objects.filter("not deleted").selectExpr(
        *OBJECT_KEYS, f"{outcome_sql} as outcome", *CHANGEABLE_FIELDS
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per object version, valid from its change until the next.

    If an object has several changes with the same timestamp, the one with the highest ``change_id`` is used.
    """
    value_cols = ["stn", "hnr", "adz", "pot"]
    valid_changes = filter_valid_changes(changes).select(
        *OBJECT_KEYS, "changed_at", "change_id", "nba", *value_cols
    )
    versions = with_window_columns(
        keep_last(valid_changes, [*OBJECT_KEYS, "changed_at"], ["change_id"]),
        OBJECT_KEYS,
        ["changed_at"],
        totals={"versions": "int(nba != 'L')"},
        after={"valid_to": "changed_at", "ended_by": "nba"},
    ).filter("nba != 'L'")
    return versions.selectExpr(
        *OBJECT_KEYS,
        "int(versions) as version_no",
        "change_id",
        "changed_at as valid_from",
        "valid_to",
        "ended_by",
        *value_cols,
    )
