"""Streaming jobs for address files and the address register's change feed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from civicspark.operators.lines import trace_lines
from civicspark.operators.relational import skew_join
from civicspark.operators.sifting import split_by_bloom_filter
from civicspark.plans.addresses.changes import (
    OBJECT_KEYS,
    OBJECTS_SCHEMA,
    get_changed_objects,
)
from civicspark.plans.addresses.gazetteer import with_defect
from civicspark.plans.addresses.jobs import merge_steps
from civicspark.plans.addresses.points import (
    STREET_KEYS,
    filter_named_streets,
    with_parsed_numbers,
)
from civicspark.schemas import ADDRESS_FIELDS
from civicspark.session import materialize
from civicspark.sinks.warehouse import (
    Append,
    Change,
    Replace,
    ReplaceGroups,
    Upsert,
    Warehouse,
)
from civicspark.sources.address_files import parse_scanned_lines, stream_address_lines
from civicspark.sources.folders import limit_listing_parallelism, find_hidden_files
from civicspark.streaming.runner import start_publishing

LATE_AFTER_HOURS = 24

logger = logging.getLogger(__name__)


def start_file_staging(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append records from incoming address files to ``staged_records``, and invalid lines to ``line_quarantine``.

    Files whose names start with ``_`` or ``.`` are treated as in-progress uploads. Any found at startup are logged.
    """

    def stage_batch(batch: DataFrame, _: Warehouse) -> list[Change]:
        records = with_defect(parse_scanned_lines(batch))
        records = materialize(
            records.withColumn("line", expr("if(defect is null, null, line)"))
        )
        invalid_lines = records.filter("defect is not null").selectExpr(
            "file_path", "site_id", "line", "defect as reason"
        )
        return [
            Append(
                "staged_records",
                records.filter("defect is null").select(
                    "file_path", "site_id", *ADDRESS_FIELDS
                ),
            ),
            Append("line_quarantine", invalid_lines),
        ]

    lines = stream_address_lines(warehouse.spark, folder)
    for path in find_hidden_files(warehouse.spark, folder):
        logger.warning("%s will only be staged once it has been renamed", path)
    with limit_listing_parallelism(warehouse.spark):
        return start_publishing(lines, warehouse, "file_staging", stage_batch, interval)


def get_staging_counts(warehouse: Warehouse) -> DataFrame:
    """Return per-site counts of processed files and of staged, malformed and overlong lines."""
    empty_schema = "site_id bigint, file_path string, reason string"
    staged, quarantined = warehouse.read_together(
        "staged_records", "line_quarantine", empty_schema=empty_schema
    )
    return (
        staged.selectExpr("site_id", "file_path", "'staged' as fate")
        .union(quarantined.select("site_id", "file_path", "reason"))
        .groupBy("site_id")
        .agg(
            expr("count(distinct file_path) as n_files"),
            *(
                expr(f"count_if(fate = '{status}') as n_{status}")
                for status in ("staged", "malformed", "too_long")
            ),
        )
    )


def start_address_upsert(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the change feed into ``address_objects``; incomplete changes go to ``change_quarantine``."""

    def merge_batch(batch: DataFrame, snapshot: Warehouse) -> list[Change]:
        objects = snapshot.read("address_objects", OBJECTS_SCHEMA, for_keys=batch)
        return merge_steps(batch, get_changed_objects(objects, batch))

    return start_publishing(changes, warehouse, "address_upsert", merge_batch, interval)


def _select_street_addresses(objects: DataFrame) -> DataFrame:
    addresses = with_parsed_numbers(filter_named_streets(objects).filter("not deleted"))
    return addresses.select(*STREET_KEYS, "oi", "house_number", "adz", "x", "y")


def _build_street_lines(addresses: DataFrame) -> DataFrame:
    return trace_lines(addresses, STREET_KEYS).drop("length_m")


def publish_street_lines(warehouse: Warehouse) -> None:
    """Bootstrap the tables of the street lines stream from the stored ``address_objects``.

    Writes ``street_lines`` and ``street_addresses``, which allows address lookups by street without a full scan.
    """
    addresses = _select_street_addresses(warehouse.read("address_objects"))
    tables = {
        "street_addresses": addresses,
        "street_lines": _build_street_lines(addresses),
    }
    warehouse.publish(
        [Replace(name, df, bucket_by=STREET_KEYS) for name, df in tables.items()]
    )


def start_street_lines(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``address_objects`` and rebuild ``street_lines`` for the old and new streets of changed addresses.

    This includes the work of ``start_address_upsert``, so run only one of the two on a warehouse.
    """

    def update_street_lines(batch: DataFrame, snapshot: Warehouse) -> list[Change]:
        objects = snapshot.read("address_objects", OBJECTS_SCHEMA, for_keys=batch)
        changed = materialize(get_changed_objects(objects, batch))
        candidate_objects, _ = split_by_bloom_filter(objects, changed, OBJECT_KEYS)
        address_keys = [*STREET_KEYS, "oi"]
        old_addresses = materialize(
            filter_named_streets(
                candidate_objects.join(changed, OBJECT_KEYS, "left_semi")
            ).select(*address_keys)
        )
        new_addresses = _select_street_addresses(changed)
        affected_streets = materialize(
            filter_named_streets(changed)
            .select(*STREET_KEYS)
            .union(old_addresses.select(*STREET_KEYS))
            .distinct()
        )
        candidate_addresses, _ = split_by_bloom_filter(
            snapshot.read(
                "street_addresses", new_addresses.schema, for_keys=affected_streets
            ),
            affected_streets,
            STREET_KEYS,
        )
        maybe_changed, unchanged = split_by_bloom_filter(
            skew_join(candidate_addresses, affected_streets, STREET_KEYS),
            changed,
            OBJECT_KEYS,
        )
        merged_addresses = materialize(
            unchanged.unionByName(
                maybe_changed.join(changed, OBJECT_KEYS, "left_anti")
            ).unionByName(new_addresses)
        )
        return [
            *merge_steps(batch, changed),
            ReplaceGroups(
                "street_addresses",
                new_addresses,
                address_keys,
                cleared=old_addresses,
                bucket_by=STREET_KEYS,
            ),
            Upsert(
                "street_lines",
                _build_street_lines(merged_addresses),
                STREET_KEYS,
                cleared=affected_streets,
            ),
        ]

    return start_publishing(
        changes, warehouse, "street_lines", update_street_lines, interval
    )


def start_change_counts(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``change_counts``: distinct changes by type, and late arrivals, per site and UTC day.

    A late change updates the row for its event date. Changes can be redelivered at any time, so deduplication uses
    ``counted_changes`` instead of streaming state. It stores ids by day, and a batch reads only its days' buckets.
    """
    group_keys = ["site_id", "change_date"]
    date_expr = "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400))) as change_date"
    count_conditions = {
        "n_new": "nba = 'N'",
        "n_altered": "nba = 'A'",
        "n_deleted": "nba = 'L'",
        "n_other": "(nba in ('N', 'A', 'L')) is not true",
        "n_late": f"unix_micros(received_at) - unix_micros(changed_at) > {LATE_AFTER_HOURS * 3600 * 10**6}",
    }

    def update_counts(batch: DataFrame, snapshot: Warehouse) -> list[Change]:
        flags = (
            f"bigint(({condition}) is true) as {name}"
            for name, condition in count_conditions.items()
        )
        dated_changes = (
            batch.filter("changed_at is not null")
            .selectExpr("change_id", "site_id", date_expr, *flags)
            .distinct()
        )
        ids = dated_changes.select("change_date", "change_id")
        new_changes = materialize(
            dated_changes.join(
                snapshot.read("counted_changes", ids.schema, for_keys=ids),
                ids.columns,
                "anti",
            )
        )
        increments = new_changes.select(*group_keys, *count_conditions)
        stored_counts = snapshot.read(
            "change_counts", increments.schema, for_keys=new_changes
        ).join(new_changes.select(*group_keys).distinct(), group_keys)
        totals = (
            stored_counts.union(increments)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
        )
        return [
            Upsert("change_counts", totals, group_keys),
            Append(
                "counted_changes",
                new_changes.select(*ids.columns),
                bucket_by=["change_date"],
            ),
        ]

    return start_publishing(
        changes, warehouse, "change_counts", update_counts, interval
    )
