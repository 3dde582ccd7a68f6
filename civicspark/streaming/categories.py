"""Streaming job for uploaded category sheets."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicspark.operators.relational import keep_newer, skew_join
from civicspark.plans.categories.jobs import sync_steps
from civicspark.plans.categories.outline import SHEET, UPLOAD_ORDER, check_sheets
from civicspark.plans.categories.sync import CategorySync
from civicspark.schemas import TABLE_SCHEMAS
from civicspark.session import materialize, get_parallelism
from civicspark.sinks.warehouse import Append, Change, ReplaceGroups, Upsert, Warehouse
from civicspark.sources.directory import org_units
from civicspark.streaming.runner import start_publishing


def start_category_sync(
    sheets: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame,
    directory_responses: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync ``categories`` and ``responsibilities`` with each site's latest valid sheet.

    ``applied_sheets`` tracks that sheet so that older, late-arriving sheets are skipped, and ``category_catalogue``
    lists its available categories. Invalid sheets go to ``upload_quarantine`` with their violations.
    """
    units = materialize(org_units(directory_responses))

    def sync_batch(batch: DataFrame, snapshot: Warehouse) -> list[Change]:
        validated = check_sheets(
            batch.repartition(get_parallelism(batch.sparkSession), *SHEET), sites, units
        )
        valid_sheets = validated.accepted.sheets
        applied_sheets = snapshot.read(
            "applied_sheets", valid_sheets.schema, for_keys=valid_sheets
        )
        pending_sheets = materialize(
            keep_newer(valid_sheets, applied_sheets, ["site_id"], UPLOAD_ORDER)
        )
        stored_categories = snapshot.read(
            "categories", TABLE_SCHEMAS["categories"], for_keys=pending_sheets
        )
        sync = CategorySync.plan(
            materialize(
                skew_join(stored_categories, pending_sheets, ["site_id"], "left_semi")
            ),
            validated.only(pending_sheets),
        )
        return [
            *sync_steps(sync),
            Upsert("applied_sheets", pending_sheets, ["site_id"]),
            ReplaceGroups(
                "category_catalogue",
                sync.catalogue,
                ["site_id"],
                cleared=pending_sheets,
            ),
            Append("upload_quarantine", validated.violations),
        ]

    return start_publishing(sheets, warehouse, "category_sync", sync_batch, interval)
