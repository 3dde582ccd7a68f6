"""Fault injection on real data to check that the category sync can recover from a failure between its writes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from civicspark.plans.categories.jobs import sync_categories
from civicspark.plans.categories.sync import CATEGORY
from civicspark.sinks.warehouse import Change, Warehouse


class _SimulatedFailure(Exception):
    pass


class _FailingWarehouse(Warehouse):
    """A warehouse that stages categories normally but raises when staging responsibilities."""

    def stage(self, change: Change, stored: dict | None) -> dict:
        if change.table == "responsibilities":
            raise _SimulatedFailure
        return super().stage(change, stored)


def simulate_restart(
    sheets_path: str,
    warehouse: Warehouse,
    sites: DataFrame,
    directory_responses: DataFrame,
) -> DataFrame:
    """Interrupt a sync between its two writes, restart it, then rerun it to check idempotency.

    Return row counts of the published tables after each phase: ``stopped``, ``resumed`` and ``repeated``. Each run
    starts from scratch, using the category sheets and the warehouse directory.
    """
    original_categories = warehouse.read("categories")
    try:
        sync_categories(
            sheets_path,
            _FailingWarehouse(warehouse.spark, warehouse.folder),
            sites,
            directory_responses,
        )
    except _SimulatedFailure:
        phase_counts = [
            _count_published_rows("stopped", warehouse, original_categories)
        ]
    else:
        raise RuntimeError(
            "the sync ended without writing responsibilities, so it could not be interrupted"
        )
    for phase in ("resumed", "repeated"):
        sync_categories(sheets_path, warehouse, sites, directory_responses)
        phase_counts.append(
            _count_published_rows(phase, warehouse, original_categories)
        )
    return reduce(DataFrame.union, phase_counts)


def _count_published_rows(
    phase: str, warehouse: Warehouse, original_categories: DataFrame
) -> DataFrame:
    """Return one row of counts for a snapshot of the current release; later releases do not affect the result."""
    categories, responsibilities = warehouse.read_together(
        "categories", "responsibilities"
    )
    return (
        categories.join(
            original_categories.selectExpr(*CATEGORY, "true as is_original"),
            CATEGORY,
            "left",
        )
        .selectExpr(
            "true as is_category",
            "deleted is not true as live",
            "is_original is null as added",
        )
        .union(responsibilities.selectExpr("false", "false", "false"))
        .agg(
            lit(phase).alias("phase"),
            expr("count_if(is_category) as n_categories"),
            expr("count_if(live) as n_live"),
            expr("count_if(added) as n_added"),
            expr("count_if(not is_category) as n_responsibilities"),
        )
    )
