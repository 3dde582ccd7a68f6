"""Streaming jobs that update boundaries and areas from feature service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from civicspark.functions import ewkt
from civicspark.operators.relational import keep_newer, skew_join
from civicspark.plans.boundaries import areas, boundary
from civicspark.plans.boundaries.area_upsert import upsert_areas
from civicspark.plans.boundaries.features import FETCH_ORDER
from civicspark.plans.boundaries.jobs import AREA
from civicspark.schemas import TABLE_SCHEMAS
from civicspark.session import materialize, repartition_evenly
from civicspark.sinks.warehouse import Append, Change, Replace, Upsert, Warehouse
from civicspark.streaming.runner import start_publishing

_AREA_COLUMNS = [*AREA, "area_key", "area_name", "geom"]
_FETCH_ORDER_STRUCT = f"struct({', '.join(FETCH_ORDER)})"


def start_boundary_refresh(
    responses: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Update each site's ``boundary`` from its latest valid response, regardless of arrival order.

    Valid responses are logged in ``boundary_log``; rejected ones go to ``boundary_quarantine`` with the reason.
    """
    site_settings = sites.select("site_id", "layer", "boundary_keys")

    def refresh_boundaries(batch: DataFrame, snapshot: Warehouse) -> list[Change]:
        validated = materialize(
            boundary.judge_responses(
                repartition_evenly(
                    skew_join(batch, site_settings, ["site_id", "layer"])
                )
            )
        )
        valid_boundaries = boundary.boundary_rows(validated)
        updates = keep_newer(
            valid_boundaries,
            snapshot.read(
                "boundary", valid_boundaries.schema, for_keys=valid_boundaries
            ),
            ["site_id"],
            FETCH_ORDER,
        )
        return [
            Upsert("boundary", updates, ["site_id"]),
            Append("boundary_log", valid_boundaries.select("site_id", "response_id")),
            Append("boundary_quarantine", boundary.refusals(validated)),
        ]

    return start_publishing(
        responses, warehouse, "boundary_refresh", refresh_boundaries, interval
    )


def get_boundary_status(warehouse: Warehouse) -> DataFrame:
    """Return each site's counts of accepted and rejected responses, and its current boundary."""
    current, accepted, rejected = warehouse.read_together(
        "boundary", "boundary_log", "boundary_quarantine"
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            expr("count_if(reason is null) as n_good"),
            expr("count(reason) as n_refused"),
        )
        .join(
            current.select(
                "site_id",
                "response_id",
                ewkt.format_multipolygon("geom").alias("geom_ewkt"),
            ),
            "site_id",
            "left",
        )
    )


def start_area_sync(
    responses: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``areas`` as if every response had been applied in fetch order.

    In-order responses are applied to the current areas. Upserts are not commutative, so a site that receives a late
    response is rebuilt from ``initial_areas`` by replaying its ``area_features``. Rejected records go to
    ``area_quarantine``, and ``area_progress`` tracks the last response applied for each site.
    """

    def merge_batch(batch: DataFrame, snapshot: Warehouse) -> list[Change]:
        incoming = areas.delivered_areas(repartition_evenly(batch), sites)
        accepted = areas.accepted(incoming)
        fetch_ranges = accepted.groupBy("site_id").agg(
            expr(f"min({_FETCH_ORDER_STRUCT}) as oldest"),
            expr(f"max({_FETCH_ORDER_STRUCT}) as last"),
        )
        progress = snapshot.read(
            "area_progress", fetch_ranges.drop("oldest").schema, for_keys=accepted
        )
        fetch_ranges = materialize(
            fetch_ranges.join(
                progress.withColumnRenamed("last", "applied"), "site_id", "left"
            )
        )
        late_sites = fetch_ranges.filter("oldest < applied")
        changes = [
            Append("area_features", accepted, bucket_by=["site_id"]),
            Append("area_quarantine", areas.rejected(incoming)),
            Upsert(
                "area_progress",
                fetch_ranges.selectExpr("site_id", "greatest(last, applied) as last"),
                ["site_id"],
            ),
        ]
        if not snapshot.has("initial_areas"):
            changes.append(
                Replace(
                    "initial_areas",
                    snapshot.read("areas", TABLE_SCHEMAS["areas"]),
                    bucket_by=["site_id"],
                )
            )

        current = _read_for_sites(snapshot, "areas", fetch_ranges).select(
            *_AREA_COLUMNS
        )
        if late_sites.isEmpty():
            upserted = upsert_areas(current, accepted).drop("created_by")
            return [Upsert("areas", upserted, AREA, bucket_by=["site_id"]), *changes]

        initial = _read_for_sites(snapshot, "initial_areas", late_sites).select(
            *_AREA_COLUMNS
        )
        baseline = initial.unionByName(
            skew_join(current, late_sites, ["site_id"], "left_anti")
        )
        replay_features = materialize(
            _read_for_sites(snapshot, "area_features", late_sites).unionByName(accepted)
        )
        upserted = upsert_areas(baseline, replay_features).drop("created_by")
        merged = upserted.unionByName(
            initial.join(upserted, AREA, "left_anti"), allowMissingColumns=True
        )
        outdated = skew_join(current, late_sites, ["site_id"], "left_semi")
        return [
            Upsert("areas", merged, AREA, cleared=outdated, bucket_by=["site_id"]),
            *changes,
        ]

    return start_publishing(responses, warehouse, "area_sync", merge_batch, interval)


def _read_for_sites(snapshot: Warehouse, table: str, sites: DataFrame) -> DataFrame:
    return skew_join(
        snapshot.read(table, TABLE_SCHEMAS["areas"], for_keys=sites),
        sites,
        ["site_id"],
        "left_semi",
    )
