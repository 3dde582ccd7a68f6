"""Reports on category trees. A category is *live* unless ``deleted`` is true."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lower, struct

from civicspark.functions.text import match_key
from civicspark.operators.graphs import traverse_ancestors
from civicspark.operators.ordering import with_row_number, with_window_columns
from civicspark.operators.relational import violated_rules, skew_join
from civicspark.operators.similarity import find_similar_sets
from civicspark.plans.categories.outline import UPLOAD_ORDER, CheckedSheets
from civicspark.plans.categories.sync import CATEGORY, PATH


def with_parent(categories: DataFrame, how: str = "inner") -> DataFrame:
    """Join each child category to its parent, added as a ``parent`` struct. ``how="left"`` keeps orphans."""
    parent_expr = "struct(typ, category_name, deleted) as parent"
    parents = categories.selectExpr("site_id", "category_id as parent_id", parent_expr)
    # Never broadcast: repeated names compress well, so a table that is small on disk can exhaust a task's memory.
    return skew_join(
        categories.filter("parent_id is not null"),
        parents.hint("merge"),
        ["site_id", "parent_id"],
        how,
    )


def build_routing_catalogue(
    categories: DataFrame, responsibilities: DataFrame
) -> DataFrame:
    """Return every subcategory with its type, main category and distinct assignees."""
    assignees = responsibilities.groupBy(*CATEGORY).agg(
        expr("sort_array(collect_set(assignee)) as listed")
    )
    return (
        with_parent(categories)
        .join(assignees.hint("merge"), CATEGORY, "left")
        .selectExpr(
            *CATEGORY,
            "parent_id",
            "parent.typ",
            "parent.category_name as main_name",
            "category_name as sub_name",
            "deleted is not true and parent.deleted is not true as is_live",
            "coalesce(array_size(listed), 0) as n_assignees",
            "if(array_size(listed) > 0, array_join(listed, '|'), null) as assignees",
        )
    )


def validate_categories(
    categories: DataFrame, responsibilities: DataFrame
) -> DataFrame:
    """Find problems that would misroute reports, returning one row per category and violated rule.

    The rules are ``missing_parent``, ``deleted_parent``, ``no_responsible``, ``childless_main``, ``duplicate`` (of
    a live sibling with a lower id) and ``unknown_category`` (responsibilities without a category).
    """
    live = categories.filter("deleted is not true")
    parent_rules = {
        "missing_parent": "parent is null",
        "deleted_parent": "deleted is not true and parent.deleted",
    }

    # Compute all flags for each category id in a single aggregation.
    flag_dfs = [
        categories.selectExpr(
            *CATEGORY,
            "true as known",
            "deleted is not true as live",
            "parent_id is null as main",
        ),
        live.filter("parent_id is not null").selectExpr(
            "site_id", "parent_id as category_id", "true as has_live_child"
        ),
        responsibilities.selectExpr(*CATEGORY, "assignee is not null as assigned"),
    ]
    category_flags = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            flag_dfs,
        )
        .groupBy(*CATEGORY)
        .agg(
            *(
                F.max(flag).alias(flag)
                for flag in ("known", "live", "main", "has_live_child", "assigned")
            )
        )
    )
    category_rules = {
        "no_responsible": "live and not main and assigned is not true",
        "childless_main": "live and main and has_live_child is null",
        "unknown_category": "known is null and assigned is not null",
    }

    dedup_key = struct("parent_id", lower("typ"), match_key("category_name")).alias(
        "identity"
    )
    keyed_categories = live.filter("category_name is not null").select(
        *CATEGORY, dedup_key
    )
    canonical_ids = keyed_categories.groupBy("site_id", "identity").agg(
        F.min("category_id").alias("original")
    )
    duplicates = skew_join(
        keyed_categories, canonical_ids, ["site_id", "identity"]
    ).filter("category_id != original")
    return (
        with_parent(categories, "left")
        .select(*CATEGORY, explode(violated_rules(parent_rules)).alias("rule"))
        .union(
            category_flags.select(*CATEGORY, explode(violated_rules(category_rules)))
        )
        .union(duplicates.selectExpr(*CATEGORY, "'duplicate'"))
    )


def resolve_ancestry(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and ``is_visible`` flag (true if it and all its ancestors are live)."""
    nodes = categories.selectExpr(
        "site_id",
        "category_id as node",
        "parent_id as parent",
        "deleted is true as marked",
    )
    return traverse_ancestors(nodes, ["site_id"]).selectExpr(
        "site_id",
        "node as category_id",
        "status",
        "if(status = 'rooted', top, null) as root_id",
        "if(status = 'rooted', int(depth), null) as depth",
        "status = 'rooted' and not marked as is_visible",
    )


def find_similar_trees(categories: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return pairs of sites whose live category paths have a Jaccard similarity of at least ``threshold``."""
    path_key = array(
        match_key("parent.typ"),
        match_key("parent.category_name"),
        match_key("category_name"),
    )
    paths = (
        with_parent(
            categories.filter("deleted is not true and category_name is not null")
        )
        .filter("parent.typ is not null")
        .select(expr("site_id as set_id"), path_key.alias("member"))
    )
    return find_similar_sets(paths, threshold).toDF(
        "site_id", "other_site_id", "n_shared", "similarity"
    )


def build_path_history(sheets: CheckedSheets) -> DataFrame:
    """Build an SCD Type 2 history with one row per path and run of consecutive accepted sheets that contain it.

    Each row is valid until the upload of the first sheet after the run.
    """
    uploads = with_window_columns(
        sheets.sheets,
        ["site_id"],
        UPLOAD_ORDER,
        totals={"upload_no": "1"},
        after={"replaced_at": "uploaded_at"},
    )
    path_uploads = (
        sheets.subcategories.select(*PATH, "sheet_id")
        .distinct()
        .join(uploads, ["site_id", "sheet_id"])
    )
    # Gaps and islands: the site's upload number minus the path's row number is constant within a run.
    return (
        with_row_number(path_uploads, PATH, ["upload_no"], "offer_no")
        .groupBy(*PATH, expr("upload_no - offer_no as run"))
        .agg(
            expr("min_by(sheet_id, upload_no) as first_sheet_id"),
            expr("min(uploaded_at) as valid_from"),
            expr("max_by(replaced_at, upload_no) as valid_to"),
            expr("int(count(*)) as n_sheets"),
        )
        .drop("run")
    )
