"""Extract features from saved WFS responses and filter them by site settings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from civicspark.functions import ewkt, gml
from civicspark.operators.relational import violated_rules, keep_last, skew_join
from civicspark.session import materialize, get_parallelism
from civicspark.sources.responses import FEATURE_FIELDS, parse_responses

# WFS layers, from the largest administrative unit to the smallest.
COUNTIES = "dvg:kreise"
ASSOCIATIONS = "dvg:aemter"
MUNICIPALITIES = "dvg:gemeinden"
# An association's own key is zero-padded to at least this many digits in its official code.
OWN_KEY_DIGITS = 4

FETCH_ORDER = ["fetched_at", "response_id"]


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per site and layer, including error responses. Bodies are not used to select it."""
    latest_keys = keep_last(
        responses.select("site_id", "layer", *FETCH_ORDER),
        ["site_id", "layer"],
        FETCH_ORDER,
    )
    latest_responses = responses.join(
        latest_keys, latest_keys.columns, "left_semi"
    ).select(*responses.columns)
    return latest_responses.repartition(
        get_parallelism(responses.sparkSession), "site_id", "layer"
    )


def explode_features(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per feature."""
    return parsed_responses.selectExpr("* except (features)", "inline(features)")


def filter_by_keys(
    parsed_responses: DataFrame, key_expr: str, keys_column: str
) -> DataFrame:
    """Keep the features whose ``key_expr``, a SQL expression over ``feature``, is in the array ``keys_column``."""
    return parsed_responses.withColumn(
        "features",
        expr(f"filter(features, feature -> array_contains({keys_column}, {key_expr}))"),
    )


def limit_features(parsed_responses: DataFrame) -> DataFrame:
    """Keep the first ``max_features`` features, as a WFS server does, and count the dropped ones in ``n_lost``."""
    limit_expr = "greatest(least(max_features, size(features)), 0)"
    return parsed_responses.withColumns(
        {
            "n_lost": expr(f"bigint(size(features) - {limit_expr})"),
            "features": expr(f"slice(features, 1, {limit_expr})"),
        }
    )


def build_feature_table(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per feature with its attributes, polygon count and GML geometry."""
    return explode_features(parsed_responses).selectExpr(
        "response_id",
        "feature_no",
        "site_id",
        "layer",
        *FEATURE_FIELDS,
        "size(polygons) as n_polygons",
        "gml",
    )


def filter_error_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the parsed responses that are ``malformed`` or report an ``exception``."""
    return parsed_responses.filter("error is not null").selectExpr(
        "response_id",
        "site_id",
        "layer",
        "error as kind",
        "n_exceptions",
        "exception_code",
        "exception_text",
    )


def find_service_errors(responses: DataFrame) -> DataFrame:
    """Return the error responses. An error in the latest response (``is_newest``) blocks that site's import."""
    latest_ids = get_latest_responses(responses.drop("body")).selectExpr(
        "response_id", "true as is_newest"
    )
    errors = filter_error_responses(parse_responses(responses, polygons=False))
    return errors.join(latest_ids, "response_id", "left").fillna(False, ["is_newest"])


def build_polygon_table(responses: DataFrame) -> DataFrame:
    """Return one row per feature polygon, converted to EWKT or flagged as ``faulty`` if it cannot be parsed."""
    return (
        explode_features(parse_responses(responses))
        .selectExpr(
            "response_id", "feature_no", "posexplode(polygons) as (position, markup)"
        )
        .withColumn("rings", gml.polygon("markup"))
        .select(
            "response_id",
            "feature_no",
            expr("position + 1 as polygon_no"),
            expr("rings is null as faulty"),
            expr("array_size(rings) as n_rings"),
            ewkt.polygon("rings").alias("geom_ewkt"),
        )
    )


def _build_selections(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the requested ``keys`` and available ``features`` per site and ``selection`` with a valid latest response.

    The ``boundary`` selection matches features in the site's layer by their own key; ``areas`` matches associations by
    their parent key.
    """
    stack_expr = f"""stack(2, 'boundary', 'boundary_keys', layer, boundary_keys,
                        'areas', 'parent_keys', '{ASSOCIATIONS}', parent_keys) as (selection, setting, layer, keys)"""
    selections = sites.selectExpr("site_id", "max_features", stack_expr).filter(
        "array_size(keys) > 0"
    )
    selected_responses = get_latest_responses(responses).join(
        selections, ["site_id", "layer"]
    )
    return parse_responses(selected_responses, polygons=False).filter("error is null")


def select_features_with_limit(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Select the features a WFS server would return under each site's ``max_features``, and count those dropped."""
    key_expr = "if(selection = 'boundary', feature.schluessel, feature.zugehoerig)"
    selected_features = explode_features(
        limit_features(
            filter_by_keys(_build_selections(responses, sites), key_expr, "keys")
        )
    )
    return selected_features.select(
        "site_id", "selection", "feature_no", "response_id", "schluessel", "n_lost"
    )


def validate_site_settings(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Report ``missing`` settings and keys that match no feature in the latest response (``selects_nothing``)."""
    missing_setting_rules = {
        "layer": "coalesce(layer, '') = ''",
        "name_field": "coalesce(name_field, '') = ''",
        "boundary_keys": "coalesce(array_size(boundary_keys), 0) = 0",
        "region_id": "region_id is null",
        "max_features": "max_features is null",
    }
    missing_settings = sites.select(
        "site_id", explode(violated_rules(missing_setting_rules)).alias("setting")
    )
    available_keys = (
        "if(selection = 'boundary', features.schluessel, features.zugehoerig)"
    )
    unmatched_keys = _build_selections(responses, sites).selectExpr(
        "site_id",
        "setting",
        "'selects_nothing'",
        f"explode(array_except(array_compact(keys), {available_keys}))",
    )
    return missing_settings.selectExpr(
        "*", "'missing' as rule", "string(null) as key_value"
    ).union(unmatched_keys)


def build_admin_hierarchy(responses: DataFrame) -> DataFrame:
    """Join each municipality to its association and county, using each feature's latest version across all sites."""
    order_by = [*FETCH_ORDER, "feature_no"]
    keyed_features = explode_features(
        parse_responses(responses, polygons=False)
    ).dropna(subset=["zugehoerig", "schluessel"])
    feature_keys = ["layer", "zugehoerig", "schluessel"]
    latest_features = materialize(
        keep_last(
            keyed_features.select(*feature_keys, "gen", *order_by),
            feature_keys,
            order_by,
        )
    )

    def join_parent(
        df: DataFrame, layer: str, join_key: str, *columns: str
    ) -> DataFrame:
        parents = latest_features.filter(col("layer") == layer).selectExpr(
            *columns, *order_by
        )
        return skew_join(
            df,
            keep_last(parents, [join_key], order_by).drop(*order_by),
            [join_key],
            "left",
        )

    association_key_expr = f"zugehoerig || lpad(schluessel, greatest(length(schluessel), {OWN_KEY_DIGITS}), '0') as association_key"
    hierarchy = latest_features.filter(col("layer") == MUNICIPALITIES).selectExpr(
        "zugehoerig as association_key",
        "schluessel as municipality_key",
        "gen as municipality",
    )
    hierarchy = join_parent(
        hierarchy,
        ASSOCIATIONS,
        "association_key",
        association_key_expr,
        "gen as association",
        "zugehoerig as county_key",
    )
    hierarchy = join_parent(
        hierarchy, COUNTIES, "county_key", "schluessel as county_key", "gen as county"
    )
    return hierarchy.select(
        "association_key",
        "municipality_key",
        "municipality",
        "association",
        "county_key",
        "county",
    )
