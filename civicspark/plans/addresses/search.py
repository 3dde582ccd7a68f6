"""Location search entries, geocoding and reverse geocoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from civicspark.functions import geometry
from civicspark.functions.addresses import parse_house_number
from civicspark.functions.text import street_key, suffix_key
from civicspark.operators.medians import compute_medians
from civicspark.operators.relational import skew_join, with_pushdown_barrier
from civicspark.operators.spatial.nearest import find_nearest_point
from civicspark.plans.addresses.points import filter_valid_points, filter_named_streets
from civicspark.session import materialize

# Join columns for each match level, in addition to site and street. Ignored columns are replaced with constants.
_MATCH_LEVELS = {
    "address": "house_number, suffix",
    "number": "house_number, ''",
    "street": "0, ''",
}
_LOOKUP_KEY = ["site_id", "street", "rank", "number", "suffix", "pot"]


def build_search_entries(addresses: DataFrame) -> DataFrame:
    """Build one entry per locality, district and street, with its bounding box and a marker at the median position."""
    points = materialize(
        filter_valid_points(
            filter_named_streets(addresses).filter("onm is not null")
        ).select("site_id", "onm", "pot", "stn", "x", "y")
    )
    stack_expr = "stack(3, 'locality', '', '', 'district', pot, '', 'street', pot, stn) as (kind, pot, stn)"
    entry_points = points.selectExpr("site_id", "onm", stack_expr, "x", "y")
    entry_keys = ["site_id", "kind", "onm", "pot", "stn"]
    markers = compute_medians(
        entry_points, entry_keys, ["x", "y"], bucket_width=128
    ).toDF(*entry_keys, "marker_x", "marker_y")
    placeholders_to_null = {
        "pot": expr("if(kind = 'locality', null, pot)"),
        "stn": expr("if(kind = 'street', stn, null)"),
    }
    bounding_boxes = entry_points.groupBy(*entry_keys).agg(
        count("*").alias("n_lines"), *geometry.extent_aggregates()
    )
    return bounding_boxes.join(markers, entry_keys).withColumns(placeholders_to_null)


def _with_lookup_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Expand each row into up to six lookup keys: each match level with and without the district.

    A lower ``rank`` means a more specific key.
    """
    keys = [
        f"{parts}, {district}"
        for parts in _MATCH_LEVELS.values()
        for district in ("pot", "''")
    ]
    stack_args = ", ".join(f"{rank}, {parts}" for rank, parts in enumerate(keys))
    return (
        with_pushdown_barrier(df, {"suffix": suffix_key("adz")})
        .selectExpr(
            *columns,
            "site_id",
            "street",
            f"stack({len(keys)}, {stack_args}) as (rank, number, suffix, pot)",
        )
        .filter("number is not null and pot is not null")
    )


def geocode(changes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the best matching address in the same site, and its coordinates, for each change with a street name.

    ``match_level`` falls back from ``address`` to ``number``, ``street`` and finally ``none``. Within a level, the
    change's district is preferred, then the lowest ``line_id``. Addresses are deduplicated by lookup key before the
    join, so each change matches at most six rows regardless of street size.

    A per-street bitmask of the requested keys acts as a Bloom filter, pruning nearly all other address keys before
    they are shuffled. False positives are dropped by the join.
    """
    join_keys = ["site_id", "street"]
    normalized_street = {"street": street_key("stn")}
    changes, addresses = (
        with_pushdown_barrier(df.filter("stn is not null"), normalized_street)
        for df in (changes, addresses)
    )
    requested_keys = _with_lookup_keys(
        changes.withColumn("house_number", parse_house_number()), "change_id"
    )
    key_bit = "shiftleft(1L, pmod(hash(number, suffix, pot), 64))"
    mask_exprs = ", ".join(
        f"bit_or(if(rank = {rank}, {key_bit}, 0L))"
        for rank in range(2 * len(_MATCH_LEVELS))
    )
    street_masks = requested_keys.groupBy(*join_keys).agg(
        expr(f"array({mask_exprs}) as asked")
    )
    candidates = skew_join(
        filter_valid_points(addresses), street_masks.hint("merge"), join_keys
    )
    best_matches = (
        _with_lookup_keys(candidates, "line_id", "x", "y", "asked")
        .filter(f"(asked[rank] & {key_bit}) != 0")
        .groupBy(*_LOOKUP_KEY)
        .agg(
            expr("min_by(x, line_id) as x"),
            expr("min_by(y, line_id) as y"),
            expr("min(line_id) as line_id"),
        )
    )
    levels = ", ".join(f"'{level}'" for level in _MATCH_LEVELS)
    return (
        skew_join(requested_keys, best_matches, _LOOKUP_KEY, "left")
        .withColumn("rank", expr("if(line_id is null, null, rank)"))
        .groupBy("change_id")
        .agg(
            expr(
                f"coalesce(get(array({levels}), int(min(rank) div 2)), 'none') as match_level"
            ),
            *(
                expr(f"min_by({name}, rank) as {name}")
                for name in ("line_id", "x", "y")
            ),
        )
    )


def reverse_geocode(
    changes: DataFrame, addresses: DataFrame, max_distance_m: float = 200.0
) -> DataFrame:
    """Return the nearest address across all sites for each change with valid coordinates.

    The address columns are null if there is no address within ``max_distance_m``.
    """
    change_points = (
        filter_valid_points(changes).select("change_id", "x", "y").distinct()
    )
    address_points = filter_valid_points(addresses).select(
        "line_id", "site_id", "stn", "hnr", "adz", "x", "y"
    )
    nearest = find_nearest_point(
        change_points, address_points, "change_id", "line_id", max_distance_m
    )
    return change_points.select("change_id").join(nearest, "change_id", "left")
