"""Data quality and import dry-run reports for an extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, isnull, lit

from civicspark.functions.addresses import (
    coordinate,
    parse_house_number,
    exceeds_max_width,
)
from civicspark.functions.text import match_key, street_key, suffix_key
from civicspark.operators.ordering import with_row_number
from civicspark.operators.relational import violated_rules, keep_first, skew_join
from civicspark.operators.similarity import fuzzy_join
from civicspark.plans.addresses.gazetteer import KEPT, classify_lines
from civicspark.plans.addresses.points import (
    STREET_KEYS,
    filter_named_streets,
    with_parsed_numbers,
)
from civicspark.schemas import ADDRESS_FIELDS
from civicspark.session import materialize

MOVE_THRESHOLD_M = 10


def _get_district_names(districts: DataFrame) -> DataFrame:
    return districts.selectExpr("site_id", "district_name as pot").distinct()


def violations(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per line, field and violated rule: ``too_long``, ``not_integer`` or ``not_number``.

    The numeric rules only apply to lines that the import keeps: those with a locality and a known district.
    """
    # Filter first so that only the few invalid lines are unpivoted.
    invalid_lines = with_parsed_numbers(lines).filter(
        col("bad_number") | exceeds_max_width()
    )
    known_districts = _get_district_names(districts).withColumn("known", lit(True))
    stack_args = ", ".join(
        f"'{name}', {width}, {name}" for name, width in ADDRESS_FIELDS.items()
    )
    rules = {
        "too_long": "length(rtrim(field_value)) > width",
        "not_integer": expr("kept and field_name = 'hnr'")
        & isnull(parse_house_number("field_value")),
        "not_number": expr("kept and field_name in ('eee', 'nnn')")
        & isnull(coordinate("field_value")),
    }
    return (
        skew_join(invalid_lines, known_districts, ["site_id", "pot"], "left")
        .selectExpr(
            "line_id",
            "site_id",
            "onm is not null and known as kept",
            f"stack({len(ADDRESS_FIELDS)}, {stack_args}) as (field_name, width, field_value)",
        )
        .filter("field_value is not null")
        .select(
            "line_id",
            "field_name",
            explode(violated_rules(rules)).alias("rule"),
            "site_id",
            "field_value",
        )
    )


def summarise_import_outcomes(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Count lines per site and import outcome, with each outcome's share of the site total."""
    return (
        classify_lines(lines, districts)
        .filter("not is_copy")
        .groupBy("site_id", "outcome")
        .agg(count("*").alias("n_lines"))
        .withColumn(
            "site_share",
            col("n_lines") / F.sum("n_lines").over(Window.partitionBy("site_id")),
        )
    )


def compute_name_fanout(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Find street names used in several districts, ranked per site by the row count of a join on name alone."""
    shared_names = (
        classify_lines(lines, districts)
        .filter(f"{KEPT} and street is not null")
        .groupBy("site_id", "street")
        .agg(
            expr("count(distinct district_id) as n_districts"),
            expr("count(*) as n_own"),
        )
        .filter("n_districts > 1")
        .selectExpr("*", "n_own * n_districts as n_imported")
    )
    return with_row_number(
        shared_names, ["site_id"], [desc("n_imported"), "street"], "site_rank"
    )


def find_duplicates(lines: DataFrame) -> DataFrame:
    """Find addresses that appear on more than one line after normalising the street name and suffix."""
    address_keys = {
        "street_key": street_key("stn"),
        "house_number": parse_house_number(),
        "suffix": suffix_key("adz"),
    }
    return (
        filter_named_streets(lines)
        .withColumns(address_keys)
        .filter("house_number is not null")
        .groupBy("site_id", "pot", *address_keys)
        .agg(
            expr("min(line_id) as first_line_id"),
            expr("count(*) as n_lines"),
            expr("count(distinct oi) as n_objects"),
        )
        .filter("n_lines > 1")
    )


def find_unmatched_districts(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Find each site's unknown district names, with the closest known name within edit distance 2, if any."""
    name_counts = (
        lines.filter("pot is not null")
        .groupBy("site_id", "pot")
        .agg(count("*").alias("n_lines"))
    )
    unmatched = materialize(
        name_counts.join(
            _get_district_names(districts), ["site_id", "pot"], "left_anti"
        )
    )
    known_districts = districts.select(
        "site_id",
        "district_id",
        "district_name",
        match_key("district_name").alias("word"),
    )
    matches = fuzzy_join(
        unmatched.select("site_id", "pot", match_key("pot").alias("text")),
        keep_first(
            known_districts.filter("word is not null"),
            ["site_id", "word"],
            ["district_id"],
        ),
        ["site_id"],
    )
    best_matches = keep_first(
        matches, ["site_id", "pot"], ["edit_distance", "district_id"]
    )
    return unmatched.join(best_matches, ["site_id", "pot"], "left").select(
        "site_id", "pot", "n_lines", "district_id", "district_name", "edit_distance"
    )


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """Find street names within edit distance 2 of a more frequent name in the same district, and suggest that name."""
    name_counts = (
        filter_named_streets(lines)
        .groupBy(*STREET_KEYS)
        .agg(count("*").alias("n_lines"))
    )
    names = materialize(name_counts.withColumn("text", street_key("stn")))
    candidates = names.selectExpr(
        "site_id",
        "pot",
        "stn as suggested_stn",
        "n_lines as suggested_lines",
        "text as word",
    )
    matches = fuzzy_join(
        names, candidates, ["site_id", "pot"], outranks=("suggested_lines", "n_lines")
    )
    best_matches = keep_first(
        matches,
        STREET_KEYS,
        ["edit_distance", expr("-suggested_lines"), "suggested_stn"],
    )
    return best_matches.select(
        *STREET_KEYS, "n_lines", "suggested_stn", "suggested_lines", "edit_distance"
    )


def find_differences(
    delivered: DataFrame, staged: DataFrame, delivering_sites: DataFrame
) -> DataFrame:
    """Find objects that differ between the ``delivered`` records and the ``staged`` lines of the delivering sites.

    ``outcome`` is ``added``, ``removed``, ``ambiguous`` (either side has conflicting records), ``relabelled`` or
    ``moved``.
    """

    def build_records(lines: DataFrame, side: str) -> DataFrame:
        record_sql = "struct(struct(stn, hnr, adz, pot) as label, eee, nnn, x, y)"
        return with_parsed_numbers(lines.filter("oi is not null")).selectExpr(
            "site_id", "oi", f"{record_sql} as {side}"
        )

    old_records = build_records(
        skew_join(staged, delivering_sites.select("site_id").distinct(), ["site_id"]),
        "old",
    )
    outcome_sql = f"""case
        when old is null then 'added'
        when new is null then 'removed'
        when conflicting then 'ambiguous'
        when old.label != new.label then 'relabelled'
        when (old.x is null) != (new.x is null) or apart > {MOVE_THRESHOLD_M} then 'moved' end"""
    return (
        old_records.unionByName(
            build_records(delivered, "new"), allowMissingColumns=True
        )
        .groupBy("site_id", "oi")
        .agg(
            expr("min(old) != max(old) or min(new) != max(new) as conflicting"),
            expr("min(old) as old"),
            expr("min(new) as new"),
        )
        .selectExpr("*", "hypot(new.x - old.x, new.y - old.y) as apart")
        .selectExpr(
            "site_id",
            "oi",
            f"{outcome_sql} as outcome",
            "if(conflicting, null, apart) as distance_m",
        )
        .filter("outcome is not null")
    )
