"""District prediction for lines with an unknown district name, trained on lines with a known one."""

from pyspark.sql import DataFrame

from civicspark.operators.classification import (
    HOLDOUT_MODULUS,
    Predictions,
    evaluate_holdout,
    learn_rules,
    match_rules,
    select_most_confident,
)
from civicspark.operators.relational import skew_join
from civicspark.plans.addresses.points import filter_valid_points
from civicspark.session import materialize


def _grid_cell_sql(size_m: int) -> str:
    return f"floor(x / {size_m}), floor(y / {size_m})"


# Ordered from most specific (a street within a small grid cell) to least (a constant, the site-wide fallback).
FEATURES = [
    f"stn, {_grid_cell_sql(100)}",
    f"stn, {_grid_cell_sql(400)}",
    "stn, plz",
    _grid_cell_sql(400),
    _grid_cell_sql(1600),
    "0",
]


def predict_districts(lines: DataFrame, districts: DataFrame) -> Predictions:
    """Compute ``predicted_pot`` for ``unmatched`` lines with valid coordinates and for a ``holdout`` evaluation set.

    The features are a line's coordinates, street and postcode. The model only sees labels from the training set.
    """
    district_labels = districts.selectExpr(
        "site_id", "district_name as pot", "district_name as label"
    ).distinct()
    subset_sql = f"case when label is null then 'unmatched' when line_id % {HOLDOUT_MODULUS} = 0 then 'holdout' end"
    labelled = materialize(
        skew_join(
            filter_valid_points(lines), district_labels, ["site_id", "pot"], "left"
        ).selectExpr(
            "line_id",
            "site_id",
            "x",
            "y",
            "stn",
            "plz",
            "label",
            f"{subset_sql} as subset",
        )
    )
    training_set = labelled.filter("subset is null")
    scoring_set = labelled.filter("subset is not null").drop("label")
    rule_matches = match_rules(
        scoring_set,
        learn_rules(training_set, ["site_id"], FEATURES),
        ["site_id"],
        FEATURES,
    )
    predictions = materialize(
        select_most_confident(rule_matches, ["line_id", "site_id", "subset"])
    )
    return Predictions(
        predictions.withColumnRenamed("label", "predicted_pot"),
        evaluate_holdout(
            predictions,
            labelled.filter("subset = 'holdout'"),
            training_set,
            ["site_id"],
            "line_id",
        ),
    )
