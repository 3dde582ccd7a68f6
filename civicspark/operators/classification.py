"""A decision list classifier that trains with one aggregation and predicts with one join.

It handles many small label sets at once, one per group, where fitting a model per group would need a job per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.operators.relational import keep_first, skew_join

# Labelled rows whose id is a multiple of this are held out from training and used to measure accuracy.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its ``evaluate_holdout`` report."""

    rows: DataFrame
    report: DataFrame


def explode_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row into one row per feature, with the hashed feature value in ``clue``.

    Each feature is a comma-separated list of SQL expressions that are hashed together.
    """
    hashes = ", ".join(
        f"xxhash64({index}, {feature})" for index, feature in enumerate(features)
    )
    return df.selectExpr("*", f"explode(array({hashes})) as clue")


def learn_rules(
    examples: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the most frequent ``label`` and its ``confidence`` for each group and feature value.

    Confidence is the label's relative frequency, smoothed with one counterexample so that rules with more support
    score higher. Labels must be numbers or strings; ties go to the lowest label.
    """
    return (
        explode_features(examples, features)
        .groupBy(*group_cols, "clue", "label")
        .count()
        .groupBy(*group_cols, "clue")
        .agg(
            expr("min(struct(-count, label)).label as label"),
            expr("max(count) / (sum(count) + 1) as confidence"),
        )
    )


def match_rules(
    df: DataFrame, rules: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Join each row to every matching rule, adding the rule's ``label`` and ``confidence``."""
    return skew_join(explode_features(df, features), rules, [*group_cols, "clue"]).drop(
        "clue"
    )


def select_most_confident(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``label`` with the highest confidence for each key."""
    return candidates.groupBy(*keys).agg(
        expr("min(struct(-confidence, label)).label as label")
    )


def evaluate_holdout(
    predictions: DataFrame,
    ground_truth: DataFrame,
    examples: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Return one row with ``n_held_out``, the model's ``accuracy`` and the ``baseline_accuracy``.

    ``ground_truth`` holds the correct ``label`` values of the held-out rows, possibly several per row. The baseline
    always predicts the most frequent label in the group's ``examples``.
    """
    majority_labels = keep_first(
        examples.groupBy(*group_cols, "label").count(),
        group_cols,
        [expr("-count"), "label"],
    )
    with_baseline = skew_join(
        predictions,
        majority_labels.selectExpr(*group_cols, "label as baseline"),
        group_cols,
    )
    return (
        with_baseline.join(
            ground_truth.selectExpr(*group_cols, id_col, "label as truth"),
            [*group_cols, id_col],
        )
        .groupBy(*group_cols, id_col)
        .agg(
            expr("bool_or(label = truth) as hit"),
            expr("bool_or(baseline = truth) as baseline_hit"),
        )
        .selectExpr(
            "count(*) as n_held_out",
            "avg(int(hit)) as accuracy",
            "avg(int(baseline_hit)) as baseline_accuracy",
        )
    )
