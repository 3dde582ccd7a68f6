"""Tests that medians need one shuffle for small groups and remain exact for large groups."""

from statistics import median

from civicspark.operators.medians import compute_medians
from civicspark.plans.addresses.search import build_search_entries
from tests.scale.support import (
    count_shuffled_rows,
    no_broadcast_session,
    make_address_grid,
)
from tests.support.data import assert_same_rows, group_by, to_tuples


def test_coordinates_are_aggregated_before_shuffle(spark, tmp_path):
    with count_shuffled_rows(spark, tmp_path) as shuffle_metrics:
        actual = build_search_entries(
            make_address_grid(no_broadcast_session(spark))
        ).collect()
    assert [row.marker_x for row in actual] == [300_780] * 102
    assert 0 < shuffle_metrics["rows"] < 4000


def test_medians_are_exact_for_skewed_groups(spark):
    group_expr = "case when id < 12000 then 1 when id < 24001 then 2 else 3 end as g"
    df = spark.range(24_011).selectExpr(group_expr, "hash(id) % 5000 / 7d as v")
    groups = group_by(to_tuples(df), lambda row: row[0])
    expected = [
        (key, median(row[1] for row in group_rows))
        for key, group_rows in groups.items()
    ]
    assert_same_rows(compute_medians(df, ["g"], ["v"], bucket_width=16), expected)
