"""Tests that k-means does not reshuffle points between iterations."""

from civicspark.operators.clustering import k_means
from tests.scale.support import count_shuffled_rows, no_broadcast_session


def test_points_are_shuffled_once_across_iterations(spark, tmp_path):
    session = no_broadcast_session(spark)
    points_df = session.range(24_000).selectExpr(
        "id div 24000 as g", "id % 4 * 1e6 as x", "double(id div 4) as y"
    )
    with count_shuffled_rows(session, tmp_path) as shuffle_metrics:
        (actual,) = k_means(points_df, ["g"], 4).collect()
    assert [tuple(centre) for centre in actual.centres] == [
        (n * 1e6, 2999.5) for n in range(4)
    ]
    assert 24_000 <= shuffle_metrics["rows"] < 26_000
