"""Tests that nearby grid cells are compared within spatial blocks."""

import math
import random
from itertools import combinations

from civicspark.operators.spatial.proximity import find_linked_cells, with_cell
from tests.scale.support import count_shuffled_rows, no_broadcast_session
from tests.support.data import frame, to_tuples


def make_scattered_points(spark):
    rng = random.Random(0)
    rows = [(rng.gauss(0, 600), rng.gauss(0, 600)) for _ in range(1500)]
    points_df = with_cell(frame(spark, "x double, y double", rows), 50)
    links = (
        sorted((p[2], q[2]))
        for p, q in combinations(to_tuples(points_df), 2)
        if math.dist(p[:2], q[:2]) <= 50
    )
    return points_df, {(a, b) for a, b in links if a != b}


def test_cells_are_not_replicated_to_every_neighbour(spark, tmp_path):
    points_df, expected = make_scattered_points(no_broadcast_session(spark))
    with count_shuffled_rows(spark, tmp_path) as shuffle_metrics:
        assert set(to_tuples(find_linked_cells(points_df, [], 50))) == expected
    assert 0 < shuffle_metrics["rows"] < 4 * 1500


def test_finds_links_between_sparse_and_dense_blocks(spark):
    points_df, expected = make_scattered_points(spark)
    assert (
        set(to_tuples(find_linked_cells(points_df, [], 50, comparisons=400)))
        == expected
    )
