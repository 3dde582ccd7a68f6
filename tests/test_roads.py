"""Test the street model against synthetic streets with known centre lines."""

import math
from itertools import pairwise

import pytest

from civicspark.plans.addresses import roads
from tests.models import geometry
from tests.support.data import frame, group_by

EAST, NORTH = 300_000, 6_000_000


def make_straight_road_houses(y):
    """Return pairs of houses every 20 m, offset 10 m to either side of a road that runs east."""
    return [(n, 20 * ((n - 1) // 2), y + (10 if n % 2 else -10)) for n in range(1, 21)]


def point_on_arc(step, radius):
    return radius * math.cos(step / 15), radius * math.sin(step / 15)


# Maps each street name to its houses as (number, x, y) and its expected centre lines, ordered south to north.
STREETS = {
    "two houses": ([(1, 0, 0), (41, 400, 0)], [[(0, 0), (400, 0)]]),
    "four farms": ([(n, 400 * n, 0) for n in range(1, 5)], [[(400, 0), (1600, 0)]]),
    "sparse": (
        [(n, 120 * n, 160 * n) for n in range(1, 11)],
        [[(120, 160), (1200, 1600)]],
    ),
    "bend": (
        [(n + 1, *point_on_arc(n // 2, 290 + 20 * (n % 2))) for n in range(60)],
        [[point_on_arc(step, 300) for step in range(30)]],
    ),
    "twins": (
        make_straight_road_houses(0) + make_straight_road_houses(3000),
        [[(0, 0), (180, 0)], [(0, 3000), (180, 3000)]],
    ),
    "strays": (
        [*make_straight_road_houses(0), (7, 60, 900), (21, 5000, 10)],
        [[(0, 0), (180, 0)]],
    ),
    "very long": (
        [(5000 * n + 1, 20 * n, 0) for n in range(9000)],
        [[(0, 0), (179_980, 0)]],
    ),
}
HOUSES = [(name, *house) for name, (houses, _) in STREETS.items() for house in houses]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (
            line_id,
            1,
            "Mitte",
            name,
            str(number),
            f"33{EAST + x:.3f}",
            f"{NORTH + y:.3f}",
        )
        for line_id, (name, number, x, y) in enumerate(HOUSES)
    ]
    return frame(
        spark,
        "line_id long, site_id long, pot string, stn string, hnr string, eee string, nnn string",
        rows,
    )


def test_centre_lines_follow_each_road_from_end_to_end(lines):
    centre_lines = group_by(
        roads.build_centre_lines(lines).collect(), lambda row: row.stn
    )
    for name, (_, expected_paths) in STREETS.items():
        paths = [
            [(x - EAST, y - NORTH) for x, y in geometry.parse_path(row.line_ewkt)]
            for row in centre_lines[name]
        ]
        for path, expected in zip(
            sorted(paths, key=lambda path: path[0][1]), expected_paths, strict=True
        ):
            assert (
                max(
                    min(
                        geometry.distance_to_edge(p, *edge)
                        for edge in pairwise(expected)
                    )
                    for p in path
                )
                < 2
            ), name
            assert (
                math.dist(path[0], expected[0]) < 2
                and math.dist(path[-1], expected[-1]) < 2
            ), name
            assert sum(map(math.dist, path, path[1:])) == pytest.approx(
                sum(map(math.dist, expected, expected[1:])), rel=0.05
            )


def test_flags_only_outliers_and_reports_residuals(lines):
    results = {
        HOUSES[row.line_id]: row
        for row in roads.flag_misplaced_addresses(lines).collect()
    }
    assert {house[0] for house in results} == set(STREETS) - {
        "two houses",
        "four farms",
    }
    flagged = {house: row.residual_m for house, row in results.items() if row.flagged}
    assert flagged == pytest.approx(
        {("strays", 7, 60, 900): 900, ("strays", 21, 5000, 10): 4800}, abs=15
    )
    assert (
        max(
            row.residual_m
            for house, row in results.items()
            if house[0] in ("sparse", "very long")
        )
        < 0.01
    )
