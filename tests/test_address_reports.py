"""Test address queries against reference SQL, brute-force implementations, or expected error bounds."""

import math
from collections import Counter
from itertools import combinations, pairwise
from statistics import mode

import numpy as np
import pytest

from civicspark.plans.addresses import queries, sql
from civicspark.plans.addresses.district_model import predict_districts
from tests.models import addresses, geometry
from tests.models.basics import (
    connected_components,
    edit_distance,
    normalize_street_name,
    normalize_name,
)
from tests.support.data import assert_same_rows, group_by, to_tuples

REFERENCE_SQL = {
    queries.address_violations: sql.VIOLATIONS,
    queries.address_import_losses: sql.IMPORT_LOSSES,
    queries.street_name_fanout: sql.NAME_FANOUT,
    queries.duplicate_addresses: sql.DUPLICATES,
    queries.frequent_street_names: sql.FREQUENT_NAMES,
    queries.address_density_grid: sql.DENSITY_GRID,
    queries.location_search_entries: sql.SEARCH_ENTRIES,
    queries.geocode_changes: sql.GEOCODED_CHANGES,
    queries.reverse_geocode: sql.NEAREST_ADDRESSES,
    queries.street_side_ranges: sql.SIDE_RANGES,
    queries.interpolate_missing_coordinates: sql.INTERPOLATED_POINTS,
    queries.address_history: sql.HISTORY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(data, query):
    data.assert_matches_sql(query, REFERENCE_SQL[query])


def test_unmatched_district_names(data):
    districts = group_by(
        (d for d in data.rows("districts") if d.district_name is not None),
        lambda d: d.site_id,
    )
    expected = []
    for (site_id, pot), count in Counter(
        (line.site_id, line.pot) for line in data.rows("raw_addresses")
    ).items():
        if pot is not None and all(d.district_name != pot for d in districts[site_id]):
            key = normalize_name(pot)
            scored = [
                (edit_distance(key, normalize_name(d.district_name)), d.district_id, d)
                for d in districts[site_id]
            ]
            distance, _, best = min(scored, default=(3, None, None))
            suggestion = (
                (best.district_id, best.district_name, distance)
                if distance <= 2
                else (None, None, None)
            )
            expected.append((site_id, pot, count, *suggestion))
    assert_same_rows(data.run(queries.unmatched_district_names), expected)


def test_street_spelling_variants(data):
    named_lines = (
        line for line in data.rows("raw_addresses") if None not in (line.pot, line.stn)
    )
    expected = []
    for district, lines in group_by(
        named_lines, lambda line: (line.site_id, line.pot)
    ).items():
        counts = Counter(line.stn for line in lines)
        normalized = {name: normalize_street_name(name) for name in counts}
        for name, count in counts.items():
            more_frequent = (other for other in counts if counts[other] > count)
            candidates = [
                other
                for other in more_frequent
                if abs(len(normalized[other]) - len(normalized[name])) <= 2
            ]
            scored = [
                (
                    edit_distance(normalized[name], normalized[other]),
                    -counts[other],
                    other,
                )
                for other in candidates
            ]
            distance, _, best = min(scored, default=(3, None, None))
            if distance <= 2:
                expected.append((*district, name, count, best, counts[best], distance))
    assert_same_rows(data.run(queries.street_spelling_variants), expected)


def test_postcode_hulls(data):
    valid_lines = (
        line
        for line in addresses.in_zone_lines(data)
        if line.plz and len(line.plz) == 5 and line.plz.isdigit()
    )
    expected = []
    for key, lines in group_by(
        valid_lines, lambda line: (line.site_id, line.plz)
    ).items():
        points = {line.point for line in lines}
        ring = geometry.convex_hull(points)
        ewkt = ring and "SRID=25833;POLYGON" + geometry.format_rings([ring])
        expected.append(
            (
                *key,
                len(points),
                ewkt,
                ring and sum(math.dist(*edge) for edge in pairwise(ring)),
            )
        )
    assert_same_rows(data.run(queries.postcode_hulls), expected)


def test_settlement_clusters(data):
    lines = sorted(addresses.in_zone_lines(data), key=lambda line: line.point)
    points = np.array([line.point for line in lines])
    window_ends = np.searchsorted(points[:, 0], points[:, 0] + 51)
    edges = (
        (i, i + offset)
        for i, end in enumerate(window_ends)
        for offset in np.flatnonzero(
            ((points[i:end] - points[i]) ** 2).sum(axis=1) <= 50**2
        ).tolist()
    )
    expected = [
        (
            min(lines[i].line_id for i in cluster),
            len(cluster),
            len({lines[i].site_id for i in cluster}),
        )
        + (*points[cluster].min(axis=0).tolist(), *points[cluster].max(axis=0).tolist())
        for cluster in connected_components(range(len(lines)), edges)
    ]
    assert_same_rows(data.run(queries.settlement_clusters), expected)


def test_street_components(data):
    named_lines = (
        line
        for line in addresses.in_zone_lines(data)
        if None not in (line.pot, line.stn)
    )
    expected = []
    for key, lines in group_by(
        named_lines, lambda line: (line.site_id, line.stn)
    ).items():
        edges = (
            (a.pot, b.pot)
            for a, b in combinations(lines, 2)
            if math.dist(a.point, b.point) <= 100
        )
        streets = connected_components({line.pot for line in lines}, edges)
        expected += [
            (*key, pot, min(street), len(street), len(streets) - 1)
            for street in streets
            for pot in street
        ]
    assert_same_rows(data.run(queries.street_components), expected)


def test_extract_profile_approximates_exact_counts(data):
    groups = {
        **group_by(data.rows("raw_addresses"), lambda line: line.site_id),
        None: data.rows("raw_addresses"),
    }
    rows = data.run(queries.approx_extract_profile)
    assert Counter(row[0] for row in rows) == Counter(groups.keys())
    for site_id, n_lines, *estimates in rows:
        assert n_lines == len(groups[site_id])
        for estimate, columns in zip(
            estimates, (["oi"], ["stn"], ["site_id", "pot", "stn"])
        ):
            values = {
                tuple(getattr(line, name) for name in columns)
                for line in groups[site_id]
            }
            exact_count = sum(None not in value for value in values)
            assert abs(estimate - exact_count) <= 0.03 * exact_count + 1


def test_spacing_quantiles_are_within_rank_tolerance(data):
    spacings_by_site = {}
    for (site_id, _, _), lines in addresses.group_numbered_lines_by_street(
        data
    ).items():
        for edge in pairwise(addresses.sort_street_points(lines)):
            spacings_by_site.setdefault(site_id, []).append(math.dist(*edge))
    rows = data.run(queries.approx_spacing_quantiles)
    assert_same_rows(
        [row[:2] for row in rows],
        [(site_id, len(spacings)) for site_id, spacings in spacings_by_site.items()],
    )
    for site_id, n, *estimates in rows:
        sorted_spacings = sorted(spacings_by_site[site_id])
        for estimate, q in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n) + 1)
            assert (
                sorted_spacings[min_rank - 1] - 1e-3
                <= estimate
                <= sorted_spacings[max_rank - 1] + 1e-3
            )


def test_service_zone_clustering_converges(data):
    points = {line.line_id: line.point for line in addresses.in_zone_lines(data)}
    rows = data.run(queries.service_zones)
    assert sorted(row[0] for row in rows) == sorted(points)
    for site_rows in group_by(rows, lambda row: row[1]).values():
        xy, labels = np.array([points[row[0]] for row in site_rows]), np.array(
            [row[2] - 1 for row in site_rows]
        )
        centroids = sorted({row[2:] for row in site_rows})
        assert [row[0] for row in centroids] == list(
            range(1, min(4, len(np.unique(xy, axis=0))) + 1)
        )
        distances = np.linalg.norm(xy[:, None] - np.array(centroids)[:, 1:], axis=2)
        assigned_distances = distances[np.arange(len(xy)), labels]
        assert (assigned_distances <= distances.min(axis=1) + 1e-3).all()
        min_inertia = sum(
            ((xy[labels == z] - xy[labels == z].mean(axis=0)) ** 2).sum()
            for z in set(labels)
        )
        assert (assigned_distances**2).sum() - min_inertia <= 0.01 * (
            assigned_distances**2
        ).sum() + 1


def test_misplaced_addresses_scores_all_streets_with_enough_house_numbers(data):
    streets = [
        s
        for s in addresses.group_numbered_lines_by_street(data).values()
        if len({line.number for line in s}) >= 8
    ]
    rows = data.run(queries.misplaced_addresses)
    assert_same_rows(
        [row[:2] for row in rows],
        [(line.line_id, line.site_id) for street in streets for line in street],
    )
    assert all(flagged == (residual > 150) for _, _, residual, flagged in rows)


def test_misplaced_addresses_flags_isolated_points(realistic):
    flags = {row[0]: row[3] for row in realistic.run(queries.misplaced_addresses)}
    outlier_flags, inlier_flags = [], []
    for street in addresses.group_numbered_lines_by_street(realistic).values():
        for line in (line for line in street if line.line_id in flags):
            deltas = (
                (abs(other.number - line.number), math.dist(other.point, line.point))
                for other in street
            )
            others = [
                (number_gap, distance) for number_gap, distance in deltas if number_gap
            ]
            outlier_flags += [flags[line.line_id]] * all(
                distance > 300 for _, distance in others
            )
            inlier_flags += [flags[line.line_id]] * any(
                number_gap <= 2 and distance <= 60 for number_gap, distance in others
            )
    assert np.mean(outlier_flags) >= 0.95 and np.mean(inlier_flags) <= 0.01


def test_centre_lines_are_smoother_than_raw_address_paths(realistic):
    streets = addresses.group_numbered_lines_by_street(realistic)
    rows = realistic.run(queries.street_centre_lines)
    roads_by_street = group_by(rows, lambda row: row[:3])
    assert sorted(roads_by_street) == sorted(streets)
    raw_length = sum(
        math.dist(*edge)
        for lines in streets.values()
        for edge in pairwise(addresses.sort_street_points(lines))
    )
    assert sum(row[6] for row in rows) < 0.6 * raw_length
    offsets = []
    for street, street_rows in roads_by_street.items():
        paths = [geometry.parse_path(row[5]) for row in street_rows]
        assert [row[4] for row in street_rows] == list(map(len, paths))
        edges = [edge for path in paths for edge in pairwise([*path, path[-1]])]
        offsets += [
            min(geometry.distance_to_edge(line.point, *edge) for edge in edges)
            for line in streets[street]
        ]
        if len(set({line.number: line.point for line in streets[street]}.values())) > 1:
            assert max(row[6] for row in street_rows) > 0
    assert np.quantile(offsets, 0.95) < 30


def _labelled_lines(data):
    district_keys = {
        (d.site_id, d.district_name)
        for d in data.rows("districts")
        if d.district_name is not None
    }
    labelled = [
        line
        for line in addresses.in_zone_lines(data)
        if (line.site_id, line.pot) in district_keys
    ]
    return labelled, group_by(
        (line for line in labelled if line.line_id % 5), lambda line: line.site_id
    )


def test_predicted_districts_come_from_site_training_labels(data):
    labelled, training = _labelled_lines(data)
    subsets = {
        line.line_id: None if line.line_id % 5 else "holdout" for line in labelled
    }
    expected = [
        (line.line_id, line.site_id, subsets.get(line.line_id, "unmatched"))
        for line in addresses.in_zone_lines(data)
    ]
    rows = data.run(queries.predict_district)
    assert_same_rows(
        [row[:3] for row in rows],
        [row for row in expected if row[2] and row[1] in training],
    )
    training_labels = {
        (line.site_id, line.pot) for lines in training.values() for line in lines
    }
    assert {(row[1], row[3]) for row in rows} <= training_labels


def test_predicted_districts_outperform_majority_class_baseline(realistic):
    labelled, training = _labelled_lines(realistic)
    result = predict_districts(
        realistic.frame("raw_addresses"), realistic.frame("districts")
    )
    predictions = {row[0]: row[3] for row in to_tuples(result.rows)}
    majority_labels = {
        site_id: mode(sorted(line.pot for line in lines))
        for site_id, lines in training.items()
    }
    holdout = [line for line in labelled if line.line_id in predictions]
    accuracy = np.mean([predictions[line.line_id] == line.pot for line in holdout])
    baseline = np.mean([majority_labels[line.site_id] == line.pot for line in holdout])
    assert 1 - accuracy <= (1 - baseline) / 4
    assert_same_rows(result.report, [(len(holdout), accuracy, baseline)])
