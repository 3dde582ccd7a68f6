"""Test feature, boundary and area queries against brute-force implementations."""

import math

import pytest

from civicspark.plans.boundaries import queries
from tests.models import geometry, responses
from tests.models.basics import connected_components
from tests.support.data import assert_same_rows


def selections(data):
    """Yield (site, selection, setting name, latest response, filter field, keys) for each site's selections."""
    latest = responses.get_latest_responses(data)
    for site in data.rows("sites"):
        boundary_response, associations_response = (
            latest.get((site.site_id, layer)) for layer in (site.layer, "dvg:aemter")
        )
        yield site, "boundary", "boundary_keys", boundary_response, "schluessel", site.boundary_keys
        yield site, "areas", "parent_keys", associations_response, "zugehoerig", site.parent_keys


def test_service_errors(data):
    expected = [
        (
            d.response_id,
            d.site_id,
            d.layer,
            *d.error,
            responses.get_latest_responses(data)[d.site_id, d.layer] is d,
        )
        for d in responses.parse_responses(data)
        if d.error
    ]
    assert_same_rows(data.run(queries.service_errors), expected)


def test_feature_polygons(data):
    expected = [
        (
            document.response_id,
            feature.number,
            number,
            rings is None,
            rings and len(rings),
        )
        + (rings and "SRID=25833;POLYGON" + geometry.format_rings(rings),)
        for document in responses.parse_responses(data)
        for feature in document.features
        for number, rings in enumerate(feature.polygons, 1)
    ]
    assert_same_rows(data.run(queries.feature_polygons), expected)


def test_select_features_capped(data):
    expected = []
    for site, selection, _, document, field, keys in selections(data):
        features = responses.select_features(document, field, keys)
        capped = (
            features
            if site.max_features is None
            else features[: max(site.max_features, 0)]
        )
        n_dropped = len(features) - len(capped)
        expected += [
            (
                site.site_id,
                selection,
                f.number,
                document.response_id,
                f.schluessel,
                n_dropped,
            )
            for f in capped
        ]
    assert_same_rows(data.run(queries.select_features_capped), expected)


def test_site_settings_violations(data):
    expected = [
        (site.site_id, setting, "missing", None)
        for site in data.rows("sites")
        for setting in (
            "layer",
            "name_field",
            "boundary_keys",
            "region_id",
            "max_features",
        )
        if getattr(site, setting) in (None, "", [])
    ]
    for site, _, setting, document, field, keys in selections(data):
        if document and not document.error:
            unmatched_keys = (
                set(keys or [])
                - {getattr(feature, field) for feature in document.features}
                - {None}
            )
            expected += [
                (site.site_id, setting, "selects_nothing", key)
                for key in unmatched_keys
            ]
    assert_same_rows(data.run(queries.site_settings_violations), expected)


def test_admin_hierarchy(data):
    keyed_features = [
        (d.layer, f)
        for d in responses.parse_responses(data)
        for f in d.features
        if f.zugehoerig and f.schluessel
    ]
    municipalities = {
        (f.zugehoerig, f.schluessel): f.gen
        for layer, f in keyed_features
        if layer == "dvg:gemeinden"
    }
    associations = {
        f.zugehoerig + f.schluessel.rjust(4, "0"): f
        for layer, f in keyed_features
        if layer == "dvg:aemter"
    }
    counties = {
        f.schluessel: f.gen for layer, f in keyed_features if layer == "dvg:kreise"
    }
    expected = []
    for key, name in municipalities.items():
        parent = associations.get(key[0])
        ancestors = (
            (parent.gen, parent.zugehoerig, counties.get(parent.zugehoerig))
            if parent
            else (None, None, None)
        )
        expected.append((*key, name, *ancestors))
    assert_same_rows(data.run(queries.admin_hierarchy), expected)
