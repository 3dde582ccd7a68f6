"""Reference model for WFS response parsing, boundary validation and the row-by-row area upsert."""

import math
import re
from functools import cache
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.models.basics import normalize_name, strip
from tests.models.geometry import format_multipolygon
from tests.support.data import DataFolder, group_by

FEATURE_FIELDS = ["zugehoerig", "schluessel", "kennung", "gen"]


def parse_xml(text: str) -> minidom.Document | None:
    try:
        return minidom.parseString(text)
    except ExpatError:
        return None


def get_text(node) -> str:
    return "".join(
        part.data
        for part in node.childNodes
        if part.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    )


def _find_children(node, tag: str) -> list:
    return [child for child in node.childNodes if child.nodeName == tag]


def _parse_ring(ring_node) -> list | None:
    positions = [
        get_text(position).split()
        for position in ring_node.getElementsByTagName("gml:pos")
    ]
    for node in ring_node.getElementsByTagName("gml:coordinates"):
        positions = [pair.split(",") for pair in get_text(node).split()]
    ndim = 2
    for node in ring_node.getElementsByTagName("gml:posList"):
        coords, ndim = get_text(node).split(), int(
            node.getAttribute("srsDimension") or 2
        )
        positions = [
            coords[offset : offset + ndim] for offset in range(0, len(coords), ndim)
        ]
    try:
        ring = [tuple(map(float, coords))[:2] for coords in positions]
    except ValueError:
        return None
    is_valid = all(len(coords) == ndim for coords in positions) and all(
        math.isfinite(sum(vertex)) for vertex in ring
    )
    return ring if is_valid and len(ring) >= 4 and ring[0] == ring[-1] else None


def _parse_polygon(node) -> list | None:
    exteriors = _find_children(node, "gml:exterior")
    rings = [
        _parse_ring(ring_node)
        for ring_node in exteriors + _find_children(node, "gml:interior")
    ]
    srs_mismatch = node.hasAttribute("srsName") and not node.getAttribute(
        "srsName"
    ).endswith("25833")
    return rings if exteriors and not srs_mismatch and None not in rings else None


@cache
def parse_responses(data: DataFolder) -> list[SimpleNamespace]:
    """Return all responses, oldest first, each with its ``error`` details or its parsed ``features``."""
    result = []
    for response in sorted(
        data.rows("wfs_responses"), key=lambda row: (row.fetched_at, row.response_id)
    ):
        document = SimpleNamespace(**vars(response), error=None, features=[])
        root = parse_xml(response.body)
        if root is None:
            document.error = ("malformed", 0, None, None)
        elif exceptions := root.getElementsByTagName("ows:Exception"):
            text = "".join(
                map(get_text, _find_children(exceptions[0], "ows:ExceptionText")[:1])
            )
            code = exceptions[0].getAttribute("exceptionCode")
            document.error = (
                "exception",
                len(exceptions),
                code or None,
                strip(text) or None,
            )
        else:
            for number, node in enumerate(root.getElementsByTagName(response.layer), 1):
                values = {
                    name: "".join(
                        map(get_text, _find_children(node, f"dvg:{name}")[:1])
                    )
                    or None
                    for name in FEATURE_FIELDS
                }
                polygons = [
                    _parse_polygon(polygon)
                    for polygon in node.getElementsByTagName("gml:Polygon")
                ]
                document.features.append(
                    SimpleNamespace(number=number, polygons=polygons, **values)
                )
        result.append(document)
    return result


@cache
def get_latest_responses(data: DataFolder) -> dict[tuple, SimpleNamespace]:
    return {
        (document.site_id, document.layer): document
        for document in parse_responses(data)
    }


def feature_rows(data: DataFolder) -> list[tuple]:
    return [
        (
            d.response_id,
            f.number,
            d.site_id,
            d.layer,
            *(getattr(f, name) for name in FEATURE_FIELDS),
            len(f.polygons),
        )
        for d in parse_responses(data)
        for f in d.features
    ]


def select_features(
    document: SimpleNamespace | None, key_field: str, keys: list | None
) -> list[SimpleNamespace]:
    features = document.features if document else []
    return [
        feature
        for feature in features
        if getattr(feature, key_field) in set(keys or []) - {None}
    ]


def validate_boundary(
    site: SimpleNamespace, document: SimpleNamespace | None
) -> tuple[str, list | None]:
    polygons = [
        p
        for feature in select_features(document, "schluessel", site.boundary_keys)
        for p in feature.polygons
    ]
    error_checks = {
        "bad_settings": not site.layer or not site.boundary_keys,
        "no_response": document is None,
        "service_error": document and document.error,
        "bad_geometry": None in polygons,
        "no_polygons": not polygons,
    }
    return next(
        ((status, None) for status in error_checks if error_checks[status]),
        ("ok", polygons),
    )


def validate_site_boundaries(data: DataFolder) -> dict[int, tuple]:
    return {
        site.site_id: validate_boundary(
            site, get_latest_responses(data).get((site.site_id, site.layer))
        )
        for site in data.rows("sites")
    }


def valid_boundaries(data: DataFolder) -> dict[int, list]:
    return {
        site_id: geom
        for site_id, (_, geom) in validate_site_boundaries(data).items()
        if geom
    }


def refreshed_boundaries(data: DataFolder) -> list[tuple]:
    by_site_layer = group_by(
        parse_responses(data), lambda document: (document.site_id, document.layer)
    )
    rows = []
    for site in data.rows("sites"):
        results = [
            (document.response_id, validate_boundary(site, document)[1])
            for document in by_site_layer[site.site_id, site.layer]
        ]
        valid = [
            (response_id, format_multipolygon(geom))
            for response_id, geom in results
            if geom
        ]
        if results:
            rows.append(
                (
                    site.site_id,
                    len(valid),
                    len(results) - len(valid),
                    *(valid[-1] if valid else (None, None)),
                )
            )
    return rows


def area_features(data: DataFolder, responses) -> list[SimpleNamespace]:
    """Return the features in ``responses`` that qualify as areas, preserving their order."""
    parent_keys = {site.site_id: site.parent_keys for site in data.rows("sites")}
    result = []
    for document in (
        document for document in responses if document.layer == "dvg:aemter"
    ):
        for f in select_features(
            document, "zugehoerig", parent_keys.get(document.site_id)
        ):
            code = f"{f.zugehoerig}{int(re.match('[0-9]*', f.schluessel or '')[0] or 0):04}"
            if code.isdigit() and int(code) < 2**63 and None not in f.polygons:
                lineage = {
                    "site_id": document.site_id,
                    "response_id": document.response_id,
                    "number": f.number,
                }
                name = f"{f.kennung or ''} {f.gen or ''}"
                result.append(
                    SimpleNamespace(
                        **lineage, area_key=int(code), area_name=name, geom=f.polygons
                    )
                )
    return result


def upserted_areas(data: DataFolder, responses) -> list[SimpleNamespace]:
    """Return all areas after upserting the features in ``responses`` one at a time."""
    existing_areas = [
        SimpleNamespace(**vars(area), outcome="kept", response_id=None)
        for area in data.rows("areas")
    ]
    areas_by_site = group_by(
        sorted(existing_areas, key=lambda area: area.area_id), lambda area: area.site_id
    )
    for feature in area_features(data, responses):
        areas = areas_by_site[feature.site_id]
        matches = [area for area in areas if area.area_key == feature.area_key]
        matches += [
            area
            for area in areas
            if normalize_name(area.area_name) == feature.area_name.lower()
        ]
        if not matches:
            areas.append(
                SimpleNamespace(
                    area_id=areas[-1].area_id + 1 if areas else 1, outcome="inserted"
                )
            )
        area = (matches or areas[-1:])[0]
        vars(area).update(
            vars(feature), outcome=area.outcome.replace("kept", "updated")
        )
    return [area for areas in areas_by_site.values() for area in areas]


def area_rows(areas: list, extra_field: str) -> list[tuple]:
    return [
        (
            area.site_id,
            area.area_id,
            area.area_key,
            area.area_name,
            getattr(area, extra_field),
            format_multipolygon(area.geom),
        )
        for area in areas
    ]
