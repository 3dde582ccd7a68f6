"""Read and parse saved responses from a WFS 1.1.0 feature service."""

from itertools import batched
from xml.etree.ElementTree import Element, tostring

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from civicspark.functions.gml import SEPARATOR
from civicspark.sources import folders
from civicspark.sources.tables import read_parquet
from civicspark.sources.xml import (
    ASCII_WHITE_SPACE,
    get_child_text,
    children,
    parse_document,
    get_text,
)

# Feature attributes, each read from the child element ``dvg:<name>``: parent key, feature key, designation and name.
FEATURE_FIELDS = ["zugehoerig", "schluessel", "kennung", "gen"]

_POLYGON_TYPE = "struct<srs_name:string, has_exterior:boolean, rings:array<struct<notation:string, text:string>>>"
_FEATURE_FIELDS_DDL = ", ".join(f"{name}:string" for name in FEATURE_FIELDS)
_FEATURE_TYPE = f"struct<feature_no:int, {_FEATURE_FIELDS_DDL}, polygons:array<{_POLYGON_TYPE}>, gml:string>"
_DOCUMENT_SCHEMA = f"error string, n_exceptions int, exception_code string, exception_text string, features array<{_FEATURE_TYPE}>"
# Parse in small batches: documents use several times more memory as Python objects than in Arrow.
_PARSE_BATCH_SIZE = 64


def read_responses(spark: SparkSession, location: str) -> DataFrame:
    """Read responses from an archive, or from a delivery folder laid out as ``site_id=7/<layer>/<time>_<id>.xml``."""
    if folders.is_archive(location):
        return read_parquet(spark, location, "wfs_responses")
    files = folders.with_file_timestamp_and_id(
        folders.read_files(spark, location, "xml"), "fetched_at", "response_id"
    )
    return files.selectExpr(
        "response_id",
        "site_id",
        folders.percent_decode("regexp_extract(file_path, '(?s)(.*)/', 1)")
        + " as layer",
        "fetched_at",
        "coalesce(try_validate_utf8(string(file_bytes)), decode(file_bytes, 'ISO-8859-1')) as body",
    )


def parse_responses(
    responses: DataFrame, *, polygons: bool = True, markup: bool = False
) -> DataFrame:
    """Replace each response's XML ``body`` with its parsed columns.

    ``error`` is ``malformed``, ``exception``, or null for a valid response. ``features`` lists the elements whose tag
    matches the response's layer, numbered from 1 in document order, and is empty on error. Their ``polygons`` remain
    text so that ``functions.gml`` can decode them after filtering; pass ``polygons=False`` if only the attributes are
    needed. With ``markup=True``, ``gml`` holds each feature's polygons as XML.
    """
    schema = StructType.fromDDL(_DOCUMENT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse(bodies: pa.Array, layers: pa.Array) -> pa.Array:
        documents = (
            _parse_response_body(body.as_py(), layer.as_py(), polygons, markup)
            for body, layer in zip(bodies, layers)
        )
        chunks = [
            pa.array(chunk, arrow_type)
            for chunk in batched(documents, _PARSE_BATCH_SIZE)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return responses.select(
        "*", inline(array(arrow_udf(parse, schema)("body", "layer")))
    ).drop("body")


def _parse_response_body(
    body: str, layer: str, include_polygons: bool, include_markup: bool
) -> dict:
    root = parse_document(body)
    if root is None:
        return {"error": "malformed", "n_exceptions": 0, "features": []}
    exceptions = list(root.iter("ows:Exception"))
    if exceptions:
        return {
            "error": "exception",
            "n_exceptions": len(exceptions),
            "exception_code": exceptions[0].get("exceptionCode") or None,
            "exception_text": get_child_text(exceptions[0], "ows:ExceptionText").strip(
                ASCII_WHITE_SPACE
            )
            or None,
            "features": [],
        }
    features = (
        _parse_feature(element, include_polygons, include_markup)
        for element in root.iter(layer)
        if element.tag == layer
    )
    return {
        "n_exceptions": 0,
        "features": [
            {"feature_no": n, **feature} for n, feature in enumerate(features, 1)
        ],
    }


def _parse_feature(
    element: Element, include_polygons: bool, include_markup: bool
) -> dict:
    feature = {
        name: get_child_text(element, f"dvg:{name}") or None for name in FEATURE_FIELDS
    }
    if include_polygons:
        feature["polygons"] = [
            _parse_polygon(polygon) for polygon in element.iter("gml:Polygon")
        ]
    if include_markup:
        feature["gml"] = "".join(
            tostring(polygon, "unicode") for polygon in element.iter("gml:Polygon")
        )
    return feature


def _parse_polygon(element: Element) -> dict:
    exterior = children(element, "gml:exterior")[:1]
    rings = [
        _parse_ring(boundary)
        for boundary in exterior + children(element, "gml:interior")
    ]
    return {
        "srs_name": element.get("srsName"),
        "has_exterior": bool(exterior),
        "rings": rings,
    }


def _parse_ring(boundary: Element) -> dict:
    for pos_list in boundary.iter("gml:posList"):
        return {
            "notation": (
                "posList3" if pos_list.get("srsDimension") == "3" else "posList2"
            ),
            "text": get_text(pos_list),
        }
    for coordinates in boundary.iter("gml:coordinates"):
        return {"notation": "coordinates", "text": get_text(coordinates)}
    return {
        "notation": "pos",
        "text": "".join(
            get_text(position) + SEPARATOR for position in boundary.iter("gml:pos")
        ),
    }
