"""Parsing of the GML polygon coordinate text extracted by ``sources.responses``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from civicspark.schemas import SRID

# A control character that XML cannot contain, which makes it a safe separator.
SEPARATOR = "\x1f"

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Regex for one vertex in each ring notation. The two groups capture x and y; z is matched but discarded.
_VERTEX_PATTERNS = {
    "posList2": rf"({_NUMBER})\s++({_NUMBER})(?:\s++|\z)",
    "posList3": rf"({_NUMBER})\s++({_NUMBER})\s++{_NUMBER}(?:\s++|\z)",
    "pos": rf"({_NUMBER})\s++({_NUMBER})(?:\s++{_NUMBER})?+\s*+{SEPARATOR}",
    "coordinates": rf"({_NUMBER})\s*+,\s*+({_NUMBER})(?:,{_NUMBER})?+(?:\s++|\z)",
}


def _parse_polygon_sql(raw_polygon: str) -> str:
    # Vertices are matched consecutively from the start; any unparsed remainder ends up in the last token.
    when_clauses = " ".join(
        rf"when '{notation}' then regexp_replace(_ring.text, r'\G\s*+{pattern}', '$1\u001e$2\u001e')"
        for notation, pattern in _VERTEX_PATTERNS.items()
    )
    tokens = rf"transform({raw_polygon}.rings, _ring -> split(case _ring.notation {when_clauses} end, '\u001e'))"
    coordinates = f"""transform({tokens}, _tokens ->
        if(size(_tokens) > 8 and element_at(_tokens, -1) = '',
           cast(slice(_tokens, 1, size(_tokens) - 1) as array<double>), null))"""
    rings = f"""transform({coordinates}, _n ->
        if(slice(_n, 1, 2) = slice(_n, -2, 2) and array_max(_n) - array_min(_n) < double('infinity'),
           transform(sequence(0, size(_n) - 2, 2), _i -> named_struct('x', _n[_i], 'y', _n[_i + 1])), null))"""
    return f"""if({raw_polygon}.has_exterior and endswith({raw_polygon}.srs_name, '{SRID}') is not false,
        get(filter(array({rings}), _rings -> forall(_rings, _r -> _r is not null)), 0), null)"""


def polygon(raw_polygon: str) -> Column:
    """Parse a polygon into its rings, or return null if it is invalid.

    A polygon is invalid if it has no exterior ring or declares a different coordinate system, or if any ring is
    non-numeric, has fewer than four vertices or is not closed.
    """
    return expr(_parse_polygon_sql(raw_polygon))


def parse_geometry(raw_polygons: str) -> Column:
    """Parse an array of polygons into a geometry. Invalid polygons become null elements."""
    return expr(
        f"transform({raw_polygons}, _markup -> {_parse_polygon_sql('_markup')})"
    )


def has_invalid_polygon(geom: str) -> Column:
    return expr(f"exists({geom}, _polygon -> _polygon is null)")
