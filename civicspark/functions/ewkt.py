"""Conversion to and from extended well-known text (EWKT) for spatial databases. Output has three decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from civicspark.schemas import GEOMETRY_TYPE, SRID, VERTEX_TYPE


def _format_number_sql(value: str) -> str:
    # The cast is the fast path; fall back to format_string only for numbers that overflow the decimal.
    return f"coalesce(string(try_cast({value} as decimal(18, 3))), format_string('%.3f', {value}))"


def _format_vertices_sql(path: str) -> str:
    return f"array_join(transform({path}, _v -> concat({_format_number_sql('_v.x')}, ' ', {_format_number_sql('_v.y')})), ',')"


def _format_rings_sql(rings: str) -> str:
    return f"'((' || array_join(transform({rings}, _ring -> {_format_vertices_sql('_ring')}), '),(') || '))'"


def format_vertex_list(path: str) -> Column:
    """Format an array of vertices as ``x y,x y``."""
    return expr(_format_vertices_sql(path))


def format_linestring(vertex_lists: str) -> Column:
    """Join an array of ``format_vertex_list`` strings into one linestring. Returns null if there are no vertices."""
    return expr(
        f"'SRID={SRID};LINESTRING(' || nullif(array_join({vertex_lists}, ','), '') || ')'"
    )


def pad_single_vertex_line(linestring: str) -> Column:
    """Repeat the vertex of a single-vertex linestring. Longer linestrings are unchanged."""
    return regexp_replace(linestring, r"LINESTRING\(([^,)]*+)\)", "LINESTRING($1,$1)")


def point(x: str, y: str) -> Column:
    return expr(
        f"if({x} + {y} is null, null, 'SRID={SRID};POINT(' || {_format_number_sql(x)} || ' ' || {_format_number_sql(y)} || ')')"
    )


def polygon(rings: str) -> Column:
    return expr(f"'SRID={SRID};POLYGON' || {_format_rings_sql(rings)}")


def format_multipolygon(geom: str) -> Column:
    polygons = f"array_join(transform({geom}, _polygon -> {_format_rings_sql('_polygon')}), ',')"
    return expr(
        f"'SRID={SRID};MULTIPOLYGON' || if(array_size({geom}) = 0, ' EMPTY', '(' || {polygons} || ')')"
    )


def _parse_paths_sql(text: str) -> str:
    return rf"""transform(regexp_extract_all({text}, r'\(([^()]*+)\)', 1), _path ->
        transform(transform(split(_path, ','), _v -> split(trim(_v), ' +')), _v -> struct(_v[0], _v[1])))"""


def parse_paths(text: str) -> Column:
    """Parse EWKT of any geometry type into one vertex array per ring, line or point."""
    return expr(f"cast({_parse_paths_sql(text)} as array<array<{VERTEX_TYPE}>>)")


def parse_multipolygon(text: str) -> Column:
    """Parse polygon or multipolygon EWKT into a geometry."""
    polygons = rf"regexp_extract_all({text}, r'\((?:\s*+\([^()]*+\)\s*+,?+)++\)', 0)"
    return expr(
        f"cast(transform({polygons}, _polygon -> {_parse_paths_sql('_polygon')}) as {GEOMETRY_TYPE})"
    )
