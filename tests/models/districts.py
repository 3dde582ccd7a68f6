"""Reference implementations of shapefile parsing and the district import."""

import io
import struct
from functools import cache
from types import SimpleNamespace

from tests.models.geometry import covers, signed_area
from tests.support.data import DataFolder, group_by


def _read_struct(stream: io.BytesIO, fmt: str) -> tuple:
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))


def _parse_geometry(record: io.BytesIO) -> list | None:
    if _read_struct(record, "<i") == (0,):
        return None
    n_rings, n_vertices = _read_struct(record, "<32x2i")
    ring_offsets = _read_struct(record, f"<{n_rings}i")
    vertices = [_read_struct(record, "<2d") for _ in range(n_vertices)]
    rings = [
        vertices[start:end]
        for start, end in zip(ring_offsets, [*ring_offsets[1:], n_vertices])
    ]
    polygons = [[ring] for ring in rings if signed_area(ring) < 0]
    for hole in (ring for ring in rings if signed_area(ring) >= 0):
        enclosing_polygons = [
            polygon
            for polygon in polygons
            if all(covers([polygon[:1]], vertex) for vertex in hole)
        ]
        min(
            enclosing_polygons, key=lambda polygon: -signed_area(polygon[0]), default=[]
        ).append(hole)
    return polygons


def _parse_shp(content: bytes) -> list | str:
    if (
        len(content) < 100
        or content[:4] != (9994).to_bytes(4)
        or len(content) < 2 * int.from_bytes(content[24:28])
    ):
        return "bad_shp"
    if int.from_bytes(content[32:36], "little") not in (5, 15, 25):
        return "not_polygon"
    stream = io.BytesIO(content[100 : 2 * int.from_bytes(content[24:28])])
    shapes = []
    while header := stream.read(8):
        shapes.append(
            _parse_geometry(io.BytesIO(stream.read(2 * int.from_bytes(header[4:]))))
        )
    return shapes


def _parse_dbf_names(content: bytes, name_field: str | None) -> list | str:
    if len(content) < 32:
        return "bad_dbf"
    n_records, header_size, record_size = struct.unpack("<IHH", content[4:12])
    if len(content) < header_size + n_records * record_size:
        return "bad_dbf"
    widths = {
        content[i : i + 11].rstrip(b"\0").decode(): content[i + 16]
        for i in range(32, header_size - 32, 32)
    }
    if name_field not in widths:
        return "missing_field"
    stream = io.BytesIO(content[header_size:])
    records = [
        {name: stream.read(width) for name, width in {"": 1, **widths}.items()}
        for _ in range(n_records)
    ]
    return [record[name_field].decode("latin-1").strip(" ") for record in records]


@cache
def shapefiles(data: DataFolder) -> dict[tuple, str | list]:
    """Map each (site ID, file stem) to an error code or a list of (name, geometry) records."""
    name_fields = {site.site_id: site.name_field for site in data.rows("sites")}
    contents = {
        (file.site_id, file.file_path): file.file_bytes
        for file in data.rows("shape_files")
    }
    result = {}
    for site_id, stem in sorted(
        {
            (site_id, path[:-4])
            for site_id, path in contents
            if path[-4:] in (".shp", ".dbf")
        }
    ):
        shp = contents.get((site_id, stem + ".shp"))
        dbf = contents.get((site_id, stem + ".dbf"))
        if shp is None or dbf is None:
            result[site_id, stem] = "missing_shp" if shp is None else "missing_dbf"
            continue
        shapes, names = _parse_shp(shp), _parse_dbf_names(dbf, name_fields.get(site_id))
        errors = [parsed for parsed in (shapes, names) if isinstance(parsed, str)]
        errors += ["count_mismatch"] * (len(shapes) != len(names))
        result[site_id, stem] = errors[0] if errors else list(zip(names, shapes))
    return result


def shapefile_report(data: DataFolder) -> list[tuple]:
    return [
        (
            (*key, parsed, None, None)
            if isinstance(parsed, str)
            else (*key, "ok", len(parsed), sum(geom is None for _, geom in parsed))
        )
        for key, parsed in shapefiles(data).items()
    ]


def imported_districts(data: DataFolder) -> dict[int, list[SimpleNamespace]]:
    """Return the imported districts by site ID, skipping sites with any invalid shapefile."""
    result = {}
    for site_id, files in group_by(
        shapefiles(data).items(), lambda item: item[0][0]
    ).items():
        if not any(isinstance(parsed, str) for _, parsed in files):
            result[site_id] = [
                SimpleNamespace(
                    site_id=site_id,
                    district_id=district_id,
                    district_name=name,
                    geom=geom,
                )
                for district_id, (name, geom) in enumerate(
                    (record for _, parsed in files for record in parsed), 1
                )
            ]
    return result


def districts_after_import(data: DataFolder) -> list[SimpleNamespace]:
    imported = imported_districts(data)
    return [d for d in data.rows("districts") if d.site_id not in imported] + [
        d for districts in imported.values() for d in districts
    ]
