"""Builders for the input file formats. All generated content is synthetic test data."""

import struct
from pathlib import Path
from xml.sax.saxutils import escape

from civicspark.schemas import ADDRESS_FIELDS

NAMESPACES = " ".join(
    f'xmlns:{prefix}="urn:example:{prefix}"' for prefix in ("wfs", "gml", "ows", "dvg")
)


def square(
    x: float, y: float, side: float, clockwise: bool = False
) -> list[tuple[float, float]]:
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return [(float(a), float(b)) for a, b in (ring[::-1] if clockwise else ring)]


def write_site_file(
    folder: Path, site_id: int | str, relative_path: str, content: bytes | str
) -> None:
    """Write a file to the site's partition directory under ``folder``."""
    file_path = folder / f"site_id={site_id}" / relative_path
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(content if isinstance(content, bytes) else content.encode())


def csv_line(values, separator: str, always_quote: bool = False) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = (
            always_quote or value == "" or any(c in value for c in separator + '"\r\n')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return separator.join(map(format_field, values))


def address_line(**fields: str | None) -> str:
    return csv_line((fields.get(name) for name in ADDRESS_FIELDS), ";")


def make_shp(shapes: list, shape_type: int = 5) -> bytes:
    """Build a ``.shp`` file. Each shape is a list of rings, or ``None`` for a null shape."""
    body = b""
    for record_number, rings in enumerate(shapes, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            vertices = [vertex for ring in rings for vertex in ring]
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            content = struct.pack(
                f"<i32x2i{len(rings)}i",
                shape_type,
                len(rings),
                len(vertices),
                *ring_offsets,
            )
            content += b"".join(struct.pack("<2d", *vertex) for vertex in vertices)
            content += bytes(0 if shape_type == 5 else 16 + 8 * len(vertices))
        body += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, (100 + len(body)) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def make_dbf(names: list[str], name_field: str = "BEZEICH") -> bytes:
    """Build a ``.dbf`` file with a number and a name per record. Every second record is marked as deleted."""
    header = struct.pack("<B3xIHH20x", 3, len(names), 32 * 3 + 1, 1 + 4 + 20)
    for name, width in (("NR", 4), (name_field, 20)):
        header += struct.pack("<11sc4xB15x", name.encode(), b"C", width)
    records = (
        f"{' *'[i % 2]}{i:4}{name:20}".encode("latin-1") for i, name in enumerate(names)
    )
    return header + b"\r" + b"".join(records) + b"\x1a"


def gml_ring(ring: list, notation: str = "posList") -> str:
    text = {
        "posList": "<gml:posList>"
        + " ".join(f"{x} {y}" for x, y in ring)
        + "</gml:posList>",
        "heights": '<gml:posList srsDimension="3">\n'
        + "".join(f" {x}\t{y} 7\n" for x, y in ring)
        + "</gml:posList>",
        "pos": "".join(f"<gml:pos> {x}  {y} </gml:pos>" for x, y in ring),
        "coordinates": "<gml:coordinates>"
        + " ".join(f"{x},{y}" for x, y in ring)
        + " </gml:coordinates>",
    }[notation]
    return f"<gml:LinearRing>{text}</gml:LinearRing>"


def gml_polygon(rings: list, notation: str = "posList", attributes: str = "") -> str:
    """Build a GML polygon with its interior rings written before the exterior ring."""
    holes = "".join(
        f"<gml:interior>{gml_ring(ring, notation)}</gml:interior>" for ring in rings[1:]
    )
    return f"<gml:Polygon {attributes}>{holes}<gml:exterior>{gml_ring(rings[0], notation)}</gml:exterior></gml:Polygon>"


def feature(layer: str, geometry: str = "", **fields: str | None) -> str:
    children = "".join(
        f"<dvg:{name}>{escape(text)}</dvg:{name}>"
        for name, text in fields.items()
        if text is not None
    )
    children += f"<dvg:the_geom>{geometry}</dvg:the_geom>"
    return f"<gml:featureMember><{layer}>{children}</{layer}></gml:featureMember>"


def make_wfs_response(*members: str) -> str:
    return f'<?xml version="1.0"?>\n<wfs:FeatureCollection {NAMESPACES}>{"".join(members)}</wfs:FeatureCollection>'


def make_directory_response(*units: str) -> bytes:
    units_xml = "".join(
        f"<EINHEIT><BEZEICHNUNG>{unit}</BEZEICHNUNG></EINHEIT>" for unit in units
    )
    return (
        f"<Envelope><KURZBEZEICHNUNG>OE</KURZBEZEICHNUNG>{units_xml}</Envelope>".encode(
            "latin-1"
        )
    )
