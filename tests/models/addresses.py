"""Reference implementations of address parsing, file staging and the gazetteer."""

import re
from collections import Counter
from functools import cache
from types import SimpleNamespace

from civicspark.schemas import ADDRESS_FIELDS
from tests.models.basics import read_records
from tests.models.geometry import format_path
from tests.support.data import DataFolder, group_by


def _parse_number(text: str | None, pattern: str, convert):
    return (
        convert(text.replace(",", "."))
        if text and re.fullmatch(pattern, text.strip(" "))
        else None
    )


def parse_line(line: SimpleNamespace) -> SimpleNamespace:
    """Return a copy of the line with ``number``, ``point``, ``in_zone``, ``unreadable`` and ``too_long`` added."""
    number = _parse_number(line.hnr, "[+-]?[0-9]+", int)
    number = number if number is not None and -(2**31) <= number < 2**31 else None
    easting, northing = (
        _parse_number(text, "[+-]?[0-9]+([.,][0-9]+)?", float)
        for text in (line.eee, line.nnn)
    )
    point = (
        None
        if easting is None or northing is None
        else (easting - 33_000_000, northing)
    )
    parsed_fields = ((line.hnr, number), (line.eee, easting), (line.nnn, northing))
    return SimpleNamespace(
        **vars(line),
        number=number,
        point=point,
        in_zone=point is not None and 0 < point[0] < 1e6 and 0 < point[1] < 1e7,
        unreadable=any(
            text is not None and value is None for text, value in parsed_fields
        ),
        too_long=any(
            len((getattr(line, name) or "").rstrip(" ")) > width
            for name, width in ADDRESS_FIELDS.items()
        ),
    )


@cache
def staged_lines(data: DataFolder) -> list[SimpleNamespace]:
    return [parse_line(line) for line in data.rows("raw_addresses")]


def in_zone_lines(data: DataFolder) -> list[SimpleNamespace]:
    return [line for line in staged_lines(data) if line.in_zone]


def group_numbered_lines_by_street(
    data: DataFolder,
) -> dict[tuple, list[SimpleNamespace]]:
    lines = (
        line
        for line in in_zone_lines(data)
        if None not in (line.pot, line.stn, line.number)
    )
    return group_by(lines, lambda line: (line.site_id, line.pot, line.stn))


@cache
def file_records(data: DataFolder) -> list[SimpleNamespace]:
    records = []
    for file in data.rows("address_files"):
        for line in filter(None, re.split("\r?\n", file.file_bytes.decode("latin-1"))):
            (values,) = read_records(line, ";") or [[]]
            malformed = len(values) != len(ADDRESS_FIELDS)
            fields = (
                dict.fromkeys(ADDRESS_FIELDS)
                if malformed
                else dict(zip(ADDRESS_FIELDS, values))
            )
            lineage = {
                "file_path": file.file_path,
                "site_id": file.site_id,
                "line": line,
            }
            records.append(
                parse_line(SimpleNamespace(**lineage, malformed=malformed, **fields))
            )
    return records


def staging_counts(data: DataFolder) -> list[tuple]:
    rows = []
    for site_id, records in group_by(
        file_records(data), lambda record: record.site_id
    ).items():
        status_counts = Counter(
            "malformed" if r.malformed else "too_long" if r.too_long else "staged"
            for r in records
        )
        n_files = len({record.file_path for record in records})
        rows.append(
            (
                site_id,
                n_files,
                status_counts["staged"],
                status_counts["malformed"],
                status_counts["too_long"],
            )
        )
    return rows


def sort_street_points(lines: list) -> list[tuple]:
    def sort_key(line):
        return (
            line.number is None,
            line.number or 0,
            line.adz is not None,
            line.adz or "",
            line.point,
        )

    return [
        line.point
        for line in sorted((line for line in lines if line.point), key=sort_key)
    ]


def localities(data: DataFolder) -> set[tuple]:
    return {
        (r.site_id, r.onm)
        for r in file_records(data)
        if not r.malformed and not r.too_long
    }


def streets(data: DataFolder, districts: list) -> list[tuple]:
    """Return the site, name, district, address count and linestring of each street in the address files."""
    districts_by_name = group_by(
        districts, lambda district: (district.site_id, district.district_name)
    )
    pairs = [
        (record, district.district_id)
        for record in file_records(data)
        if None not in (record.onm, record.pot)
        and not (record.too_long or record.unreadable)
        for district in districts_by_name[record.site_id, record.pot]
    ]
    rows = []
    for (site_id, name), group in group_by(
        pairs, lambda pair: (pair[0].site_id, pair[0].stn)
    ).items():
        addresses = [] if name is None else [record for record, _ in group]
        points = sort_street_points(addresses)
        ewkt = "SRID=25833;LINESTRING" + format_path(points) if points else None
        rows += [
            (site_id, name, district_id, len(addresses), ewkt)
            for district_id in {pair[1] for pair in group}
        ]
    return rows
