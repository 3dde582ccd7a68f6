"""Generate a synthetic dataset of edge cases and deliberately corrupted records.

Values are sampled from low-cardinality sets so that ties, duplicates, collisions and touching geometries are common.
The data is skewed, with about a third of the rows in one site, and some sites have no configuration.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from civicspark.schemas import ADDRESS_FIELDS, CHANGEABLE_FIELDS, TABLE_SCHEMAS
from tests.support import files
from tests.support.data import make_arrow_table

SITES = range(-1, 40)
LAYERS = ["dvg:aemter", "dvg:aemter", "dvg:aemter", "dvg:gemeinden", "dvg:kreise"]
DISTRICTS = ["Nord", "Nord", "Süd", "Süd", "West", " nord", "Sued", "", None]
STREETS = ["Hauptstraße"] * 4 + ["Hauptstr.", " HAUPTSTRASSE", "Haupstraße"]
STREETS += ["Am Weg", "Am Wg", "A", 'Zum "Tor"; 1', "", None]
HOUSE_NUMBERS = [
    *map(str, range(1, 12)),
    " 7 ",
    "0007",
    "+3",
    "-3",
    "0",
    "70",
    "300",
    "2147483647",
    "-2147483648",
    None,
]
INVALID_HOUSE_NUMBERS = ["12a", "", "3.5", "2147483648", "7\t", "1e2"]
AREA_NAMES = ["See", "Wald", "WALD", "Über & Unter", "100%", "Feld", None]
MAIN_CATEGORIES = ["Müll", "MÜLL", "Wege", "Licht"]
SUBCATEGORIES = ["Laub", "laub", "Glas", "Loch, groß", "Wege", "zwei\nZeilen"]
LINE_ENDS = ["\n", "\r\n", "\n\r\n"]
ORIGIN = (300_000, 5_900_000)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def few(self, factory, max_count: int, min_count: int = 0) -> list:
        return [factory() for _ in range(self.random.randint(min_count, max_count))]

    def site(self) -> int:
        return 0 if self.sometimes(1 / 3) else self.pick(*SITES)

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-5, 3 * count), count)

    def time(self) -> datetime:
        offset = timedelta(
            hours=self.pick(0, 0, 12, 24, 49), microseconds=self.pick(0, 1)
        )
        return datetime(2024, 2, 1, tzinfo=UTC) + offset

    def ring(self, clockwise: bool | None = None) -> list:
        x, y = (origin + 100 * self.random.randrange(5) for origin in ORIGIN)
        if clockwise is not None or self.sometimes(0.6):
            side = self.pick(50, 100, 200, 400)
            return files.square(
                x, y, side, self.sometimes(0.5) if clockwise is None else clockwise
            )
        vertices = self.few(
            lambda: (
                x + 50.0 * self.random.randrange(7),
                y + 50.0 * self.random.randrange(7),
            ),
            6,
            3,
        )
        return [*vertices, vertices[0]]

    def geom(self) -> list | None:
        return (
            None
            if self.sometimes(0.1)
            else self.few(lambda: self.few(self.ring, self.pick(1, 3), 1), 2)
        )

    def coordinate(self, origin: int) -> str | None:
        if self.sometimes(0.08):
            return self.pick(
                None,
                None,
                "k.A.",
                "",
                "0,000",
                "1.2.3",
                "5,",
                f"{origin},12300000",
                "-5",
                "1e5",
            )
        metres = origin + self.pick(10, 50) * self.random.randrange(16)
        return self.pick(
            f"{metres}", f"{metres},000", f" {metres} ", f"{metres}.125", f"{metres},5"
        )

    def address(self) -> dict:
        return {
            "nba": self.pick(*"NNAAAL", "N  ", None) if self.sometimes(0.97) else "NN",
            "oi": self.pick(None, "", *(f"DE{n}" for n in range(14))),
            "hnr": self.pick(
                *(INVALID_HOUSE_NUMBERS if self.sometimes(0.05) else HOUSE_NUMBERS)
            ),
            "adz": self.pick(None, None, None, "a", " A ", "", "\\"),
            "eee": self.coordinate(33_000_000 + ORIGIN[0]),
            "nnn": self.coordinate(ORIGIN[1]),
            "stn": (
                self.pick(*STREETS)
                if self.sometimes(0.99)
                else "ä" * self.pick(255, 256)
            ),
            "plz": self.pick("18055", "18055", "01057", "1805", None),
            "onm": self.pick(
                "Seestadt", "Seestadt", "Seestadt", "seestadt", "NULL", "", None
            ),
            "pot": self.pick(*DISTRICTS),
        }

    def sites(self):
        for site_id in SITES[:-2]:
            yield {
                "site_id": site_id,
                "region_id": self.pick(1, 1, 1, 2, None),
                "name_field": self.pick(*["BEZEICH"] * 12, "NAME", "", None),
                "layer": self.pick(*LAYERS * 3, "", None),
                "boundary_keys": self.pick(
                    *[["1", "2", "1", None, "3"], ["2", "4", "101a"]] * 4,
                    ["9"],
                    [],
                    None,
                ),
                "parent_keys": self.pick(
                    *[["13", "x1"], ["13", "14", None]] * 4, ["15"], [], None
                ),
                "max_features": self.pick(500, 2, 1, 0, -1, None),
            }

    def raw_addresses(self):
        return (
            {"line_id": line_id, "site_id": self.site(), **self.address()}
            for line_id in self.ids(1500)
        )

    def address_changes(self):
        for change_id in self.ids(600):
            address = self.address()
            values = {name: address[name] for name in ("nba", "oi", *CHANGEABLE_FIELDS)}
            timestamps = {
                "changed_at": None if self.sometimes(0.05) else self.time(),
                "received_at": self.time(),
            }
            yield from [
                {"change_id": change_id, "site_id": self.site(), **timestamps, **values}
            ] * self.pick(1, 1, 2)

    def address_file_line(self) -> str:
        address = self.address()
        line = files.csv_line(
            map(address.get, ADDRESS_FIELDS), ";", always_quote=self.sometimes(0.2)
        )
        if self.sometimes(0.12):
            line = self.pick(
                "",
                "",
                " ",
                line + ";",
                line[:-1],
                '"' + line,
                line + 'x"y',
                line + '"x"y',
                line + "\r ",
            )
        return line + self.pick("\n", "\r\n")

    def address_files(self):
        for file_index in range(30):
            text = "".join(self.few(self.address_file_line, self.pick(0, 30, 30, 30)))
            yield {
                "file_path": self.pick(
                    "{}/a.txt", "_{} b+c.txt", "../{}:ü%41", "{}/site_id=3/[x]*.txt"
                ).format(file_index),
                "site_id": self.site(),
                "received_at": self.time(),
                "file_bytes": (
                    text.rstrip("\r\n") if self.sometimes(0.3) else text
                ).encode("latin-1"),
            }

    def shape_files(self):
        for file_index in range(45):
            shapes = self.few(
                lambda: self.pick(
                    None, *[self.few(lambda: self.ring(self.sometimes(0.6)), 5)] * 6
                ),
                4,
            )
            names = [
                self.pick(*DISTRICTS) or ""
                for _ in range(len(shapes) + self.sometimes(0.04))
            ]
            components = {
                "shp": files.make_shp(shapes, self.pick(*[5, 15, 25] * 8, 1)),
                "dbf": files.make_dbf(names),
                "shx": b"index",
            }
            site_id = self.pick(*SITES)
            for extension, content in components.items():
                if self.sometimes(0.06):
                    content = self.pick(b"", content[:20], content[:-9])
                if self.sometimes(0.97):
                    yield {
                        "file_path": f"{file_index}/teile.2024.{extension}",
                        "site_id": site_id,
                        "file_bytes": content,
                    }

    def districts(self):
        for site_id in SITES[1:]:
            for district_id in self.ids(self.pick(0, 2, 4, 6) if site_id else 9):
                name = self.pick(
                    *DISTRICTS * 3, "a\tb\\t\\\\n\r\n", "\\N", '"', "\\134"
                )
                yield {
                    "site_id": site_id,
                    "district_id": district_id,
                    "district_name": name,
                    "geom": self.geom(),
                }

    def areas(self):
        for site_id in SITES:
            for area_id in self.ids(self.pick(0, 2, 5)):
                name = self.pick(*AREA_NAMES)
                yield {
                    "site_id": site_id,
                    "area_id": area_id,
                    "area_key": self.pick(130001, 130002, 130003, 140001, 99, None),
                    "area_name": name
                    and self.pick(f"Amt {name}", f" amt {name} ", name, ""),
                    "geom": self.geom(),
                }

    def polygon(self) -> str:
        rings = self.few(self.ring, self.pick(1, 3), 1)
        notation = self.pick("posList", "heights", "pos", "coordinates")
        if self.sometimes(0.97):
            return files.gml_polygon(
                rings, notation, self.pick("", "srsName='urn:ogc:def:crs:EPSG::25833'")
            )
        return self.pick(
            files.gml_polygon(rings, notation, 'srsName="EPSG:25832"'),
            files.gml_polygon([rings[0][:-1] + [(1, 1)]], notation),
            files.gml_polygon([rings[0], [(0, 0), (1, 1), (0, 0)]], notation),
            files.gml_polygon(
                [[(0, 0), (self.pick("n/a", "NaN", "1e999", "1d"), 1), (2, 2), (0, 0)]],
                notation,
            ),
            files.gml_polygon([[]], notation),
            "<gml:Polygon/>",
        )

    def feature(self, layer: str) -> str:
        geometry = (
            "".join(self.few(self.polygon, 2))
            + "<!-- <gml:Polygon/> --><![CDATA[<ows:Exception/>]]>"
        )
        return files.feature(
            layer if self.sometimes(0.95) else "dvg:other",
            geometry,
            zugehoerig=self.pick(*["13"] * 6, "14", "130001", "130002", "x1", None),
            schluessel=self.pick(
                *"11223344",
                "13",
                "0002",
                "101a",
                "a",
                "9" * 20,
                "0" * 20 + "1",
                "",
                None,
            ),
            kennung=self.pick(*["Amt"] * 6, "", None),
            gen=self.pick(*AREA_NAMES),
        )

    def wfs_responses(self):
        text = "<ows:ExceptionText> a &lt; b\n</ows:ExceptionText>"
        exception = f'<ows:Exception exceptionCode="Busy">{text}</ows:Exception>'
        for response_id in self.ids(220):
            layer = self.pick(*LAYERS)
            members = self.few(lambda: self.feature(layer), 8)
            body = files.make_wfs_response(*members)
            if self.sometimes(0.12):
                error_bodies = [
                    files.make_wfs_response(*members, first, exception)
                    for first in (exception, "<ows:Exception/>")
                ]
                body = self.pick(
                    "",
                    body[:-5],
                    body + "<more/>",
                    "<html><br></html>",
                    "<html/>",
                    *error_bodies,
                )
            metadata = {
                "response_id": response_id,
                "site_id": self.site(),
                "fetched_at": self.time(),
            }
            yield {**metadata, "layer": layer, "body": body}

    def sheet_row(self, is_main: bool) -> list:
        detail = self.pick(None, None, "", " ", " foto\t")
        if is_main:
            return [
                self.pick(*MAIN_CATEGORIES),
                self.pick("Problem", "problem ", "Idee"),
                self.pick(None, "; x"),
                None,
                detail,
            ]
        assignee_lists = [
            "Bauhof",
            "Bauhof|Bauhof",
            "Amt für Grün; Nord | Bau, Umwelt / Grün",
            "Bauhof;",
            "Bauhof| |",
            " ",
            "",
        ]
        request_ids = [None] * 30 + [" ", "7; x| 8"]
        row = [
            self.pick(*SUBCATEGORIES),
            self.pick(None, None, " "),
            self.pick(*assignee_lists),
            self.pick(*request_ids),
            detail,
        ]
        if self.sometimes(0.025):
            invalid_assignees = [
                (2, cell) for cell in (None, "A||B", "; x", "A; x; y", "BAUHOF")
            ]
            column_index, value = self.pick((0, None), (3, "99"), *invalid_assignees)
            row[column_index] = value
        return self.pick(row, row, row[:3], [*row, "extra"])

    def category_sheets(self):
        for sheet_id in self.ids(130):
            rows = [
                self.sheet_row(self.sometimes(0.3 if i else 0.95))
                for i in range(self.pick(0, 5, 10, 16, 16))
            ]
            lines = [
                "Name,Typ",
                *(files.csv_line(row, ",", self.sometimes(0.1)) for row in rows),
            ]
            content = (
                self.pick("", "\N{BYTE ORDER MARK}", "\n")
                + self.pick(*LINE_ENDS).join(lines)
            ).encode()
            if self.sometimes(0.08):
                content = self.pick(
                    b"",
                    *(
                        content + suffix
                        for suffix in (b"\xfc", b'\n"open', b'\na"b', b'\n"a"b')
                    ),
                )
            yield {
                "sheet_id": sheet_id,
                "site_id": self.site(),
                "uploaded_at": self.time(),
                "file_bytes": content,
            }

    def categories(self):
        for site_id in SITES:
            count = self.pick(0, 3, 8, 14) if site_id else 60
            for category_id in range(1, count + 1):
                is_main = self.sometimes(0.3)
                parent_ids = [
                    category_id - 1,
                    self.random.randint(1, count),
                    count + self.pick(1, 1, 3, 4),
                ]
                name = self.pick(*(MAIN_CATEGORIES if is_main else SUBCATEGORIES))
                yield {
                    "site_id": site_id,
                    "category_id": category_id,
                    "parent_id": (
                        None
                        if is_main and self.sometimes(0.8)
                        else self.pick(*parent_ids)
                    ),
                    "typ": (
                        self.pick("problem", "PROBLEM", "idee", " idee", None)
                        if is_main
                        else None
                    ),
                    "category_name": self.pick(name, name, name, f" {name} ", None),
                    "detail": self.pick("keine", "foto", None),
                    "deleted": self.pick(False, False, True, None),
                }

    def responsibilities(self):
        for _ in range(500):
            assignee = self.pick(
                "bauhof", "bauhof;", "amt_fuer_gruen;Nord", "alt", ";x", "", None
            )
            yield {
                "site_id": self.site(),
                "category_id": self.random.randint(1, 18),
                "assignee": assignee,
            }

    def directory_responses(self):
        for lookup_id in self.ids(60):
            units = self.few(
                lambda: self.pick(" Grün &amp; Wege\n", "<![CDATA[Hafen]]>", " ", ""), 2
            )
            body = files.make_directory_response(*units)
            yield {
                "lookup_id": lookup_id,
                "region_id": self.pick(1, 1, 2),
                "request_id": self.pick("7", "8", "07"),
                "fetched_at": self.time(),
                "http_status": self.pick(200, 200, 200, 500),
                "body": self.pick(body, body, body, body[:-3], None),
            }


def write_edge_case_data(folder: Path, seed: int) -> None:
    generator = _EdgeCaseGenerator(seed)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, getattr(generator, name)()),
            folder / f"{name}.parquet",
        )
