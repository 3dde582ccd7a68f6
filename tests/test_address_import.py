"""Tests for the address import on a small dataset. All addresses are synthetic."""

import pytest

from civicspark.plans.addresses import roads
from tests.models import addresses
from tests.models.geometry import parse_path
from tests.support.data import make_arrow_table, frame, to_tuples
from tests.support.files import address_line, write_site_file

FIELDS = ["stn", "hnr", "adz", "eee", "nnn", "onm", "pot"]
RECORDS = [
    ("Lange Straße", "10", None, "33310010,000", "5990010,000", "Seestadt", "Süd"),
    ("Lange Straße", "2", "a", "33310003,000", "5990003,000", "Seestadt", "Nord"),
    ("Lange Straße", "2", None, "33310002,500", "5990002,000", "Seestadt", "Nord"),
    ("Am Hafen", "1", None, "33311000,000", "5991000,000", "Seestadt", "Nord"),
    ("Feldweg", "12a", None, "33312000,000", "5992000,000", "Altdorf", "West"),
    ("Am Hafen", "3", None, "33311003,000", "5991003,000", None, "Nord"),
    ("Am Hafen", "5b", None, None, None, "Seestadt", "Nord"),
]
LINES = [address_line(**dict(zip(FIELDS, record))) for record in RECORDS]
LONG_STREET_EWKT = "SRID=25833;LINESTRING(310002.500 5990002.000,310003.000 5990003.000,310010.000 5990010.000)"


@pytest.fixture
def districts(spark):
    return frame(spark, "districts", [(1, 1, "Nord"), (1, 2, "Süd"), (2, 3, "West")])


@pytest.fixture
def folder(tmp_path):
    write_site_file(
        tmp_path / "in",
        1,
        "town/a b+c.txt",
        "\r\n".join(LINES[:2] + ["", "too;short"]).encode("latin-1"),
    )
    write_site_file(
        tmp_path / "in",
        "1.encoded",
        "%5Frest.txt",
        "\n".join(LINES[2:]).encode("latin-1"),
    )
    write_site_file(tmp_path / "in", 2, "empty.txt", b"")
    return str(tmp_path / "in")


def make_street_addresses(spark, axis_offsets):
    """Build addresses for houses 1 to 20 at 10 m intervals, with odd numbers north of the street axis.

    ``axis_offsets`` maps each line ID to the northing offset of its axis, in metres.
    """

    def make_address(line_id: int) -> dict:
        house_number = line_id % 100
        northing = 5_990_000 + axis_offsets[line_id] + (8 if house_number % 2 else -8)
        position = {
            "hnr": str(house_number),
            "eee": str(33_310_000 + 10 * house_number),
            "nnn": str(northing),
        }
        return {
            "line_id": line_id,
            "site_id": 1,
            "pot": "Nord",
            "stn": "Allee",
            **position,
        }

    return spark.createDataFrame(
        make_arrow_table("raw_addresses", map(make_address, axis_offsets))
    )


def test_centre_line_follows_street_axis_and_ignores_outlier(spark):
    addresses_df = make_street_addresses(
        spark, {**dict.fromkeys(range(1, 21), 0), 9: 900}
    )
    path = parse_path(roads.build_centre_lines(addresses_df).first().line_ewkt)
    assert {y for _, y in path} == {5_990_000}
    assert path == sorted(path) and (path[0][0], path[-1][0]) == (310_010, 310_200)
    assert to_tuples(
        roads.flag_misplaced_addresses(addresses_df).filter("flagged").select("line_id")
    ) == [(9,)]


def test_second_road_with_same_name_is_not_flagged(spark):
    addresses_df = make_street_addresses(
        spark,
        {
            **dict.fromkeys(range(1, 21), 0),
            **dict.fromkeys(range(101, 121), 3000),
            9: 900,
        },
    )
    assert to_tuples(
        roads.flag_misplaced_addresses(addresses_df).filter("flagged").select("line_id")
    ) == [(9,)]
