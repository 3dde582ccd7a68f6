"""Test queries on small synthetic datasets with hand-calculated expected rows."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from civicspark.plans.addresses import queries as addresses
from civicspark.plans.categories import queries as categories
from civicspark.plans.districts import queries as districts
from civicspark.streaming import queries as streams
from tests.support.data import make_arrow_table, assert_same_rows
from tests.support.files import square


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of dicts, or of tuples in column order."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            columns = make_arrow_table(name, []).column_names
            records = (
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in rows
            )
            pq.write_table(
                make_arrow_table(name, records), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def address(hnr, x, y, **overrides):
    coordinates = {} if x is None else {"eee": f"{33_000_000 + x}", "nnn": f"{y},0"}
    return {
        "site_id": 1,
        "onm": "Ort",
        "pot": "Nord",
        "stn": "Weg",
        "hnr": hnr,
        **coordinates,
        **overrides,
    }


def make_line(line_id, hnr="1", x=10, y=10, **overrides):
    return {"line_id": line_id, **address(hnr, x, y, **overrides)}


def utc_day(day):
    return day and datetime(2024, 1, day, tzinfo=UTC)


def make_change(
    change_id, oi="a", nba="N", on=1, hnr="1", x=10, y=10, received=None, **overrides
):
    timestamps = {
        "changed_at": utc_day(on),
        "received_at": utc_day(received or on or 1),
    }
    return {
        "change_id": change_id,
        "oi": oi,
        "nba": nba,
        **timestamps,
        **address(hnr, x, y, **overrides),
    }


DISTRICTS = [(1, 1, "Nord"), (1, 2, "Süd"), (1, 3, "Süd")]
EXTRACT = [
    make_line(1, "1", 10, oi="a"),
    make_line(2, "2", 20, oi="b"),
    make_line(3, "3", 30, oi="c"),
    make_line(4, "4", 40, oi="c"),
]
CHANGE_FEED = [
    make_change(5, "a", "A", on=3, hnr="9", x=90, stn="Ring"),
    make_change(6, "a", "A", on=2, hnr="8", received=4),
    make_change(7, "b", "L", on=2),
    make_change(7, "b", "L", on=2),
    make_change(8, "d", "N", on=2, hnr="1", x=50),
    make_change(9, "d", "N", on=2, hnr="2", x=60, received=3),
    make_change(10, "c", "X", on=3),
    make_change(11, "c", "L", on=None),
]


def test_address_violations(run):
    lines = [
        make_line(1, "12a", pot="Süd"),
        make_line(2, "12a", pot="West"),
        make_line(3, " 7 ", plz="12345  "),
    ]
    lines += [make_line(4, "", plz="123456"), make_line(5, None, eee="dreiunddreißig")]
    expected = [(1, "hnr", "not_integer", 1, "12a"), (4, "hnr", "not_integer", 1, "")]
    expected += [(4, "plz", "too_long", 1, "123456")]
    expected += [
        (5, "eee", rule, 1, "dreiunddreißig") for rule in ("too_long", "not_number")
    ]
    assert_same_rows(
        run(addresses.address_violations, raw_addresses=lines, districts=DISTRICTS),
        expected,
    )


def test_address_import_losses(run):
    lines = [
        make_line(1, nba="NN", onm=None),
        make_line(2, onm=None, pot=None),
        make_line(3, "x", pot="West"),
        make_line(4, "x", stn=None),
    ]
    lines += [
        make_line(5, x=None, stn=None),
        make_line(6, x=None),
        make_line(7, pot="Süd"),
        make_line(8, None),
    ]
    single_row_outcomes = [
        "too_long",
        "no_locality",
        "no_district",
        "bad_number",
        "no_street",
        "loaded_without_point",
    ]
    expected = [
        *((1, outcome, 1, 0.125) for outcome in single_row_outcomes),
        (1, "loaded", 2, 0.25),
    ]
    assert_same_rows(
        run(addresses.address_import_losses, raw_addresses=lines, districts=DISTRICTS),
        expected,
    )


def test_street_name_fanout(run):
    lines = [
        make_line(1),
        make_line(2),
        make_line(3, pot="Süd"),
        make_line(4, pot="Süd", stn="Ring"),
        make_line(5, stn="Hof"),
        make_line(6, "x"),
    ]
    result_df = run(
        addresses.street_name_fanout, raw_addresses=lines, districts=DISTRICTS
    )
    assert_same_rows(result_df, [(1, "Weg", 3, 4, 12, 1), (1, "Ring", 2, 2, 4, 2)])


def test_duplicate_addresses(run):
    lines = [
        make_line(1, "7", stn="Mühlstr.", adz="A ", oi="a"),
        make_line(2, "007", stn=" MUEHLSTRAßE", adz="a", oi="a"),
    ]
    lines += [
        make_line(3, "7", stn="Mühlstraße"),
        make_line(4, adz=""),
        make_line(5),
        make_line(6, pot="Süd"),
    ]
    expected = [
        (1, "Nord", "muehlstrasse", 7, "a", 1, 2, 1),
        (1, "Nord", "weg", 1, "", 4, 2, 0),
    ]
    assert_same_rows(run(addresses.duplicate_addresses, raw_addresses=lines), expected)


def test_frequent_street_names(run):
    names = ["Weg"] * 992 + ["Ring"] * 5 + ["Hof"] * 3 + [None] * 500
    lines = [make_line(n, stn=name, site_id=n % 2) for n, name in enumerate(names)]
    assert_same_rows(
        run(addresses.frequent_street_names, raw_addresses=lines),
        [("Weg", 992, 2), ("Ring", 5, 2)],
    )


def test_address_density_grid(run):
    lines = [
        make_line(1, x=99),
        make_line(2, x=99, site_id=2),
        make_line(3, x=100),
        make_line(4, x=1000),
        make_line(5, x=0),
    ]
    expected = [(100, 0, 0, 2, 1, 2), (100, 1, 0, 1, 1, 1), (100, 10, 0, 1, 1, 1)]
    expected += [(1000, 0, 0, 3, 2, 2), (1000, 1, 0, 1, 1, 1), (10000, 0, 0, 4, 3, 2)]
    assert_same_rows(run(addresses.address_density_grid, raw_addresses=lines), expected)


def test_location_search_entries(run):
    lines = [
        make_line(1, x=10, y=900),
        make_line(2, x=500, y=20),
        make_line(3, x=30, y=40, stn="Ring"),
        make_line(4, x=7, onm=None),
    ]
    overall_stats = (3, 10.0, 20.0, 500.0, 900.0, 30.0, 40.0)
    expected = [
        (1, "locality", "Ort", None, None, *overall_stats),
        (1, "district", "Ort", "Nord", None, *overall_stats),
    ]
    expected += [
        (1, "street", "Ort", "Nord", "Weg", 2, 10.0, 20.0, 500.0, 900.0, 255.0, 460.0)
    ]
    expected += [(1, "street", "Ort", "Nord", "Ring", 1, *(30.0, 40.0) * 3)]
    assert_same_rows(
        run(addresses.location_search_entries, raw_addresses=lines), expected
    )


def test_geocode_changes(run):
    lines = [
        make_line(1, "1", 11),
        make_line(2, "1", 12, adz="A"),
        make_line(3, "1", 13, pot="Süd"),
        make_line(4, "5", None),
    ]
    changes = [
        make_change(1, adz="a ", pot="Süd"),
        make_change(2, adz="b", pot="Süd"),
        make_change(3, hnr="5", stn="WEG "),
    ]
    changes += [
        make_change(4, stn="Ring"),
        make_change(4, stn="Ring"),
        make_change(5, stn=None),
    ]
    expected = [
        (1, "address", 2, 12.0, 10.0),
        (2, "number", 3, 13.0, 10.0),
        (3, "street", 1, 11.0, 10.0),
    ]
    result_df = run(
        addresses.geocode_changes, raw_addresses=lines, address_changes=changes
    )
    assert_same_rows(result_df, [*expected, (4, "none", None, None, None)])


def test_street_side_ranges(run):
    lines = [
        make_line(1, "7", 70),
        make_line(2, "1", 10),
        make_line(3, "1", 5),
        make_line(4, "4", 40),
        make_line(5, "0"),
        make_line(6, "3", None),
    ]
    odd = (
        1,
        "Nord",
        "Weg",
        "odd",
        1,
        7,
        2,
        2,
        "SRID=25833;LINESTRING(10.000 10.000,70.000 10.000)",
    )
    even = (
        1,
        "Nord",
        "Weg",
        "even",
        4,
        4,
        1,
        0,
        "SRID=25833;LINESTRING(40.000 10.000)",
    )
    assert_same_rows(
        run(addresses.street_side_ranges, raw_addresses=lines), [odd, even]
    )


def test_interpolate_missing_coordinates(run):
    lines = [
        make_line(1, "1", 10),
        make_line(2, "1", 30),
        make_line(3, "9", 100, 50),
        make_line(4, "2", 500),
    ]
    lines += [
        make_line(5, "1", None),
        make_line(6, "3", 0),
        make_line(7, "11", None),
        make_line(8, "4", None),
    ]
    expected = [(5, 1, "same_number", 20.0, 10.0), (6, 1, "interpolated", 40.0, 20.0)]
    expected += [(7, 1, "none", None, None), (8, 1, "none", None, None)]
    assert_same_rows(
        run(addresses.interpolate_missing_coordinates, raw_addresses=lines), expected
    )


def test_address_history(run):
    expected = [
        (1, "a", 1, 6, utc_day(2), utc_day(3), "A", "Weg", "8"),
        (1, "a", 2, 5, utc_day(3), None, None, "Ring", "9"),
    ]
    expected += [(1, "d", 1, 9, utc_day(2), None, None, "Weg", "2")]
    assert_same_rows(
        run(addresses.address_history, address_changes=CHANGE_FEED).drop("adz", "pot"),
        expected,
    )


def test_stream_address_upsert(run):
    result_df = run(streams.stream_address_upsert, address_changes=CHANGE_FEED).select(
        "oi", "change_id", "deleted", "x"
    )
    assert_same_rows(
        result_df, [("a", 5, False, 90.0), ("b", 7, True, 10.0), ("d", 9, False, 60.0)]
    )


def test_stream_change_counts(run):
    expected = [
        (1, date(2024, 1, 2), 2, 1, 1, 0, 1),
        (1, date(2024, 1, 3), 0, 1, 0, 1, 0),
    ]
    assert_same_rows(
        run(streams.stream_change_counts, address_changes=CHANGE_FEED), expected
    )


def test_district_metrics(run):
    multipolygon_with_hole = [
        [square(0, 0, 1000, clockwise=True), square(1, 1, 500)],
        [square(2000, 0, 500)],
    ]
    district_rows = [
        (1, 1, "Nord", multipolygon_with_hole),
        (1, 2, "Nord", []),
        (1, 3, None, None),
    ]
    result_df = run(
        districts.district_metrics,
        districts=district_rows,
        raw_addresses=[make_line(1), make_line(2), make_line(3, pot=None)],
    )
    expected = [
        (1, 1, 2, 1, 1e6, 8000.0, 2, 2.0),
        (1, 2, 0, 0, 0.0, 0.0, 2, None),
        (1, 3, *[None] * 4, 0, None),
    ]
    assert_same_rows(result_df, expected)


def test_district_neighbours(run):
    district_rows = [
        (2, 1, "frame", [[square(0, 0, 9), square(3, 3, 2)]]),
        (2, 2, "island", [[square(3, 3, 2, True)]]),
    ]
    district_rows += [
        (1, 5, "east", [[square(9, 0, 9)]]),
        (2, 3, "corner", [[square(-4, -4, 4)]]),
    ]
    assert_same_rows(
        run(districts.district_neighbours, districts=district_rows),
        [(1, 5, 2, 1, 1, 9.0), (2, 1, 2, 2, 4, 8.0)],
    )


CATEGORY_TREE = {
    "categories": [
        (1, 1, None, "idee", "Müll", None, None),
        (1, 2, 1, None, "Glas", None, False),
        (1, 3, 1, None, " GLAS", None, False),
        (1, 4, None, "idee", "Alt", None, True),
        (1, 5, 4, None, "Rest", None, False),
        (1, 6, 99, None, "Waise", None, True),
        (1, 7, None, "idee", "Leer", None, False),
    ],
    "responsibilities": [
        (1, 2, "b"),
        (1, 2, "a;Nord"),
        (1, 2, "b"),
        (1, 3, None),
        (1, 5, "a"),
        (1, 8, "a"),
    ],
}


def test_category_paths(run):
    expected = [(1, 2, 1, "idee", "Müll", "Glas", True, 2, "a;Nord|b")]
    expected += [
        (1, 3, 1, "idee", "Müll", " GLAS", True, 0, None),
        (1, 5, 4, "idee", "Alt", "Rest", False, 1, "a"),
    ]
    assert_same_rows(run(categories.category_paths, **CATEGORY_TREE), expected)


def test_category_tree_violations(run):
    expected = [
        (3, "duplicate"),
        (3, "no_responsible"),
        (5, "deleted_parent"),
        (6, "missing_parent"),
    ]
    expected += [(7, "childless_main"), (8, "unknown_category")]
    assert_same_rows(
        run(categories.category_tree_violations, **CATEGORY_TREE).drop("site_id"),
        expected,
    )
