"""Tests that geocoding shuffles only the requested lookup keys."""

from civicspark.plans.addresses.search import geocode
from tests.scale.support import (
    as_changes,
    count_shuffled_rows,
    no_broadcast_session,
    make_address_grid,
)
from tests.support.data import to_tuples


def test_addresses_are_not_shuffled_once_per_match_level(spark, tmp_path):
    addresses_df = make_address_grid(no_broadcast_session(spark))
    with count_shuffled_rows(spark, tmp_path) as shuffle_metrics:
        actual = to_tuples(
            geocode(as_changes(addresses_df.filter("hnr = '8'"), "A"), addresses_df)
        )
    assert sorted(row[:3] for row in actual) == [
        (n, "address", n) for n in range(7, 4000, 40)
    ]
    assert 0 < shuffle_metrics["rows"] < 2 * 4000
