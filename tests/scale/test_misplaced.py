"""Tests that misplaced address detection uses little memory outside the JVM."""

from civicspark.plans.addresses import roads
from tests.scale.support import (
    count_shuffled_rows,
    no_broadcast_session,
    make_address_grid,
)


def test_typical_streets_need_one_shuffle_and_no_python_udf(
    spark, tmp_path, monkeypatch
):
    session = no_broadcast_session(spark)
    addresses_df = make_address_grid(session).selectExpr(
        "* except (nnn)", "if(line_id = 20, '5990000', nnn) as nnn"
    )
    monkeypatch.setattr(type(addresses_df), "mapInArrow", None)
    with count_shuffled_rows(session, tmp_path) as shuffle_metrics:
        actual = roads.flag_misplaced_addresses(addresses_df).collect()
    assert len(actual) == 4000 and [
        (row.line_id, row.residual_m) for row in actual if row.flagged
    ] == [(20, 10_000)]
    assert 4000 <= shuffle_metrics["rows"] < 4400
