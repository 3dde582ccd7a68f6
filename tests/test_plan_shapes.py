"""Test physical plan properties that affect query scalability."""

import re

import pytest

from civicspark.plans.addresses import queries as addresses
from civicspark.plans.boundaries import queries as boundaries
from civicspark.plans.categories import queries as categories
from civicspark.plans.districts import queries as districts


@pytest.fixture
def plans_of(odd, monkeypatch, capsys):
    """Return a function that captures the explain output of a query and every DataFrame it checkpoints."""
    dataframe_class = type(odd.spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(query):
        query(odd.spark, odd.path).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        addresses.reverse_geocode,
        addresses.street_spelling_variants,
        addresses.frequent_street_names,
        districts.address_district_check,
        districts.district_area_overlap,
        categories.similar_category_trees,
    ],
)
def test_matching_uses_equi_joins_and_avoids_single_partition(plans_of, query):
    assert not re.findall(
        "NestedLoop|Cartesian|BatchEvalPython|SinglePartition, REPARTITION",
        plans_of(query),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of(addresses.street_side_ranges)
    expected_schema = "line_id:bigint,site_id:bigint,hnr:string,eee:string,nnn:string,stn:string,pot:string"
    assert re.findall("ReadSchema: struct<(.*)>", plans) == [expected_schema]
    assert re.search(r"PushedFilters: .*IsNotNull\(stn\)", plans)


def test_responses_are_parsed_once(plans_of):
    assert (
        len(
            re.findall(
                r"\) ArrowEvalPython", plans_of(boundaries.select_features_capped)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [districts.address_district_check, districts.address_area_assignment]
)
def test_point_in_polygon_join_shuffles_addresses_twice(odd, query):
    session = odd.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = query(session, odd.path)._jdf.queryExecution().executedPlan().initialPlan()

    def count_address_shuffles(node) -> int:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        is_address_shuffle = (
            node.nodeName() == "Exchange" and "line_id" in node.output().toString()
        )
        return is_address_shuffle + sum(map(count_address_shuffles, children))

    assert count_address_shuffles(plan) == 2
