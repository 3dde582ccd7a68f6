"""Tests that the full category table is never broadcast to tasks."""

from civicspark.plans.categories.tree import build_routing_catalogue


def stored_tree(spark):
    """Build synthetic categories and responsibilities in a session with Spark's default broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    ids_df = session.range(20).selectExpr("1L as site_id", "id as category_id")
    column_exprs = [
        "'problem' as typ",
        "'Name ' || category_id as category_name",
        "false as deleted",
    ]
    categories_df = ids_df.selectExpr(
        "*", "if(category_id = 0, null, 0L) as parent_id", *column_exprs
    )
    return categories_df, ids_df.selectExpr("*", "'bau' as assignee")


def test_parents_and_assignees_are_not_broadcast(spark, capsys):
    catalogue_df = build_routing_catalogue(*stored_tree(spark))
    assert [(row.main_name, row.assignees) for row in catalogue_df.collect()] == [
        ("Name 0", "bau")
    ] * 19
    catalogue_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
