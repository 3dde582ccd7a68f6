"""Tests that the cost of incremental street line updates is proportional to the number of changes."""

from civicspark.operators.sifting import split_by_bloom_filter
from civicspark.sinks.warehouse import Upsert, Warehouse


def test_bloom_filter_split_preserves_rows_without_false_negatives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), ["id"]
    )
    assert (
        candidates_df.filter("id % 10 = 0").count() == 5000
        and candidates_df.count() < 5100
    )
    assert sorted(
        row.id for row in candidates_df.union(unmatched_df).collect()
    ) == list(range(50_000))


def test_small_files_are_compacted(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1g")
    warehouse = Warehouse(session, str(tmp_path), buckets=1)
    for n in range(9):
        warehouse.publish([Upsert("numbers", session.range(n, n + 1, 1, 1), ["id"])])
    stored_df = warehouse.read("numbers")
    assert (
        sorted(row.id for row in stored_df.collect()) == list(range(9))
        and len(stored_df.inputFiles()) <= 7
    )
