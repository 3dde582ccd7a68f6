"""Schema checks for all corpus queries, plus DuckDB comparisons for those with a SQL equivalent."""

import duckdb
import pyarrow as pa
import pytest

from civicspark.llm import queries, sql
from tests.llm.support import edge_case_rows, write_data_folder, sample_folder
from tests.support.data import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.exact_dedup: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.tiered_packing: "start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint",
    queries.repeated_passages: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.personal_data: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
    queries.token_files: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.class_model_scores: "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double",
    queries.benchmark_contamination: "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    queries.jaccard_components: "n_shingles:bigint,component_id:bigint",
    queries.jaccard_link_counts: "n_shingles:bigint,component_id:bigint,n_links:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_data_folder(tmp_path, []))
    assert result_df.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("awkward", [False, True])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.DUPLICATE_GROUPS),
        (queries.benchmark_contamination, sql.BENCHMARK_OVERLAP),
    ],
    ids=["copies", "overlap"],
)
def test_query_matches_sql(spark, tmp_path, query, statement, awkward):
    benchmark_rows = [
        (n, (text or "")[40:200] or text)
        for n, (_, text) in enumerate(edge_case_rows()[::7])
    ]
    folder = (
        write_data_folder(tmp_path, edge_case_rows(), benchmark_rows)
        if awkward
        else sample_folder()
    )
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(statement))
    result_df = query(spark, folder)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
