"""Pipeline tests on a synthetic corpus with rows for every stage to filter out."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    edge_case_rows,
    write_data_folder,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support.data import assert_same_rows

RNG = random.Random(11)
QUESTION = random_text(RNG, 25)
STORY = random_text(RNG, 150)
LONG = random_text(RNG, 30_000)
CLEAN_DOCS = [(n, random_text(RNG, 60)) for n in range(1000, 1200)]
TOXIC_DOCS = [
    (n, f"{random_text(RNG, 60)} grumwit {random_text(RNG, 3)} grumwit")
    for n in range(2000, 2030)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:150]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:20]
    ]
    injected_docs = [
        (1, STORY),
        (2, STORY.replace("k", "K")),
        (3, apply_random_edits(RNG, STORY, 1)),
        (4, f"{LONG} {QUESTION}"),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + injected_docs,
        [(1, QUESTION)],
        labels,
    )


def test_packs_only_clean_deduplicated_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder).filter("start = 0").select("doc_id")
    assert_same_rows(packed_df, [(2,), *((doc_id,) for doc_id, _ in CLEAN_DOCS)])


@pytest.mark.parametrize(
    "stage, staying, going",
    [
        (
            "toxicity",
            [(5, None), (5, None), (None, "fine"), (6, LONG)],
            [(5, "grumwit grumwit"), (None, "GRUMW1T")],
        ),
        (
            "exact_dedup",
            [(5, "a"), (5, "b"), (None, "c"), (7, None), (9, LONG)],
            [(5, "a"), (None, "A"), (6, "")],
        ),
        (
            "near_dedup",
            [(5, LONG), (5, "b"), (None, "c"), (6, ""), (7, None)],
            [(5, LONG), (None, LONG + " x")],
        ),
        (
            "decontamination",
            [(5, "a"), (5, "a"), (None, None), (6, LONG)],
            [(5, QUESTION), (None, QUESTION)],
        ),
    ],
)
def test_stage_filters_by_row_not_doc_id_and_preserves_schema(
    spark, folder, stage, staying, going
):
    docs_df = make_documents_df(spark, staying + going)
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), staying)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "awkward"])
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, rows)).isEmpty() == (
        not rows
    )
