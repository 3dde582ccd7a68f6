import os
import random
import re

import numpy as np
import pytest

from civicspark.llm.repeated_passages import (
    longest_previous_factors,
    remove_repeated_passages,
)
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    many_partitions,
    read_sample_rows,
)
from tests.support.data import assert_same_rows


def brute_force_passage_dedup(rows, window):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for offset in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[offset : offset + window]] < doc_id
            ):
                removal_mask[offset : offset + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def check(spark, rows, window, **size_options):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window, **size_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in actual
    ]
    assert_same_rows(actual, brute_force_passage_dedup(rows, window))


def test_sample_corpus_matches_reference(spark):
    check(spark, read_sample_rows("documents", "doc_id", "text"), 50)


@pytest.mark.parametrize("window, shard_windows", [(50, 2**18), (50, 1000), (11, 4000)])
def test_edge_cases_match_reference_across_shard_sizes(spark, window, shard_windows):
    check(
        many_partitions(spark),
        edge_case_rows(),
        window,
        block_bytes=50_000,
        shard_windows=shard_windows,
    )


def test_removal_requires_full_window_match_in_earlier_document(spark):
    rows = [
        (1, "0123456789 0123456789"),
        (2, "x01234567"),
        (3, "89y"),
        (4, "a0123456789b"),
        (None, "0123456789"),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), 10).select(
        "doc_id", "kept"
    )
    assert_same_rows(
        result_df,
        [(doc_id, b"ab" if doc_id == 4 else text.encode()) for doc_id, text in rows],
    )


def test_longest_previous_factors_on_repetitive_text():
    rng = random.Random(0)
    data = bytes(rng.choices(b"\0a\xff", [8, 2, 1], k=300))
    starts = np.arange(len(data) - 19)
    expected = [
        max(
            (
                len(os.path.commonprefix([data[a : a + 20], data[b : b + 20]]))
                for b in range(a)
            ),
            default=0,
        )
        for a in starts
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), starts, starts, 1, 20
        ).tolist()
        == expected
    )
