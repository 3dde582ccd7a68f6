import random
from itertools import accumulate

import numpy as np
import pytest

from civicspark.llm.packing import pack_documents, place_documents
from civicspark.llm.queries import VOCABULARY
from civicspark.llm.tokenization import get_vocabulary_path
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    reference_token_ids,
    many_partitions,
    read_sample_rows,
)
from tests.support.data import assert_same_rows, frame, group_by


def run_placement(spark, lengths, tiers, step_tokens=64, n_workers=2):
    sizes_df = frame(
        spark, "document long, doc_tokens long", enumerate(lengths)
    ).selectExpr("*", "document as doc_id")
    return place_documents(sizes_df, tiers, step_tokens, n_workers).collect()


def sum_contiguous_lengths(chunks, key_fn, offset_col):
    """Return the total chunk length per group, asserting that the chunks are contiguous from offset 0."""
    totals = {}
    for key, group in group_by(
        sorted(chunks, key=lambda chunk: chunk[offset_col]), key_fn
    ).items():
        *offsets, totals[key] = accumulate((chunk.length for chunk in group), initial=0)
        assert [chunk[offset_col] for chunk in group] == offsets and min(
            chunk.length for chunk in group
        ) > 0
    return totals


def assert_tightly_packed(chunks):
    doc_lengths = sum_contiguous_lengths(
        chunks, lambda chunk: (chunk.document, chunk.doc_tokens), "start"
    )
    assert all(length == doc_tokens for (_, doc_tokens), length in doc_lengths.items())
    sequence_lengths = sum_contiguous_lengths(
        chunks, lambda chunk: (chunk.sequence_id, chunk.sequence_size), "offset"
    )
    assert sorted(sequence_id for sequence_id, _ in sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    padding = [size - length for (_, size), length in sorted(sequence_lengths.items())]
    assert not any(padding[:-1]) and padding[-1] >= 0


def test_packs_every_token_exactly_once(spark):
    rows = edge_case_rows() + read_sample_rows("documents", "doc_id", "text")[:300]
    chunks = pack_documents(
        make_documents_df(many_partitions(spark), rows),
        get_vocabulary_path(VOCABULARY),
        0,
    ).collect()
    assert_tightly_packed(chunks)
    by_document = group_by(
        sorted(chunks, key=lambda chunk: chunk.start), lambda chunk: chunk.document
    ).values()
    expected = [
        np.array([*ids, 0], "<u4").tobytes()
        for ids in reference_token_ids([text for _, text in rows])
    ]
    reassembled = [
        (group[0].doc_id, b"".join(chunk.ids for chunk in group))
        for group in by_document
    ]
    assert_same_rows(reassembled, zip((doc_id for doc_id, _ in rows), expected))


def test_short_documents_fill_long_sequences_before_their_own_tier(spark):
    chunks = run_placement(spark, [28, 4, 8, 5, 3], tiers=(4, 8, 16))
    actual = [
        (c.doc_id, c.start, c.length, c.sequence_id, c.offset, c.sequence_size)
        for c in chunks
    ]
    expected = [(0, 0, 16, 0, 0, 16), (0, 16, 12, 1, 0, 16), (1, 0, 4, 1, 12, 16)]
    assert_same_rows(
        actual, [*expected, (2, 0, 8, 2, 0, 8), (3, 0, 5, 3, 0, 8), (4, 0, 3, 3, 5, 8)]
    )


@pytest.mark.parametrize(
    "lengths", [[1], [9] * 200, [15] * 50 + [7] * 3, [3] * 100 + [1000]]
)
def test_repeated_unaligned_lengths_pack_without_gaps(spark, lengths):
    chunks = run_placement(spark, lengths, tiers=(4, 8, 16))
    assert_tightly_packed(chunks)
    assert sum(chunk.length for chunk in chunks) == sum(lengths)


def test_steps_balance_tokens_and_cost_across_workers(spark):
    rng = random.Random(7)
    chunks = run_placement(
        spark,
        [1 + int(rng.expovariate(1 / 25)) for _ in range(6000)],
        (16, 32, 64),
        512,
        4,
    )
    assert_tightly_packed(chunks)
    steps = group_by(chunks, lambda chunk: chunk.step)
    assert sorted(steps) == list(range(len(steps)))
    full_steps = [
        step for step in steps.values() if sum(chunk.length for chunk in step) == 512
    ]
    assert len(full_steps) >= len(steps) - 4
    critical_path_cost = 0
    for step in full_steps:
        by_worker = group_by(step, lambda chunk: chunk.worker).values()
        assert len({chunk.sequence_size for chunk in step}) == 1
        assert [sum(chunk.length for chunk in group) for group in by_worker] == [
            128
        ] * 4
        critical_path_cost += max(
            sum(chunk.length**2 for chunk in group) for group in by_worker
        )
    assert 4 * critical_path_cost < 1.02 * sum(
        chunk.length**2 for step in full_steps for chunk in step
    )
