import random
import re

import pytest
from pyspark.sql.functions import expr

from civicspark.llm.decontamination import compute_benchmark_overlap, winnow
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    ascii_lower,
    many_partitions,
    random_text,
)
from tests.support.data import assert_same_rows, group_by

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(docs, items, window):
    def get_ngrams(words, width):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    item_words = [
        (item_id, re.findall(WORD_PATTERN, ascii_lower(text)))
        for item_id, text in items
    ]
    item_ngrams = [
        (ngram, item_id)
        for item_id, words in item_words
        if words
        for ngram in get_ngrams(words, min(window, len(words)))
    ]
    ngram_index = group_by(item_ngrams, lambda pair: pair[0])
    for doc_id, text in docs:
        words, matched_positions, matched_ids = (
            re.findall(WORD_PATTERN, ascii_lower(text)),
            set(),
            set(),
        )
        for width in {len(ngram) for ngram in ngram_index}:
            for start, ngram in enumerate(get_ngrams(words, width)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + width))
                    matched_ids.update(item_id for _, item_id in ngram_index[ngram])
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


@pytest.mark.parametrize("window", [10, 7])
def test_finds_all_shared_ngrams_at_every_position(spark, window):
    rng = random.Random(4)
    items = [(n, random_text(rng, n)) for n in (2, 3, 6, 9, 10, 11, 40)]
    words = items[-1][1].split(" ")
    items += [
        (40, "ab " * 12),
        (None, "One"),
        (41, None),
        (42, "?!"),
        (43, items[-1][1]),
        (43, items[-1][1]),
    ]
    docs = edge_case_rows() + [
        (300 + n, f"{random_text(rng, n % 4)}({text})")
        for n, (_, text) in enumerate(items)
    ]
    docs += [
        (400 + n, ", ".join(words[n : n + 8 + n % 5]) + " " + random_text(rng, n % 3))
        for n in range(32)
    ]
    session = many_partitions(spark)
    result = compute_benchmark_overlap(
        make_documents_df(session, docs),
        make_documents_df(session, items, "item_id"),
        window,
    )
    assert_same_rows(result, brute_force_contamination(docs, items, window))


def test_empty_benchmark_produces_no_matches(spark):
    result = compute_benchmark_overlap(
        make_documents_df(spark, [(1, "a-b c"), (2, None)]),
        make_documents_df(spark, [], "item_id"),
    )
    assert_same_rows(result, [(1, 3, [], []), (2, 0, [], [])])


def test_winnowing_keeps_about_a_third(spark):
    n_fingerprints = winnow(
        spark.range(1).select(
            expr("cast(sequence(1, 3000) as array<string>) as words")
        ),
        10,
    ).count()
    assert 900 < n_fingerprints < 1100
