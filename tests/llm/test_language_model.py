import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from civicspark.llm import queries
from civicspark.llm.language_model import score_documents
from civicspark.llm.word_classes import cluster_words, assign_rare_word_classes
from tests.llm.support import (
    edge_case_rows,
    write_data_folder,
    make_documents_df,
    sample_folder,
    read_sample_rows,
    split_words,
)
from tests.support.data import assert_same_rows


def reference_scores(rows):
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    ]
    tokenized_docs = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()
    for (doc_id, _), doc_tokens, is_held_out in zip(rows, tokenized_docs, held_out):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield doc_id, is_held_out, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


def test_sample_corpus_matches_reference_and_class_model_beats_baseline_on_held_out_docs(
    spark,
):
    result = queries.class_model_scores(spark, sample_folder()).collect()
    assert_same_rows(
        [row[:6] for row in result],
        reference_scores(read_sample_rows("documents", "doc_id", "text")),
    )
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_edge_case_rows_match_reference(spark, tmp_path):
    result = queries.class_model_scores(
        spark, write_data_folder(tmp_path, edge_case_rows())
    ).collect()
    assert_same_rows([row[:6] for row in result], reference_scores(edge_case_rows()))
    assert all(-math.inf < row.score < 0 for row in result)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    result = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    ).collect()
    assert_same_rows(
        [row[:6] for row in result],
        [(1, False, 3, 0, 0, 0.0), (2, False, 1, 0, 0, 0.0)],
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_learned_grammar_generalizes_to_rare_words(spark):
    rng = random.Random(8)
    word_classes = [
        [f"{prefix}{n}" for n in range(10)] for prefix in ("who", "does", "what")
    ]
    rows = [
        (
            n,
            " ".join(
                rng.choices(words, [2] * 3 + [1] * 7)[0] for words in word_classes
            ),
        )
        for n in range(4000)
    ]
    rows += [(-1, "who9 does8 what7"), (-2, "what7 does8 who9")]
    result = score_documents(
        make_documents_df(spark, rows),
        col("doc_id") >= 0,
        n_classes=3,
        n_common_words=9,
    )
    scores = dict(result.filter("doc_id < 0").select("doc_id", "score").collect())
    assert scores[-1] == pytest.approx(3 * math.log10(1 / 13), abs=0.15)
    assert scores[-2] < scores[-1] - 8


def test_exchange_clustering_converges_to_local_optimum():
    rng = np.random.default_rng(9)
    sequence = np.cumsum(rng.choice([0, 1, 2, 5], 3000)) % 14
    bigrams = (
        np.bincount(sequence * 14 + np.roll(sequence, -1), minlength=196)
        .reshape(14, 14)
        .astype(float)
    )

    def log_likelihood(classes):
        counts = np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]
        nonzero_counts = counts[counts > 0]
        totals = counts.sum(axis=0)[counts.any(axis=0)]
        return nonzero_counts @ np.log(nonzero_counts) - 2 * totals @ np.log(totals)

    classes, counts = cluster_words(bigrams, n_classes=3, max_sweeps=50)
    assert (counts == np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]).all()
    moves = [
        np.where(np.arange(14) == word, target_class, classes)
        for word in range(12)
        for target_class in range(3)
    ]
    assert max(map(log_likelihood, moves)) <= log_likelihood(classes) + 1e-6


def test_rare_words_stay_unclassified_without_enough_evidence():
    class_counts = np.array(
        [[90, 10, 50, 0], [10, 90, 50, 0], [50, 50, 50, 0], [0, 0, 0, 0]], float
    )
    words, contexts, counts = np.array([[0, 0, 20], [1, 5, 20], [2, 0, 1], [3, 0, 0]]).T
    assert assign_rare_word_classes(class_counts, words, contexts, counts).tolist() == [
        0,
        1,
        2,
        2,
    ]
