import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from civicspark.llm import near_copies as module
from civicspark.llm.arrays import lengths_to_offsets
from civicspark.llm.near_copies import find_near_duplicates
from civicspark.llm.prefix_tree import OrderedSets, find_similar_probes
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    apply_random_edits,
    many_partitions,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.models.basics import connected_components
from tests.support.data import assert_same_rows


def brute_force_near_duplicates(rows, n_words, percent):
    shingle_sets = [
        {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    for component in connected_components(range(len(rows)), edges):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield [
            (rows[i][0], len(shingle_sets[i]), component_id, degrees[i])
            for i in component
        ]


def check(spark, rows, n_words=5, percent=75, **size_options):
    components = list(brute_force_near_duplicates(rows, n_words, percent))
    for count_links, n_columns in ((False, 3), (True, 4)):
        actual = find_near_duplicates(
            make_documents_df(spark, rows),
            n_words,
            percent / 100,
            count_links,
            **size_options,
        ).collect()
        assert_same_rows(
            [row[:n_columns] for row in actual],
            [row[:n_columns] for component in components for row in component],
        )
        assert len({row.row_key for row in actual if row.kept}) == len(components)


def make_near_duplicate_rows():
    """Generate a large near-duplicate cluster, a chain of cumulative edits, and texts that concatenate the two."""
    rng = random.Random(2)
    base_text = random_text(rng, 70)
    chain = [random_text(rng, 60)]
    for _ in range(80):
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(1, 2)))
    texts = chain + [
        apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(300)
    ]
    texts += [
        f"{base_text} {random_text(rng, n)}" for n in range(10, 30) for _ in range(2)
    ]
    texts += [f"{base_text} {text}" for text in chain[:10]]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_sample_corpus_matches_reference(spark):
    check(spark, read_sample_rows("documents", "doc_id", "text"))


@pytest.mark.parametrize("n_words, percent", [(5, 75), (2, 40), (1, 100)])
def test_edge_cases_match_reference(spark, n_words, percent):
    check(spark, edge_case_rows(), n_words, percent)


def test_clusters_spanning_many_tiles_match_reference(spark):
    check(
        many_partitions(spark),
        make_near_duplicate_rows(),
        block_bytes=20_000,
        tile_tokens=4_000,
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(12)
    assignment_counts = []
    original_fn = module._meet
    base_text = random_text(rng, 150)
    docs_df = make_documents_df(
        spark, [(n, apply_random_edits(rng, base_text, 2)) for n in range(4000)]
    )
    monkeypatch.setattr(
        module,
        "_meet",
        lambda *args: assignment_counts.append(args[0].distinct().count())
        or original_fn(*args),
    )
    result_df = find_near_duplicates(docs_df, tile_tokens=4_000)
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 4000)])
    # The cluster spans 200 tiles, so an all-pairs join would replicate every node hundreds of times.
    assert sum(assignment_counts) < 25 * 4000


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c\nd e f g h"),
        (3, "a b c d e f g i j"),
        (4, ""),
        (5, None),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), count_links=True
    ).drop("row_key", "kept")
    assert_same_rows(
        result_df,
        [(1, 3, 1, 1), (2, 4, 1, 1), (3, 5, 3, 0), (4, 0, 4, 0), (5, 0, 5, 0)],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_search_matches_brute_force(threshold):
    rng = random.Random(3)

    def make_random_sets():
        sets = [
            sorted(rng.sample(range(0, 900, 100), rng.randint(1, 9)))
            for _ in range(150)
        ]
        sizes = np.array([len(tokens) + rng.choice([0, 0, 1]) for tokens in sets])
        return sets, OrderedSets(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), sizes
        )

    (left, indexed), (right, probes) = make_random_sets(), make_random_sets()
    overlaps = {
        (a, b): len({*x} & {*y})
        for a, x in enumerate(left)
        for b, y in enumerate(right)
    }
    expected = {
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * int(indexed.sizes[a] + probes.sizes[b] - n)
    }
    assert {
        (a, b)
        for a, matches in find_similar_probes(indexed, probes, threshold)
        for b in matches
    } == expected
