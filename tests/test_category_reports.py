"""Test category queries against reference SQL or brute-force implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from civicspark.plans.categories import queries, sql
from tests.models import categories
from tests.models.basics import normalize_name
from tests.support.data import assert_same_rows

REFERENCE_SQL = {
    queries.category_paths: sql.ROUTING_CATALOGUE,
    queries.category_tree_violations: sql.TREE_VIOLATIONS,
}


def categories_by_key(data):
    return {
        (category.site_id, category.category_id): category
        for category in data.rows("categories")
    }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(data, query):
    data.assert_matches_sql(query, REFERENCE_SQL[query])


def test_resume_category_sync(data):
    stored = data.rows("categories")
    expected = [
        (
            "stopped",
            len(stored),
            sum(not c.deleted for c in stored),
            0,
            len(data.rows("responsibilities")),
        )
    ]
    # The two runs differ only when a new main category takes the ID of an orphan's missing parent
    # and that orphan has the same name as the new category's first child.
    for phase, n_runs in (("resumed", 1), ("repeated", 2)):
        tree, responsibilities = categories.simulate_sync(data, n_runs)
        n_active = sum(not row[6] for row in tree)
        expected.append(
            (phase, len(tree), n_active, len(tree) - len(stored), len(responsibilities))
        )
    assert_same_rows(data.run(queries.resume_category_sync), expected)


def test_category_ancestry(data):
    tree, expected = categories_by_key(data), []
    for key, category in tree.items():
        chain = []
        while category and category not in chain:
            chain.append(category)
            category = tree.get((category.site_id, category.parent_id))
        if chain[-1].parent_id is None:
            expected.append(
                (
                    *key,
                    "rooted",
                    chain[-1].category_id,
                    len(chain) - 1,
                    not any(c.deleted for c in chain),
                )
            )
        else:
            expected.append(
                (*key, "cyclic" if category else "orphaned", None, None, False)
            )
    assert_same_rows(data.run(queries.category_ancestry), expected)


def test_similar_category_trees(data):
    tree, paths = categories_by_key(data), {}
    for child in tree.values():
        parent = tree.get((child.site_id, child.parent_id))
        if parent and not parent.deleted and not child.deleted:
            path = tuple(
                map(
                    normalize_name,
                    (parent.typ, parent.category_name, child.category_name),
                )
            )
            if None not in path:
                paths.setdefault(child.site_id, set()).add(path)
    pairs = (
        (a, b, len(paths[a] & paths[b])) for a, b in combinations(sorted(paths), 2)
    )
    scored = (
        (a, b, n_shared, n_shared / (len(paths[a]) + len(paths[b]) - n_shared))
        for a, b, n_shared in pairs
    )
    expected = {row for row in scored if row[3] >= 0.6}
    rows = data.run(queries.similar_category_trees)
    assert len(rows) == len(set(rows)) >= 0.99 * len(expected) and set(rows) <= expected


def _labels(data):
    tree = categories_by_key(data)
    labels = {
        key: set()
        for key, category in tree.items()
        if (category.site_id, category.parent_id) in tree
    }
    for row in data.rows("responsibilities"):
        if row.assignee is not None:
            labels.get((row.site_id, row.category_id), set()).add(
                row.assignee.split(";")[0]
            )
    training_counts = {}
    for site_id, label in sorted(
        (key[0], label)
        for key, assignees in labels.items()
        if key[1] % 5
        for label in assignees
    ):
        training_counts.setdefault(site_id, Counter())[label] += 1
    return labels, training_counts
