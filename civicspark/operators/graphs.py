"""Connected components and ancestor traversal to any depth, in a logarithmic number of iterations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from civicspark.operators.relational import skew_join
from civicspark.session import materialize


def connected_components(
    edges: DataFrame, group_cols: Sequence[str], edges_per_chunk: int = 500_000
) -> DataFrame:
    """Find the connected components of the undirected ``edges`` (``group_cols``, ``a``, ``b``).

    Returns ``group_cols``, ``node`` and ``component``, where the component label is one of its nodes. Nodes are only
    compared within their group, and nodes without an edge to another node are omitted.

    Each iteration splits the sorted edges into chunks and contracts each chunk's local components into the node with
    the lowest hash. A node that appears in several chunks links its labels, and those links become the edges of the
    next iteration, until none remain. An iteration removes nearly all edges if neighbours have similar ids, and a
    constant fraction of the nodes otherwise. ``edges_per_chunk`` only bounds per-task memory use.
    """
    merges = []
    edges = edges.filter("a != b").selectExpr(
        *group_cols, "least(a, b) as a", "greatest(a, b) as b"
    )
    while not merges or not edges.isEmpty():
        sorted_edges = (
            edges.distinct()
            .repartitionByRange(*edges.columns)
            .sortWithinPartitions(*edges.columns)
        )
        local_labels = _contract_chunks(sorted_edges, edges_per_chunk, seed=len(merges))
        labels = materialize(
            local_labels.groupBy(*group_cols, "node").agg(
                expr("sort_array(collect_set(label)) as labels")
            )
        )
        merges.append(labels.selectExpr(*group_cols, "node", "labels[0] as component"))
        edges = labels.selectExpr(
            *group_cols,
            "labels[0] as a",
            "explode(slice(labels, 2, size(labels))) as b",
        )

    components = merges.pop()
    for merge in reversed(merges):
        components = with_component(
            merge.withColumnRenamed("component", "_merged"),
            components,
            group_cols,
            "_merged",
        )
        components = components.select(*group_cols, "node", "component")
    return components


def with_component(
    df: DataFrame, labels: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An unlabelled node is its own component."""
    labelled = skew_join(
        df, labels.withColumnRenamed("node", node_col), [*group_cols, node_col], "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def _contract_chunks(edges: DataFrame, edges_per_chunk: int, seed: int) -> DataFrame:
    """Compute the local component ``label`` of each ``node`` within each chunk of each partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield from _contract(pa.Table.from_batches(chunk)).to_batches()
                chunk = []
        if chunk:
            yield from _contract(pa.Table.from_batches(chunk)).to_batches()

    hashed = edges.selectExpr(
        "*", f"xxhash64({seed}, a) as a_hash", f"xxhash64({seed}, b) as b_hash"
    )
    return hashed.mapInArrow(
        contract_partition,
        edges.withColumnsRenamed({"a": "node", "b": "label"}).schema.toNullable(),
    )


def _contract(edges: pa.Table) -> pa.Table:
    """Label each node with its component's root using a vectorized union-find.

    Links the higher root of every edge to the lower one and compresses paths until each edge's endpoints share a root.
    """
    group_cols = edges.column_names[:-4]
    endpoints = pa.chunked_array(
        [*edges["a"].chunks, *edges["b"].chunks], edges["a"].type
    )
    hashes = np.concatenate([edges[f"{side}_hash"].to_numpy() for side in "ab"])
    # Index nodes in hash order. Node ids are compared as integer codes, never as Python objects.
    keys = [
        _factorize(endpoints),
        *(np.tile(_factorize(edges[name]), 2) for name in group_cols),
        hashes,
    ]
    order = np.lexsort(keys)
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    node_indices = np.empty(len(order), np.int32)
    first_row = order[is_new]
    node_indices[order] = np.cumsum(is_new, dtype=np.int32) - 1
    root, (a, b) = np.arange(len(first_row), dtype=np.int32), node_indices.reshape(
        2, -1
    )
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.take(first_row)
    group_values = [edges[name].take(first_row % len(edges)) for name in group_cols]
    return pa.table(
        [*group_values, nodes, nodes.take(root)], [*group_cols, "node", "label"]
    )


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as integer codes. Equal values, including nulls, share a code."""
    return (
        values.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def traverse_ancestors(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Traverse the ancestor chain of each row in ``nodes`` (``group_cols``, ``node``, ``parent``, ``marked``).

    ``status`` is ``rooted`` if the chain ends at a node with no parent, ``orphaned`` if it reaches an unknown node
    and ``cyclic`` if it never ends. For a rooted node, ``top`` is the root, ``depth`` is the distance to it and
    ``marked`` is true if any node on the chain is marked. Pointer jumping doubles the distance covered per iteration.
    """
    chains = materialize(nodes).selectExpr(
        *group_cols,
        "node",
        "coalesce(parent, node) as top",
        "bigint(parent is not null) as depth",
        "marked",
        "if(parent is null, 'rooted', null) as status",
    )
    resolved = chains.filter("status is not null")
    pending = chains.filter("status is null")
    while True:
        ancestors = resolved.unionByName(pending).selectExpr(
            *group_cols, "node as top", "struct(top, depth, marked, status) as up"
        )
        updated = materialize(
            skew_join(pending, ancestors, [*group_cols, "top"], "left").selectExpr(
                *group_cols,
                "node",
                "up.top as top",
                "depth + up.depth as depth",
                "marked or up.marked as marked",
                "if(up is null, 'orphaned', up.status) as status",
            )
        )
        resolved = resolved.unionByName(updated.filter("status is not null"))
        pending = updated.filter("status is null")
        n_updated, n_resolved = updated.selectExpr("count(*)", "count(status)").first()
        # Each iteration resolves at least one chain while any acyclic ones remain, so no progress means only cycles.
        if n_resolved in (0, n_updated):
            return resolved.unionByName(pending.withColumn("status", lit("cyclic")))
